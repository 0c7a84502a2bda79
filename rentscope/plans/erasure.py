"""Erase persons from the tables of a folder, as a new set of tables beside it."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from rentscope.operators import erasure
from rentscope.session import workspace
from rentscope.sources import read_tables
from rentscope.sources.files import remove_tree, subfolders
from rentscope.sources.tables import table_path

log = logging.getLogger(__name__)

# Versions that this process has written, by the folder that holds them.
_written: dict[str, list[str]] = {}


def erase_persons(spark: SparkSession, folder: str, hosts: DataFrame, reviewers: DataFrame) -> tuple[str, DataFrame]:
    """Write the tables of ``folder`` without the personal data of the given persons.

    Returns the folder of the written tables, which the other jobs can read, and how many values
    were erased from each column. The tables in ``folder`` stay as they are.

    An earlier version still holds what a later one erases. Those that the same process wrote are
    removed once the new one is complete. Versions of other runs are never deleted here;
    :func:`earlier_versions` lists them, and they are logged, so that their owner can remove them.
    """
    versions = workspace(spark, folder, "erased")
    marked = erasure.mark_rows(read_tables(spark, folder, erasure.PERSONAL, all_columns=True), hosts, reviewers)
    report = erasure.erased_values(marked)
    version = uuid.uuid4().hex
    place = f"{versions}/{version}"
    earlier = _written.get(versions, [])
    _written[versions] = [*earlier, version]
    for table, rows in marked.items():
        erasure.erase_marked(table, rows).write.parquet(table_path(place, table))
    for old in earlier:
        remove_tree(spark, f"{versions}/{old}")
        _written[versions].remove(old)
    left = earlier_versions(spark, folder, place)
    if left:
        log.warning("earlier runs left tables that may hold erased values: %s", ", ".join(left))
    return place, report


def earlier_versions(spark: SparkSession, folder: str, current: str) -> list[str]:
    """Folders with tables that earlier runs wrote for ``folder``, other than ``current``."""
    versions = workspace(spark, folder, "erased")
    return [path for name in subfolders(spark, versions) if (path := f"{versions}/{name}") != current]
