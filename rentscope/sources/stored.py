"""Stored tables in the session catalog, laid out for the reads that follow.

A stored table is an external parquet table: its files live at an explicit path in
the shared folder, so a new session can register it again and an overwrite never
collides with files left by an earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def ensure_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create catalog schema ``schema`` unless it exists.

    The schema's own folder is a subfolder of ``location`` that holds no table data:
    dropping the schema removes that folder, but never the stored tables beside it.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{location.rstrip('/')}/_schema'")


def write_stored_table(
    df: DataFrame,
    schema: str,
    table: str,
    path: str,
    order: Sequence[Column] = (),
) -> str:
    """Write ``df`` as table ``schema.table`` with files at ``path``, replacing it.

    ``order`` range-partitions and sorts the rows before the write, so each file holds
    a contiguous key range with tight parquet min/max statistics: a lookup by the
    leading key reads one file, and a largest-first read streams files in order.
    """
    name = f"`{schema}`.`{table}`"
    out = df.orderBy(*order) if order else df
    out.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return name


def register_stored_table(spark: SparkSession, schema: str, table: str, path: str) -> str:
    """Register existing parquet files at ``path`` as ``schema.table``."""
    name = f"`{schema}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    return name


def point_view(spark: SparkSession, schema: str, view: str, target: str) -> str:
    """Make view ``schema.view`` read table ``target``; readers never see a half write."""
    name = f"`{schema}`.`{view}`"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {target}")
    return name
