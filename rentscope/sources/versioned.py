"""Tables that change part by part while earlier results stay readable.

The rows of each part lie in folders that are written once and never changed. A manifest, a small
file on its own, says which folders hold each part now. A change writes new folders and then a
new manifest, so readers see the table before or after it, never in between, and a result that
was read earlier keeps its files. Under the table's path:

- ``manifests/<number>.json``: the newest one counts;
- ``data/<run>/``: folders with rows.

A run that commits many times, as a stream does, removes what it wrote itself once the last few
manifests no longer name it. Files of earlier runs are left alone. One writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rentscope.sources.files import create_text, names_under, read_text, remove_tree, subfolders

#: So many manifests keep their folders while a run goes on, for readers that are under way.
KEPT_VERSIONS = 3


@dataclass(frozen=True)
class Manifest:
    """What a table holds: the folders of each part, and the last finished batch of each stream."""

    version: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def folders(self, parts: Iterable[str] | None = None) -> list[str]:
        """Folders of the named parts that exist, or of all, relative to the table."""
        wanted = self.parts if parts is None else [p for p in parts if p in self.parts]
        return [folder for part in wanted for folder in self.parts[part]]


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._written: list[str] = []  # data folders of this run
        self._recent: list[Manifest] = []  # manifests of this run, oldest first

    def current(self) -> Manifest:
        names = [n for n in names_under(self.spark, f"{self.path}/manifests") if n.endswith(".json")]
        if not names:
            return Manifest()
        return Manifest(**json.loads(read_text(self.spark, f"{self.path}/manifests/{max(names)}")))

    def read(self, schema: T.StructType, parts: Iterable[str] | None = None, manifest: Manifest | None = None) -> DataFrame:
        """Rows of the named parts, or of all; no others are looked at."""
        folders = (manifest or self.current()).folders(parts)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{folder}" for folder in folders))

    def write(self, rows: DataFrame, part: str) -> dict[str, list[str]]:
        """Write ``rows`` to new folders, one for each value of column ``part``: part, folders.

        They belong to the table once :meth:`commit` names them.
        """
        run = self._new_run()
        rows.write.partitionBy(part).parquet(f"{self.path}/{run}")
        return {name.partition("=")[2]: [f"{run}/{name}"] for name in subfolders(self.spark, f"{self.path}/{run}") if "=" in name}

    def write_part(self, rows: DataFrame, name: str) -> dict[str, list[str]]:
        """Write all ``rows`` as the part ``name``."""
        run = self._new_run()
        rows.write.parquet(f"{self.path}/{run}")
        return {name: [run]}

    def _new_run(self) -> str:
        run = f"data/{uuid.uuid4().hex}"
        self._written.append(run)
        return run

    def commit(self, before: Manifest, parts: dict[str, list[str]], batch: tuple[str, int] | None = None) -> Manifest:
        """Make ``parts`` the whole content of their parts; the others stay as in ``before``."""
        batches = before.batches | ({batch[0]: batch[1]} if batch else {})
        latest = Manifest(before.version + 1, before.parts | parts, batches)
        create_text(self.spark, self._place(latest), json.dumps(vars(latest)))
        self._recent.append(latest)
        self._tidy()
        return latest

    def _place(self, manifest: Manifest) -> str:
        return f"{self.path}/manifests/{manifest.version:012d}.json"

    def _tidy(self) -> None:
        """Remove what this run wrote and the last manifests don't name."""
        while len(self._recent) > KEPT_VERSIONS:
            remove_tree(self.spark, self._place(self._recent.pop(0)))
        named = {"/".join(f.split("/")[:2]) for manifest in self._recent for f in manifest.folders()}
        for run in [r for r in self._written if r not in named]:
            remove_tree(self.spark, f"{self.path}/{run}")
            self._written.remove(run)
