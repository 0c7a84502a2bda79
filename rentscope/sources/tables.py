"""Parquet tables of a rental data folder: one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope import schemas
from rentscope.sources.footers import shared_columns


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Extra columns are kept after the declared ones, so later checks (for example the
    personal-data guard) still see them.
    """
    declared = {f.name for f in schema.fields}
    casts = [
        F.col(f.name).cast(f.dataType).alias(f.name) if f.name in df.columns else None
        for f in schema.fields
    ]
    present = [c for c in casts if c is not None]
    extra = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*present, *extra)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Flat snapshot exports. They are read with their file schema and cast by name, so the
# snapshot job's input checks see a column that any file lacks; a declared read schema
# would stand in NULL for it.
EXPORTS = frozenset({"listings", "segments"})


def read_table(spark: SparkSession, folder: str, name: str, all_columns: bool | None = None) -> DataFrame:
    """Read one table of ``folder`` with its declared schema when known.

    A declared schema is handed to the reader, so the scan starts without a footer
    inference job and reads the declared columns by name. Files must hold the declared
    types or ones Spark widens to them (int to bigint or double, float to double, a
    decimal of lower precision); other types fail when the scan runs. ``all_columns``
    instead infers the file schema, casts the declared columns that are present by
    name (so any castable type is accepted, and absent ones stay absent) and keeps
    undeclared columns after them. It is the default for the flat exports in
    :data:`EXPORTS`; the personal-data screen asks for it to see every column.

    A declared column counts only if every part file has it. Warehouse tables that lack
    one are refused; exports are returned without it, for the input checks to name it.
    A screen that asks for all columns also sees those of single files.
    """
    path = table_path(folder, name)
    schema = schemas.TABLES.get(name)
    if schema is None:
        return spark.read.parquet(path)
    if _infers(name, all_columns):
        table = conform(spark.read.option("mergeSchema", "true").parquet(path), schema)
        return table if all_columns else table.drop(*_missing(spark, path, schema))
    missing = _missing(spark, path, schema)
    if missing:
        raise ValueError(f"table {name} at {path} lacks the columns {', '.join(missing)} in some or all files")
    return spark.read.schema(schema).parquet(path)


def _missing(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """Declared columns that some part file lacks, which the reader would fill with NULL."""
    present = shared_columns(spark, path)
    return [f.name for f in schema.fields if f.name.lower() not in present]


def _infers(name: str, all_columns: bool | None) -> bool:
    if name not in schemas.TABLES:
        return True
    return name in EXPORTS if all_columns is None else all_columns


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str], all_columns: bool | None = None
) -> dict[str, DataFrame]:
    """Read several tables of ``folder``; see :func:`read_table`.

    Tables that need their file schema each start a small footer-inference job; when
    several do, the tables are opened concurrently (threads that inherit the caller's
    job group and other local properties), so those jobs overlap instead of running one
    by one. Tables read with their declared schema start no job and are opened in turn.
    """
    names = list(names)
    inferred = [n for n in names if _infers(n, all_columns)]
    if len(inferred) < 2:
        return {name: read_table(spark, folder, name, all_columns) for name in names}
    frames: dict[str, DataFrame] = {}
    errors: list[BaseException] = []

    def load(name: str) -> None:
        try:
            frames[name] = read_table(spark, folder, name, all_columns)
        except BaseException as err:
            errors.append(err)

    threads = [InheritableThread(target=load, args=(name,)) for name in names]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    if errors:
        raise errors[0]
    return {name: frames[name] for name in names}
