"""Copies of relational tables into lake tables, read in parallel key ranges.

Spark splits a JDBC read on a numeric, date or timestamp column into ``num_partitions``
half-open ranges between the bounds; the first range also takes NULL keys and the last
is open above, so no row is lost or read twice at range edges.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.sources.stored import ensure_schema


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: Mapping[str, str]):
    """Smallest and largest ``key`` of ``table``, computed by the database."""
    probe = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, probe, properties=dict(properties)).first()
    return row[0], row[1]


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of column ``key``."""
    props = dict(properties or {})
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lo,
        upperBound=hi if hi != lo else lo + 1,
        numPartitions=max(1, num_partitions),
        properties=props,
    )


def copy_jdbc_tables(
    spark: SparkSession,
    url: str,
    tables: Mapping[str, str],
    target_schema: str,
    target_location: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
    column_types: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Copy each table (name -> key column) into lake table ``target_schema.name``.

    ``column_types`` casts columns whose database type differs from the lake type
    (for example text stored as CLOB). Returns one row per table with the row count
    of the written copy.
    """
    ensure_schema(spark, target_schema, target_location)
    counts = []
    for name, key in tables.items():
        df = read_jdbc_ranges(spark, url, name, key, num_partitions, properties)
        casts = (column_types or {}).get(name, {})
        df = df.select(
            *[
                F.col(c).cast(casts[c.lower()]).alias(c.lower()) if c.lower() in casts else F.col(c).alias(c.lower())
                for c in df.columns
            ]
        )
        path = f"{target_location.rstrip('/')}/{name}"
        df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(
            f"`{target_schema}`.`{name}`"
        )
        copied = spark.table(f"`{target_schema}`.`{name}`")
        counts.append(copied.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
