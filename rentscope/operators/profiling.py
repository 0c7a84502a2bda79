"""Row counts and column profiles of tables, built from schemas and counts only."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count, repeated rows included."""
    return _stack(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name, df in tables.items()
        ]
    )


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of each table: position, Spark type name and the table's rows."""
    parts = []
    for name, df in tables.items():
        columns = F.array(
            *[
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.lit(i).alias("ordinal_position"),
                    F.lit(field.dataType.simpleString()).alias("data_type"),
                )
                for i, field in enumerate(df.schema.fields, 1)
            ]
        )
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.inline(columns), "row_count"
            )
        )
    return _stack(parts).select(
        "table_name", "column_name", "ordinal_position", "data_type", "row_count"
    ).orderBy("table_name", "ordinal_position")
