"""Removing the personal data of given hosts and reviewers from the tables that hold it.

A row is a person's if it holds their id. Snapshot rows without a host id are also a host's if the
warehouse gives their listing to that host. Only the columns in :data:`PERSONAL` become NULL; every
row stays, so summaries don't change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The columns of each table that tell who someone is.
PERSONAL = {
    "host": ("host_id", "host_name", "host_url"),
    "listing": ("host_id",),
    "listings": ("host_id", "host_name"),
    "review": ("reviewer_id", "reviewer_name"),
}
MARK = "_is_persons_row"


def mark_rows(tables: dict[str, DataFrame], hosts: DataFrame, reviewers: DataFrame) -> dict[str, DataFrame]:
    """The tables of :data:`PERSONAL` with a flag on the rows of the given persons.

    ``hosts`` has a column ``host_id``, ``reviewers`` a column ``reviewer_id``; NULL and repeated ids
    are ignored. Spark broadcasts them only if they are small.
    """

    def holding(rows: DataFrame, ids: DataFrame, key: str, mark: str) -> DataFrame:
        known = ids.where(F.col(key).isNotNull()).select(F.col(key).alias(f"_{mark}")).distinct()
        flagged = rows.join(known, F.col(key) == F.col(f"_{mark}"), "left")
        return flagged.withColumn(mark, F.col(f"_{mark}").isNotNull()).drop(f"_{mark}")

    marked = {name: holding(tables[name], hosts, "host_id", MARK) for name in ("host", "listing", "listings")}
    theirs = marked["listing"].where(MARK).select("listing_id")
    snapshot = holding(marked["listings"], theirs, "listing_id", "_is_their_listing")
    either = F.col(MARK) | (F.col("host_id").isNull() & F.col("_is_their_listing"))
    marked["listings"] = snapshot.withColumn(MARK, either).drop("_is_their_listing")
    marked["review"] = holding(tables["review"], reviewers, "reviewer_id", MARK)
    return marked


def erased_values(marked: dict[str, DataFrame]) -> DataFrame:
    """One row per table and personal column: how many values erasing the marked rows removes."""
    rows = []
    for table, columns in PERSONAL.items():
        found = marked[table].where(MARK).agg(*[F.count(c) for c in columns]).first()
        rows += [(table, column, n) for column, n in zip(columns, found)]
    spark = marked["host"].sparkSession
    return spark.createDataFrame(rows, "table_name string, column_name string, erased bigint")


def erase_marked(table: str, marked: DataFrame) -> DataFrame:
    """The table with NULL for the personal values of the marked rows, and without the flag."""
    empty = {c: F.when(~F.col(MARK), F.col(c)) for c in PERSONAL[table]}
    return marked.withColumns(empty).drop(MARK)
