"""Exact, interpolated median per group that scales past memory.

``percentile`` and ``median`` keep every distinct value of a group in one in-memory
map. Here each group's values are first counted per distinct value (a map-side
combined aggregate), then a running sum over the value order finds the two middle
ranks. The running sum is a window that spills to disk, so a group that holds a third
of all rows is still handled, and only distinct values ever reach the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def _q(name: str) -> str:
    return f"`{name}`"


def exact_median_sql(source: str, keys: Sequence[str], value: str, alias: str = "median") -> str:
    """A SELECT over the relation ``source`` giving :func:`exact_median`'s rows.

    ``source`` is any SQL relation (a table name, a ``{placeholder}`` of
    ``spark.sql``, or a named subquery), so the median can sit inside a larger
    statement that Spark analyzes once.
    """
    ks = [_q(c) for c in keys]
    k = ", ".join(ks)
    v = _q(value)
    lo = "(_from <= _lo AND _lo <= _upto)"
    hi = "(_from <= _hi AND _hi <= _upto)"
    counted = f"SELECT {k}, {v} AS _v, count(1) AS _n FROM {source} WHERE {v} IS NOT NULL GROUP BY {k}, {v}"
    running = (
        f"SELECT {k}, _v, _n, "
        f"sum(_n) OVER (PARTITION BY {k} ORDER BY _v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _upto, "
        f"sum(_n) OVER (PARTITION BY {k}) AS _total FROM ({counted}) AS _counted"
    )
    ranked = (
        f"SELECT {k}, _v, _upto - _n + 1 AS _from, _upto, (_total + 1) div 2 AS _lo, _total div 2 + 1 AS _hi "
        f"FROM ({running}) AS _running"
    )
    return (
        f"SELECT {k}, (max(CASE WHEN {lo} THEN _v END) + max(CASE WHEN {hi} THEN _v END)) / 2 AS {_q(alias)} "
        f"FROM ({ranked}) AS _ranked WHERE {lo} OR {hi} GROUP BY {k}"
    )


def median_rollup_sql(
    source: str,
    keys: Sequence[str],
    value: str,
    partials: Sequence[tuple[str, str]],
    alias: str = "median",
) -> str:
    """A SELECT of per-group totals and the exact median of ``value``, in one pass.

    ``partials`` are (name, aggregate) pairs whose aggregate is a count or a sum; rows
    are first reduced to one per group and distinct value with every partial (NULL
    values form a row of their own, counted in the totals but not in the median), the
    running count over the value order then finds the middle ranks, and the last
    aggregate adds the partials up per group. Groups whose values are all NULL get a
    NULL median. Internal columns start with ``_mr_``; partial names must not.
    """
    ks = [_q(c) for c in keys]
    k = ", ".join(ks)
    v = _q(value)
    parts = ", ".join(f"{agg} AS {_q(name)}" for name, agg in partials)
    counted = (
        f"SELECT {k}, {v} AS _mr_v, count({v}) AS _mr_n, {parts} FROM {source} GROUP BY {k}, {v}"
    )
    running = (
        f"SELECT *, "
        f"sum(_mr_n) OVER (PARTITION BY {k} ORDER BY _mr_v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _mr_upto, "
        f"sum(_mr_n) OVER (PARTITION BY {k}) AS _mr_total FROM ({counted}) AS _mr_counted"
    )
    lo = "(_mr_upto - _mr_n + 1 <= (_mr_total + 1) div 2 AND (_mr_total + 1) div 2 <= _mr_upto)"
    hi = "(_mr_upto - _mr_n + 1 <= _mr_total div 2 + 1 AND _mr_total div 2 + 1 <= _mr_upto)"
    totals = ", ".join(f"sum({_q(name)}) AS {_q(name)}" for name, _ in partials)
    return (
        f"SELECT {k}, {totals}, "
        f"(max(CASE WHEN {lo} THEN _mr_v END) + max(CASE WHEN {hi} THEN _mr_v END)) / 2 AS {_q(alias)} "
        f"FROM ({running}) AS _mr_running GROUP BY {k}"
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str, alias: str = "median") -> DataFrame:
    """One row per group of ``keys`` with at least one non-NULL ``value``.

    The result is the middle value, or the mean of the two middle values when the
    count is even, over non-NULL values. Decimal inputs stay exact; the column keeps
    Spark's type for ``(a + b) / 2``. Groups with only NULL values have no row.
    """
    return df.sparkSession.sql(exact_median_sql("{source}", keys, value, alias), source=df)
