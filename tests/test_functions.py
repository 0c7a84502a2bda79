import hashlib
import random
import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from rentscope.functions import exact_median, exact_ratio, mean_half_away, pseudonym, round_half_away, round_half_even
from rentscope.functions.medians import median_rollup_sql
from rentscope.functions.rounding import exact_ratio_sql


def test_round_half_even_one_place(spark):
    df = spark.createDataFrame([(25.25,), (1.25,), (0.25,), (0.35,), (21.5,), (-0.25,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert got == [25.2, 1.2, 0.2, 0.4, 21.5, -0.2]


def test_rates_are_rounded_once_from_exact_values(spark):
    df = spark.createDataFrame([(39, 365), (1, 32), (0, 5)], "a bigint, b bigint")
    got = [r[0] for r in df.select(round_half_away(exact_ratio_sql("a", "b"), 4)).collect()]
    assert got == [0.1068, 0.0313, 0.0]


def test_exact_ratio_of_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(3, 0)], "a bigint, b bigint")
    assert df.select(exact_ratio("a", "b")).first()[0] is None


def test_mean_half_away_matches_exact_decimal_rounding(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(200):
        n = rng.randint(1, 50000)
        total = Decimal(rng.randint(-10**9, 10**9)) / 100
        rows.append((total, n))
    rows += [(Decimal("200.01"), 2), (Decimal("-200.01"), 2), (Decimal("0.00"), 3)]
    df = spark.createDataFrame(rows, "total decimal(20,2), n bigint")
    got = [r[0] for r in df.select(mean_half_away("total", "n", 2, total_scale=2)).collect()]
    for (total, n), value in zip(rows, got):
        q = abs(total) / n
        want = float(q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) * (1 if total >= 0 else -1)
        assert value == pytest.approx(want, abs=1e-12), (total, n)


def test_mean_half_away_of_zero_count_is_null(spark):
    df = spark.createDataFrame([(5, 0)], "t bigint, n bigint")
    assert df.select(mean_half_away("t", "n", 2)).first()[0] is None


def test_pseudonym_matches_sha256_and_keeps_null(spark):
    df = spark.createDataFrame([(901,), (-17,), (None,)], "id bigint")
    got = [r[0] for r in df.select(pseudonym(F.col("id"), "k7salt")).collect()]
    assert got[0] == hashlib.sha256(b"k7salt_901").hexdigest()[:12]
    assert got[1] == hashlib.sha256(b"k7salt_-17").hexdigest()[:12]
    assert got[2] is None


def test_exact_median_equals_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for g in ["a", "b", "c", None]:
        for _ in range(rng.randint(1, 40)):
            rows.append((g, rng.choice([None, float(rng.randint(0, 20))])))
    rows.append(("hot", 5.0))
    rows += [("hot", float(v)) for v in range(1000)]
    rows.append(("nulls", None))
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        values = [v for k, v in rows if k == g and v is not None]
        if values:
            want[g] = statistics.median(values)
    assert got == pytest.approx(want)


def test_median_rollup_equals_brute_force(spark):
    rng = random.Random(23)
    rows = []
    for g in ["a", "b", None]:
        for _ in range(rng.randint(1, 30)):
            rows.append((g, rng.choice([None, Decimal(rng.randint(0, 900)) / 100]), rng.choice([None, rng.randint(1, 9)])))
    rows += [("hot", Decimal(v % 37), v % 5) for v in range(2000)]
    rows += [("nulls", None, 3), ("nulls", None, None)]
    df = spark.createDataFrame(rows, "g string, v decimal(12,2), w int").repartition(6)
    partials = [("rows", "count(1)"), ("w_total", "sum(w)"), ("w_n", "count(w)"), ("v_total", "sum(v)")]
    statement = median_rollup_sql("{src}", ["g"], "v", partials, "median")
    got = {r.g: r.asDict() for r in spark.sql(statement, src=df).collect()}
    assert set(got) == {r[0] for r in rows}
    for g, out in got.items():
        group = [r for r in rows if r[0] == g]
        values = [v for _, v, _ in group if v is not None]
        weights = [w for _, _, w in group if w is not None]
        assert out["rows"] == len(group)
        assert out["w_n"] == len(weights)
        assert out["w_total"] == (sum(weights) if weights else None)
        assert out["v_total"] == (sum(values) if values else None)
        assert out["median"] == (statistics.median(values) if values else None)
