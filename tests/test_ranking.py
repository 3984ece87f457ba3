"""Distributed ranks and quantiles against a brute-force computation on made-up rows
with ties, a group of one, a hot value and a null group key."""

import bisect
import random

import pytest
from pyspark.sql import functions as F

from panelhouse.operators import ranking

GROUPS = {
    "hot": [5.0] * 300 + [float(i % 50) for i in range(400)] + [-1.5, 1e9],  # one value holds many rows
    "tiny": [42.0],  # a group of one
    "pair": [1.0, 2.0],
    "ties": [3.0, 3.0, 1.0, 1.0, 2.0, 3.0],
    None: [7.0, 8.0, 7.0],  # a null group key is a group like any other
}


def _rows():
    rows = []
    for g, values in GROUPS.items():
        for i, v in enumerate(values):
            rows.append((g, f"r{i}", v))
    random.Random(7).shuffle(rows)
    return rows


def _brute_rank(values, v):
    return 1 + sum(1 for x in values if x < v)


def _brute_quantile(values, p):
    s = sorted(values)
    h = p * (len(s) - 1)
    k = int(h // 1)
    frac = h - k
    return s[k] if frac == 0 else s[k] + frac * (s[k + 1] - s[k])


@pytest.fixture(scope="module")
def population(spark):
    return spark.createDataFrame(_rows(), "g string, id string, value double")


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_percent_positions_match_brute_force(spark, population, partitions):
    ranked = ranking.ranked_histogram(population, ["g"], "value", partitions=partitions)
    got = ranking.percent_positions(population, ["g"], "value", ranked=ranked).collect()
    assert len(got) == sum(len(v) for v in GROUPS.values())
    for r in got:
        values = GROUPS[r["g"]]
        rank = _brute_rank(values, r["value"])
        assert r["rank"] == rank and r["group_size"] == len(values)
        expected = None if len(values) == 1 else (rank - 1) / (len(values) - 1) * 100
        assert (r["q_position"] is None) == (expected is None)
        if expected is not None:
            assert r["q_position"] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("partitions", [1, 5])
def test_exact_quantiles_match_brute_force(spark, population, partitions):
    ranked = ranking.ranked_histogram(population, ["g"], "value", partitions=partitions)
    got = {r["g"]: r for r in ranking.exact_quantiles(population, ["g"], "value", ranked=ranked).collect()}
    assert set(got) == set(GROUPS)
    for g, values in GROUPS.items():
        for name, p in ranking.GRADE_QUANTILES:
            assert got[g][name] == pytest.approx(_brute_quantile(values, p), rel=1e-12, abs=1e-12)


def test_prefix_counts_number_rows_without_gaps(spark):
    df = spark.createDataFrame([(i * 3, f"k{i}") for i in range(500)], "row_no long, key string")
    out = ranking.prefix_counts(df.withColumn("one", F.lit(1)), [], "row_no", count_col="one",
                                partitions=7).collect()
    seq = sorted((r["row_no"], r["rows_before"]) for r in out)
    assert [b for _, b in seq] == list(range(500))


def test_approx_quantiles_are_exact_for_small_groups(spark, population):
    got = {r["g"]: r for r in ranking.approx_quantiles(population, ["g"], "value").collect()}
    for g, values in GROUPS.items():
        for name, p in ranking.GRADE_QUANTILES:
            assert got[g][name] == pytest.approx(_brute_quantile(values, p), rel=1e-9)


def test_approx_positions_within_one_point_for_large_groups(spark):
    rng = random.Random(3)
    values = [float(rng.randint(0, 5000)) for _ in range(30000)] + [17.0] * 10000
    df = spark.createDataFrame([("big", v) for v in values], "g string, value double")
    got = ranking.approx_percent_positions(df, ["g"], "value", accuracy=1000).collect()
    assert len(got) == len(values)
    s = sorted(values)
    n = len(values)
    for r in got[::97]:
        rank = bisect.bisect_left(s, r["value"]) + 1
        exact = (rank - 1) / (n - 1) * 100
        assert abs(r["q_position"] - exact) <= 1.0


def test_approx_positions_within_one_point_for_small_groups(spark, population):
    got = ranking.approx_percent_positions(population, ["g"], "value").collect()
    assert len(got) == sum(len(v) for v in GROUPS.values())
    for r in got:
        values = GROUPS[r["g"]]
        if len(values) == 1:
            assert r["q_position"] is None
            continue
        exact = (_brute_rank(values, r["value"]) - 1) / (len(values) - 1) * 100
        assert abs(r["q_position"] - exact) <= 1.0


def test_value_that_holds_half_a_group_is_joined_in_several_tasks(spark):
    """A value such as 0 or 100 can hold much of an indicator; adaptive execution splits it."""
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {key: spark.conf.get(key, None) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        rows = spark.range(0, 400_000, 1, 8).select(
            F.lit("I1").alias("g"), F.when(F.col("id") % 2 == 0, 0.0).otherwise(F.col("id").cast("double")).alias("value"),
            F.sha2(F.col("id").cast("string"), 256).alias("label"))
        positions = ranking.percent_positions(rows, ["g"])
        assert positions.where("value = 0 and rank = 1").count() == 200_000
        positions.collect()
        assert "skew=true" in positions._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
