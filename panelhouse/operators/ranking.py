"""Ranks, percent positions and quantiles within few, very large groups.

The warehouse ranks values per indicator with all areas and years pooled, and one
indicator can hold a large share of all rows. A window partitioned by the group alone
would push that whole group through one task, so these operators never do that:

1. Count rows per distinct (group, value): a histogram. Partial aggregation collapses
   repeated values before the shuffle, so a hot value costs one row.
2. Range-partition the histogram on (group, value). Each partition holds a contiguous
   slice of the sorted values; a big group is spread over many partitions.
3. Inside each partition, a running sum gives the rows before each value in that slice;
   the per-slice totals (at most partitions + groups rows) give each slice's offset.

Rank and quantile lookups then join the histogram back. The approximate variants skip
the histogram: one mergeable ``percentile_approx`` sketch per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelhouse.sources.store import materialize

# Grade cut-offs as quantiles: A above the 0.7 quantile, B above 0.55, C above 0.4.
GRADE_QUANTILES = (("threshold_grade_a", 0.7), ("threshold_grade_b", 0.55), ("threshold_grade_c", 0.4))
# Steps between the smallest and the largest value at which a sketch is read.
SKETCH_STEPS = 1000


def _keyed(df: DataFrame, cols: Sequence[str], tag: str) -> tuple[DataFrame, list[str]]:
    """``df`` with ``cols`` renamed under ``tag``, so a join back to the table it came
    from never has two columns of one name."""
    names = [f"_{tag}_{c}" for c in cols]
    return df.withColumnsRenamed(dict(zip(cols, names))), names


def _null_safe_on(left_cols: Sequence[str], right_cols: Sequence[str]) -> Column:
    conds = [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left_cols, right_cols)]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def value_histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """(group..., value, n_rows): rows per distinct value of each group."""
    return df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("n_rows"))


def prefix_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    count_col: str = "n_rows",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``rows_before`` (sum of ``count_col`` over rows of the group with a smaller
    ``order_col``) and ``group_size`` (sum over the whole group).

    ``order_col`` must be unique within a group, as it is in a histogram. The range-
    partitioned input is checkpointed once, so both the running sums and the slice totals
    read the same slices, also when a task is retried.
    """
    groups = list(group_cols)
    n_parts = _partitions(df, partitions)
    ranged = materialize(
        df.repartitionByRange(n_parts, *groups, order_col).withColumn("_slice", F.spark_partition_id())
    )
    in_slice = (Window.partitionBy("_slice", *groups).orderBy(order_col)
                .rowsBetween(Window.unboundedPreceding, -1))
    with_local = ranged.withColumn("_local_before", F.coalesce(F.sum(count_col).over(in_slice), F.lit(0)))
    totals = ranged.groupBy("_slice", *groups).agg(F.sum(count_col).alias("_slice_rows"))
    by_group = Window.partitionBy(*groups)
    offsets = totals.select(
        "_slice", *groups,
        F.coalesce(F.sum("_slice_rows").over(by_group.orderBy("_slice")
                                            .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_slice_rows").over(by_group).alias("group_size"),
    )
    offsets, off_keys = _keyed(offsets, ["_slice", *groups], "off")
    # At most one row per slice and group that the slice touches.
    joined = with_local.join(F.broadcast(offsets), _null_safe_on(["_slice", *groups], off_keys))
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_local_before")).cast("long").alias("rows_before"),
        F.col("group_size").cast("long").alias("group_size"),
    )


def ranked_histogram(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     partitions: int | None = None) -> DataFrame:
    """(group..., value, n_rows, rows_before, group_size) over non-null values of ``df``."""
    return prefix_counts(value_histogram(df, group_cols, value_col), group_cols, value_col,
                         partitions=partitions)


def percent_positions(
    population: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "value",
    ranked: DataFrame | None = None,
) -> DataFrame:
    """Each population row with ``group_size``, ``rank`` (1 + rows with a strictly smaller
    value; ties share the lowest rank) and ``q_position`` = (rank - 1) / (size - 1) * 100,
    null in a group of one."""
    ranked = ranked if ranked is not None else ranked_histogram(population, group_cols, value_col)
    keys = [*group_cols, value_col]
    stats, stat_keys = _keyed(ranked.select(*keys, "rows_before", "group_size"), keys, "st")
    joined = population.join(stats, _null_safe_on(keys, stat_keys))
    rank = (F.col("rows_before") + 1).cast("long")
    return joined.select(
        *population.columns,
        F.col("group_size"),
        rank.alias("rank"),
        position_from_rank(rank, F.col("group_size")).alias("q_position"),
    )


def position_from_rank(rank: Column, group_size: Column) -> Column:
    """(rank - 1) / (group_size - 1) * 100, null when the group has one row."""
    return F.try_divide((rank - 1).cast("double"), (group_size - 1).cast("double")) * 100.0


def exact_quantiles(
    population: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "value",
    quantiles: Sequence[tuple[str, float]] = GRADE_QUANTILES,
    ranked: DataFrame | None = None,
) -> DataFrame:
    """One row per non-empty group with one column per named quantile.

    With the n values sorted as v0 … v(n−1) and h = p·(n − 1), the quantile is
    v⌊h⌋ + (h − ⌊h⌋)·(v⌊h⌋+1 − v⌊h⌋), or v⌊h⌋ when h is whole. The positions to look up
    (two per quantile and group) form a table of 2·len(quantiles) rows per group, which is
    broadcast: the operator is meant for a modest number of groups.
    """
    groups = list(group_cols)
    ranked = ranked if ranked is not None else ranked_histogram(population, groups, value_col)
    sizes = ranked.select(*groups, "group_size").distinct()
    probs = F.array(*[F.struct(F.lit(name).alias("q_name"), F.lit(p).alias("p")) for name, p in quantiles])
    wanted = (
        sizes.select(*groups, "group_size", F.inline(probs))
        .withColumn("h", F.col("p") * (F.col("group_size") - 1))
        .withColumn("k0", F.floor("h").cast("long"))
        .withColumn("frac", F.col("h") - F.col("k0"))
        .withColumn("k", F.explode(F.array(F.col("k0"), F.when(F.col("frac") > 0, F.col("k0") + 1))))
        .where(F.col("k").isNotNull())
    )
    wanted, want_keys = _keyed(wanted.drop("group_size"), groups, "want")
    cover = (_null_safe_on(groups, want_keys)
             & (F.col("rows_before") <= F.col("k"))
             & (F.col("k") < F.col("rows_before") + F.col("n_rows")))
    found = ranked.join(F.broadcast(wanted), cover).select(
        *groups, "q_name", "frac", (F.col("k") - F.col("k0")).alias("upper"), F.col(value_col).alias("v"),
    )
    per_q = found.groupBy(*groups, "q_name").agg(
        F.max(F.when(F.col("upper") == 0, F.col("v"))).alias("v0"),
        F.max(F.when(F.col("upper") == 1, F.col("v"))).alias("v1"),
        F.max("frac").alias("frac"),
    ).withColumn(
        "q", F.when(F.col("frac") > 0, F.col("v0") + F.col("frac") * (F.col("v1") - F.col("v0")))
        .otherwise(F.col("v0"))
    )
    return per_q.groupBy(*groups).agg(
        *[F.max(F.when(F.col("q_name") == name, F.col("q"))).alias(name) for name, _ in quantiles]
    )


def approx_quantiles(
    population: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "value",
    quantiles: Sequence[tuple[str, float]] = GRADE_QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Interpolated quantiles from one mergeable sketch per group.

    The sketch is read at ``SKETCH_STEPS + 1`` even fractions. The values at the two ranks
    around a quantile come from the nearest fractions, so the rank error is about
    ``1 / (2 * SKETCH_STEPS) + 1 / accuracy`` of the group at every size.
    """
    v = F.col(value_col)
    fractions = [i / SKETCH_STEPS for i in range(SKETCH_STEPS + 1)]
    sketches = population.groupBy(*group_cols).agg(
        F.percentile_approx(v, fractions, accuracy).alias("_values"), F.count(v).alias("_n"))

    def at_rank(rank: Column) -> Column:
        inside = F.least(rank, F.col("_n") - 1)
        return F.get("_values", F.round((inside + 0.5) / F.col("_n") * SKETCH_STEPS).cast("int"))

    def quantile(p: float) -> Column:
        place = (F.col("_n") - 1) * F.lit(p)
        low = F.floor(place)
        return at_rank(low) + (place - low) * (at_rank(low + 1) - at_rank(low))

    return sketches.select(*group_cols, *[F.when(F.col("_n") > 0, quantile(p)).alias(name) for name, p in quantiles])


def approx_percent_positions(
    population: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "value",
    steps: int = 100,
    accuracy: int = 10_000,
) -> DataFrame:
    """Each population row with an approximate ``q_position``, null in a group of one.

    One aggregate gives each group's size and its values at ``steps + 1`` evenly spaced
    fractions (a mergeable ``percentile_approx`` sketch, exact for groups under
    ``accuracy`` rows). A row whose value lies in (bound_i, bound_i+1] has between i/steps
    and (i+1)/steps of its group below it; the midpoint is used, scaled to the 0–100
    position. The error is at most about (50/steps + 100/accuracy)·n/(n − 1) points, and
    rows at the group's minimum get exactly 0. The bounds table (steps + 2 rows per
    group) is broadcast and each row probes its group's intervals, so the rows are read
    once more and never shuffled.
    """
    groups = list(group_cols)
    v = F.col(value_col)
    fractions = [i / steps for i in range(steps + 1)]
    bounds = population.groupBy(*groups).agg(
        F.percentile_approx(v, fractions, accuracy).alias("_bounds"),
        F.count(F.lit(1)).alias("_n"),
    )
    spans = bounds.select(*groups, "_n", F.posexplode("_bounds").alias("_i", "_lo")).withColumn(
        "_hi", F.lead("_lo").over(Window.partitionBy(*groups).orderBy("_i"))
    )
    # The values at or below the group's minimum: nothing is below them.
    floor_spans = bounds.select(*groups, "_n", F.lit(-1).alias("_i"),
                                F.lit(None).cast("double").alias("_lo"), F.col("_bounds")[0].alias("_hi"))
    # Values above the sketch's largest bound, if the sketch missed any.
    top_spans = bounds.select(*groups, "_n", F.lit(steps).alias("_i"), F.col("_bounds")[steps].alias("_lo"),
                              F.lit(None).cast("double").alias("_hi"))
    intervals = spans.where(F.col("_hi") > F.col("_lo")).unionByName(floor_spans).unionByName(top_spans)
    intervals, iv_keys = _keyed(intervals, groups, "iv")
    inside = (_null_safe_on(groups, iv_keys)
              & (F.col("_lo").isNull() | (v > F.col("_lo")))
              & (F.col("_hi").isNull() | (v <= F.col("_hi"))))
    below_share = F.when(F.col("_i") < 0, F.lit(0.0)).otherwise((F.col("_i") + 0.5) / steps)
    n = F.col("_n").cast("double")
    est = F.when(F.col("_n") > 1, F.least(F.greatest(below_share * n / (n - 1) * 100.0, F.lit(0.0)), F.lit(100.0)))
    # One row per group and interval: the operator is meant for a modest number of groups.
    return population.join(F.broadcast(intervals), inside).select(*population.columns, est.alias("q_position"))
