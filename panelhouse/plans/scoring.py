"""Ranks, computed thresholds and grades over the prepared observations.

The ranked population is every observed cell with a value outside the national total,
grouped by indicator with all years pooled. It comes from ``Prepared.matched``, so none
of these jobs scans the full grid except where a dense output is asked for, and then the
grid only meets per-indicator thresholds (a broadcast of one row per indicator).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.functions.values import is_rankable
from panelhouse.operators import ranking
from panelhouse.operators.facts import THRESHOLD_COLUMNS, rounded_thresholds, thresholds_in_use, with_grade
from panelhouse.operators.reshape import GRID_COLUMNS, area_members, indicator_members, year_members
from panelhouse.plans.observations import (
    DENSE_COLUMNS,
    DENSE_SQL,
    GRID_SQL,
    SELECTED_OBSERVATIONS_SQL,
    Prepared,
    prepare,
)

GROUP = ["indicator_code"]


def ranked_population(prep: Prepared) -> DataFrame:
    """The population's histogram per indicator with prefix counts (checkpointed once)."""
    return ranking.ranked_histogram(prep.population, GROUP, "value")


def computed_thresholds(prep: Prepared, ranked: DataFrame | None = None) -> DataFrame:
    """Exact interpolated 0.7 / 0.55 / 0.4 quantiles per indicator (unrounded)."""
    ranked = ranked if ranked is not None else ranked_population(prep)
    return ranking.exact_quantiles(prep.population, GROUP, "value", ranked=ranked)


def percent_positions(prep: Prepared, ranked: DataFrame | None = None) -> DataFrame:
    ranked = ranked if ranked is not None else ranked_population(prep)
    return ranking.percent_positions(prep.population, GROUP, "value", ranked=ranked)


def graded_dense(prep: Prepared, thresholds: DataFrame) -> DataFrame:
    """Dense rows with a letter grade from ``thresholds`` (one row per indicator). Cells
    without an observation have no value and so no grade; only observed rows meet the
    thresholds."""
    observed = with_grade(prep.matched.select(*DENSE_COLUMNS), thresholds)
    empty = prep.missing.select(*GRID_COLUMNS, F.lit(None).cast("double").alias("value"),
                                F.lit(None).cast("string").alias("grade"))
    return observed.unionByName(empty)


def dense_with_group_stats(prep: Prepared) -> DataFrame:
    """Dense rows with q_position and the indicator's computed thresholds on rankable rows.

    Rankable dense rows are exactly the population rows, so they are taken from the
    population with its positions; the remaining dense rows get nulls. No dense row is
    joined against the histogram.
    """
    ranked = ranked_population(prep)
    thresholds = computed_thresholds(prep, ranked)
    positioned = percent_positions(prep, ranked).select(*DENSE_COLUMNS, "q_position")
    with_stats = positioned.join(F.broadcast(thresholds), "indicator_code", "left")
    nulls = [F.lit(None).cast("double").alias(c) for c in ("q_position", *THRESHOLD_COLUMNS)]
    others = prep.matched.where(~is_rankable("value", "area_code")).select(*DENSE_COLUMNS, *nulls).unionByName(
        prep.missing.select(*GRID_COLUMNS, F.lit(None).cast("double").alias("value"), *nulls))
    cols = [*DENSE_COLUMNS, "q_position", *THRESHOLD_COLUMNS]
    return with_stats.select(*cols).unionByName(others.select(*cols))


def ranked_fact_source(prep: Prepared, ranked: DataFrame | None = None) -> DataFrame:
    """Dense rows with a value and their q_position: rankable rows from the population,
    national-total rows with a null position. Built without the grid."""
    positioned = percent_positions(prep, ranked).select(*DENSE_COLUMNS, "q_position")
    national = prep.matched.where(F.col("value").isNotNull() & ~is_rankable("value", "area_code")).select(
        *DENSE_COLUMNS, F.lit(None).cast("double").alias("q_position"))
    return positioned.unionByName(national)


def coverage(prep: Prepared) -> DataFrame:
    """Per (indicator_code, year) of the grid: dense rows, rows with a value, and distinct
    area codes with a value, computed from the matched rows and member counts.

    A grid cell with m observations gives max(1, m) dense rows, so
    n_rows = cells − matched cells + matched rows, where cells = areas × indicator rows.
    """
    n_areas = area_members(prep.masters.area).agg(F.count(F.lit(1)).alias("_areas"))
    per_code = (indicator_members(prep.masters.indicator).groupBy("indicator_code")
                .agg(F.count(F.lit(1)).alias("_rows_per_area")))
    cells = per_code.crossJoin(F.broadcast(year_members(prep.masters.year))).crossJoin(F.broadcast(n_areas))
    m = prep.matched
    matched = m.groupBy("indicator_code", "year").agg(
        F.count(F.lit(1)).alias("_matched_rows"),
        F.count_distinct(F.struct("area_code", "area_name", "indicator_name", "unit")).alias("_matched_cells"),
        F.count("value").alias("n_values"),
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("area_code"))).alias("n_areas"),
    )
    joined = cells.join(matched, ["indicator_code", "year"], "left")
    return joined.select(
        "indicator_code", "year",
        (F.col("_areas") * F.col("_rows_per_area") - F.coalesce(F.col("_matched_cells"), F.lit(0))
         + F.coalesce(F.col("_matched_rows"), F.lit(0))).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_values"), F.lit(0)).cast("long").alias("n_values"),
        F.coalesce(F.col("n_areas"), F.lit(0)).cast("long").alias("n_areas"),
    )


# Jobs over a folder of input tables -------------------------------------------------

def indicator_percent_position_job(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each value within its indicator (all areas and years pooled) as 0–100."""
    return percent_positions(prepare(spark, root)).select(
        "area_code", "indicator_code", "year", "value", "group_size", "rank", "q_position")


def approx_percent_position_job(spark: SparkSession, root: str) -> DataFrame:
    """``indicator_percent_position_job`` within one point, from per-indicator sketches."""
    prep = prepare(spark, root)
    return ranking.approx_percent_positions(prep.population, GROUP, "value").select(
        "area_code", "indicator_code", "year", "value", "q_position")


def indicator_quantile_thresholds_job(spark: SparkSession, root: str) -> DataFrame:
    """The interpolated 0.7, 0.55 and 0.4 quantiles per indicator: grade A, B, C cut-offs."""
    return computed_thresholds(prepare(spark, root)).select("indicator_code", *THRESHOLD_COLUMNS)


def approx_indicator_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """The grade cut-off quantiles within a small rank error, from mergeable sketches."""
    prep = prepare(spark, root)
    return ranking.approx_quantiles(prep.population, GROUP, "value").select("indicator_code", *THRESHOLD_COLUMNS)


def dense_with_group_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Dense rows with their percent position and their indicator's computed thresholds."""
    return dense_with_group_stats(prepare(spark, root))


def grade_each_area_indicator_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Letter grade of every area on every indicator in every year, from thresholds computed
    from the data (rounded to 6 places). Needs no stored state."""
    prep = prepare(spark, root)
    thresholds = rounded_thresholds(computed_thresholds(prep))
    return graded_dense(prep, thresholds).select("area_code", "indicator_code", "year", "value", "grade")


def grade_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Grades per indicator and year under the hand-kept thresholds."""
    prep = prepare(spark, root)
    graded = with_grade(prep.population, thresholds_in_use(prep.masters.indicator))
    return (graded.groupBy("indicator_code", "year", "grade").agg(F.count(F.lit(1)).alias("n")))


def grade_shift_hand_vs_computed_job(spark: SparkSession, root: str) -> DataFrame:
    """Per indicator, how hand-kept and computed thresholds grade the same rows."""
    prep = prepare(spark, root)
    hand = thresholds_in_use(prep.masters.indicator)
    computed = rounded_thresholds(computed_thresholds(prep))
    graded = with_grade(with_grade(prep.population, hand, "hand_grade"), computed, "computed_grade")
    return graded.groupBy("indicator_code", "hand_grade", "computed_grade").agg(F.count(F.lit(1)).alias("n"))


def indicator_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Per indicator and year, how much of the area grid carries a value."""
    return coverage(prepare(spark, root))


def export_rows(prep: Prepared, thresholds: DataFrame) -> DataFrame:
    """Indicator master rows with the computed thresholds beside the hand-kept ones."""
    computed = thresholds.select(
        "indicator_code",
        *[F.col(c).alias(c.replace("threshold_", "computed_")) for c in THRESHOLD_COLUMNS])
    return prep.masters.indicator.join(F.broadcast(computed), "indicator_code", "left").select(
        *prep.masters.indicator.columns, *[c.replace("threshold_", "computed_") for c in THRESHOLD_COLUMNS])



# Reference SQL (DuckDB dialect) for the jobs above, over views named like the input tables.

_PREPARED = f"WITH {SELECTED_OBSERVATIONS_SQL},{GRID_SQL},{DENSE_SQL}"
_QUANTILES = """
quantiles AS (
  SELECT indicator_code, quantile_cont(value, 0.7) AS threshold_grade_a,
         quantile_cont(value, 0.55) AS threshold_grade_b, quantile_cont(value, 0.4) AS threshold_grade_c
  FROM pop GROUP BY indicator_code),
rounded AS (
  SELECT indicator_code, round(threshold_grade_a, 6) AS threshold_grade_a,
         round(threshold_grade_b, 6) AS threshold_grade_b, round(threshold_grade_c, 6) AS threshold_grade_c
  FROM quantiles),
hand AS (
  SELECT indicator_code, threshold_grade_a, threshold_grade_b, threshold_grade_c FROM indicator_master
  QUALIFY row_number() OVER (PARTITION BY indicator_code ORDER BY row_no DESC) = 1)"""
_POSITIONS = """
positions AS (
  SELECT *, count(*) OVER (PARTITION BY indicator_code) AS group_size,
         rank() OVER (PARTITION BY indicator_code ORDER BY value) AS rank
  FROM pop)"""
_Q_POSITION = "CASE WHEN group_size = 1 THEN NULL ELSE (rank - 1)::DOUBLE / (group_size - 1) * 100 END"


def grade_sql(t: str, row: str = "") -> str:
    """The letter-grade CASE over ``value`` and ``area_code`` (of alias ``row``, if given)
    and the thresholds of alias ``t``."""
    r = f"{row}." if row else ""
    return (f"CASE WHEN {r}value IS NULL OR {r}area_code = '00' THEN NULL "
            f"WHEN {r}value > {t}.threshold_grade_a THEN 'A' WHEN {r}value > {t}.threshold_grade_b THEN 'B' "
            f"WHEN {r}value > {t}.threshold_grade_c THEN 'C' ELSE 'D' END")


INDICATOR_QUANTILE_THRESHOLDS_SQL = f"{_PREPARED},{_QUANTILES} SELECT * FROM quantiles"

INDICATOR_PERCENT_POSITION_SQL = f"""{_PREPARED},{_POSITIONS}
SELECT area_code, indicator_code, year, value, group_size, rank, {_Q_POSITION} AS q_position FROM positions"""

GRADE_EACH_AREA_INDICATOR_YEAR_SQL = f"""{_PREPARED},{_QUANTILES}
SELECT d.area_code, d.indicator_code, d.year, d.value, {grade_sql('r', 'd')} AS grade
FROM dense d LEFT JOIN rounded r ON d.indicator_code = r.indicator_code"""

DENSE_WITH_GROUP_STATS_SQL = f"""{_PREPARED},{_QUANTILES},{_POSITIONS},
stats AS (
  SELECT DISTINCT indicator_code, value, {_Q_POSITION} AS q_position FROM positions)
SELECT d.*, CASE WHEN d.value IS NOT NULL AND d.area_code <> '00' THEN s.q_position END AS q_position,
       CASE WHEN d.value IS NOT NULL AND d.area_code <> '00' THEN q.threshold_grade_a END AS threshold_grade_a,
       CASE WHEN d.value IS NOT NULL AND d.area_code <> '00' THEN q.threshold_grade_b END AS threshold_grade_b,
       CASE WHEN d.value IS NOT NULL AND d.area_code <> '00' THEN q.threshold_grade_c END AS threshold_grade_c
FROM dense d
LEFT JOIN stats s ON d.indicator_code = s.indicator_code AND d.value = s.value
LEFT JOIN quantiles q ON d.indicator_code = q.indicator_code"""

GRADE_DISTRIBUTION_SQL = f"""{_PREPARED},{_QUANTILES},
graded AS (SELECT d.indicator_code, d.year, {grade_sql('h', 'd')} AS grade
           FROM dense d LEFT JOIN hand h ON d.indicator_code = h.indicator_code)
SELECT indicator_code, year, grade, count(*) AS n FROM graded WHERE grade IS NOT NULL GROUP BY ALL"""

GRADE_SHIFT_HAND_VS_COMPUTED_SQL = f"""{_PREPARED},{_QUANTILES},
graded AS (SELECT p.indicator_code, {grade_sql('h', 'p')} AS hand_grade, {grade_sql('r', 'p')} AS computed_grade
           FROM pop p LEFT JOIN hand h ON p.indicator_code = h.indicator_code
           LEFT JOIN rounded r ON p.indicator_code = r.indicator_code)
SELECT indicator_code, hand_grade, computed_grade, count(*) AS n FROM graded GROUP BY ALL"""

INDICATOR_COVERAGE_SQL = f"""{_PREPARED}
SELECT indicator_code, year, count(*) AS n_rows, count(value) AS n_values,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN area_code END) AS n_areas
FROM dense GROUP BY indicator_code, year"""

EXPORT_INDICATOR_THRESHOLDS_SQL = f"""{_PREPARED},{_QUANTILES}
SELECT m.*, q.threshold_grade_a AS computed_grade_a, q.threshold_grade_b AS computed_grade_b,
       q.threshold_grade_c AS computed_grade_c
FROM indicator_master m LEFT JOIN quantiles q ON m.indicator_code = q.indicator_code"""
