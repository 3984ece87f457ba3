"""Facts: surrogate keys, grades and the reports built on them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelhouse.functions.values import grade
from panelhouse.operators.reshape import keep_last

THRESHOLD_COLUMNS = ("threshold_grade_a", "threshold_grade_b", "threshold_grade_c")
GRADED_FACT_COLUMNS = ("dim_year_id", "dim_indicator_id", "dim_location_id", "value", "relative_value")
RANKED_FACT_COLUMNS = ("dim_year_id", "dim_indicator_id", "dim_area_id", "value", "grade_index")
# Decimal places kept in computed thresholds before grading, so that a value equal to a
# threshold grades the same whatever the last bits of the interpolation.
THRESHOLD_DECIMALS = 6
# Rows without a value that one task of an ordered fact passes on; it neither sorts nor keeps them.
EMPTY_ROWS_PER_TASK = 4_000_000


def thresholds_in_use(indicator_master: DataFrame) -> DataFrame:
    """Hand-kept thresholds per indicator_code from its last master row (nulls kept)."""
    return keep_last(indicator_master.select("indicator_code", *THRESHOLD_COLUMNS, "row_no"),
                     ["indicator_code"], ["row_no"]).select("indicator_code", *THRESHOLD_COLUMNS)


def rounded_thresholds(thresholds: DataFrame, decimals: int = THRESHOLD_DECIMALS) -> DataFrame:
    return thresholds.select("indicator_code", *[F.round(c, decimals).alias(c) for c in THRESHOLD_COLUMNS])


def with_grade(rows: DataFrame, thresholds: DataFrame, out_col: str = "grade") -> DataFrame:
    """Rows (with indicator_code, area_code, value) graded by per-indicator thresholds.

    The thresholds have one row per indicator, a fixed-size set, and are broadcast.
    Indicators without thresholds grade 'D' wherever a grade is due.
    """
    joined = rows.join(F.broadcast(thresholds.select("indicator_code", *THRESHOLD_COLUMNS)),
                       "indicator_code", "left")
    return joined.withColumn(out_col, grade("value", *THRESHOLD_COLUMNS, "area_code")).drop(*THRESHOLD_COLUMNS)


def resolve_surrogate_keys(staging: DataFrame, dim_year: DataFrame, dim_location: DataFrame,
                           dim_indicator: DataFrame, location_id_name: str = "dim_location_id") -> DataFrame:
    """Staging rows with their business keys swapped for dimension ids (inner joins, exact
    text). The year and indicator dimensions are fixed-size and broadcast; the location
    dimension grows with the areas and is left to adaptive execution, which broadcasts it
    only when its measured size allows and otherwise shuffles both sides by area code."""
    years = F.broadcast(dim_year.select(F.col("year"), F.col("id").alias("dim_year_id")))
    indicators = F.broadcast(dim_indicator.select("indicator_code", F.col("id").alias("dim_indicator_id")))
    locations = dim_location.select("area_code", F.col("id").alias(location_id_name))
    return staging.join(years, "year").join(indicators, "indicator_code").join(locations, "area_code")


def resolve_packed_keys(staging: DataFrame, dim_indicator: DataFrame) -> DataFrame:
    """Packed staging rows, which carry their ``location_ids`` and ``years``, with the ids of
    their location and indicator. The years stay packed; see ``with_year_ids``."""
    indicators = F.broadcast(dim_indicator.select("indicator_code", F.col("id").alias("dim_indicator_id")))
    located = staging.withColumn("dim_location_id", F.explode("location_ids")).drop("location_ids")
    return located.join(indicators, "indicator_code")


def with_year_ids(packed: DataFrame, dim_year: DataFrame) -> DataFrame:
    """One row for each of the ``years`` of a packed row that ``dim_year`` knows, with its id."""
    years = F.broadcast(dim_year.select("year", F.col("id").alias("dim_year_id")))
    return packed.withColumn("year", F.explode("years")).drop("years").join(years, "year").drop("year")


def graded_fact(resolved: DataFrame, thresholds: DataFrame, year: str = "dim_year_id") -> DataFrame:
    """The dense graded fact: ids, value, relative_value. Only indicators present in
    ``thresholds`` are kept (an inner join, as in the load). ``year`` is the column that says
    which years a row is for: 'years' if they are packed."""
    joined = resolved.join(F.broadcast(thresholds.select("indicator_code", *THRESHOLD_COLUMNS)), "indicator_code")
    return joined.select(
        year, "dim_indicator_id", "dim_location_id", "value",
        grade("value", *THRESHOLD_COLUMNS, "area_code").alias("relative_value"),
    )


def fact_order() -> list:
    """Fact order: value ascending with nulls last, then indicator id. The remaining ids
    only break ties, so a range partition can split a run of equal keys."""
    return [F.col("value").asc_nulls_last(), F.col("dim_indicator_id").asc(),
            F.col("dim_location_id").asc(), F.col("dim_year_id").asc()]


def in_fact_order(fact: DataFrame, dim_indicator: DataFrame, rows: int, dim_year: DataFrame | None = None) -> DataFrame:
    """The graded fact in its published order (see ``fact_order``); ``rows`` is about how many it has.
    With ``dim_year``, ``fact`` has its years packed, and they are unpacked where rows end up.

    Most rows of a dense fact have no value. They come last and only need their indicators in
    order, so they are dealt to the tasks of their indicator and never sorted or sampled. The
    rows with a value are sorted by themselves.
    """
    # Indicators are a fixed-size dimension, so numbering them in one task is cheap.
    places = dim_indicator.select(F.col("id").alias("dim_indicator_id")).distinct().withColumn(
        "_place", F.row_number().over(Window.orderBy("dim_indicator_id")) - 1)
    indicators = max(places.count(), 1)
    slices = max(math.ceil(rows / indicators / EMPTY_ROWS_PER_TASK), 1)
    task = F.col("_place") * slices + F.pmod(F.hash("dim_location_id"), F.lit(slices))
    empty = (fact.where(F.col("value").isNull()).drop("value", "relative_value")
             .join(F.broadcast(places), "dim_indicator_id")
             .repartitionById(indicators * slices, task.cast("int")).drop("_place")
             .withColumns({"value": F.lit(None).cast("double"), "relative_value": F.lit(None).cast("string")}))
    valued = fact.where(F.col("value").isNotNull())
    if dim_year is not None:
        empty, valued = with_year_ids(empty, dim_year), with_year_ids(valued, dim_year)
    return (valued.select(*GRADED_FACT_COLUMNS).orderBy(*fact_order())
            .union(empty.select(*GRADED_FACT_COLUMNS)))


def graded_fact_report(fact: DataFrame, dim_year: DataFrame, dim_location: DataFrame,
                       dim_indicator: DataFrame) -> DataFrame:
    """The graded fact joined by id to its dimensions, with readable columns. If its years are
    packed, they are unpacked last, so that only packed rows are shuffled to meet the locations."""
    years = F.broadcast(dim_year.select(F.col("id").alias("dim_year_id"), "year"))
    indicators = F.broadcast(dim_indicator.select(
        F.col("id").alias("dim_indicator_id"), "indicator_code", "indicator_name", "category_name", "unit"))
    locations = dim_location.select(F.col("id").alias("dim_location_id"), "area_code", "area_name",
                                    "region_name", "income_level_name")
    placed = fact.join(locations, "dim_location_id").join(indicators, "dim_indicator_id")
    if "years" in fact.columns:
        placed = with_year_ids(placed, dim_year)
    return (placed.join(years, "dim_year_id")
            .select("year", "area_code", "area_name", "region_name", "income_level_name", "indicator_code",
                    "indicator_name", "category_name", "unit", "value", "relative_value"))
