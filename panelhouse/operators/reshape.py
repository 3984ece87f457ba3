"""Reshaping: wide to long, grid members, the area × indicator × year grid, densify, and
keep-one-row-per-key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelhouse.sources.tables import YEAR_COLUMNS

GRID_KEYS = ("area_name", "indicator_code", "year")
GRID_COLUMNS = ("area_code", "area_name", "indicator_code", "indicator_name", "unit", "year")
# Grid rows that one task emits: some tens of megabytes.
CELLS_PER_TASK = 500_000


def unpivot_years(wide: DataFrame, year_columns: Sequence[str] = YEAR_COLUMNS, also: Sequence[str] = ()) -> DataFrame:
    """One long row per wide row and year column: (file_id, area_name, indicator_code, year, raw).

    Null cells are kept, so the output has exactly ``len(year_columns)`` rows per input row.
    ``year`` is the column's year as text ('2018' for 'year_2018'). Runs as one Expand,
    with no shuffle. ``also`` names further columns of ``wide`` to keep.
    """
    years = [c.removeprefix("year_") for c in year_columns]
    renamed = wide.select(
        "file_id",
        F.col("province").alias("area_name"),
        F.col("indicator_id").alias("indicator_code"),
        *also,
        *[F.col(c).alias(y) for c, y in zip(year_columns, years)],
    )
    return renamed.unpivot(["file_id", "area_name", "indicator_code", *also], years, "year", "raw")


def area_members(area_master: DataFrame) -> DataFrame:
    """Distinct (area_code, area_name) of the repaired area master."""
    return area_master.select("area_code", "area_name").distinct()


def indicator_members(indicator_master: DataFrame) -> DataFrame:
    """Distinct (indicator_code, indicator_name, unit) of the indicator master."""
    return indicator_master.select("indicator_code", "indicator_name", "unit").distinct()


def year_members(year_master: DataFrame) -> DataFrame:
    """Distinct canonical years of the repaired year master."""
    return year_master.select("year").distinct()


def _spread(areas: DataFrame, grid_rows: int) -> DataFrame:
    """Areas spread by hash, so that each task emits about ``CELLS_PER_TASK`` grid rows.

    Areas take few bytes before their cells are expanded, so adaptive execution would merge
    them into few tasks. The count is therefore set here, from the size of the grid.
    """
    return areas.repartition(max(math.ceil(grid_rows / CELLS_PER_TASK), 1), "area_code", "area_name")


def build_grid(areas: DataFrame, indicators: DataFrame, years: DataFrame) -> DataFrame:
    """Every area × indicator × year combination.

    The indicator × year cells are a fixed-size table, broadcast once; each area
    partition emits its own cells. The work is linear in the number of areas and the
    grid itself is never shuffled.
    """
    cells = indicators.crossJoin(F.broadcast(years))
    return _spread(areas, areas.count() * cells.count()).crossJoin(F.broadcast(cells)).select(*GRID_COLUMNS)


def grid_cells(indicators: DataFrame, years: DataFrame) -> DataFrame:
    """Indicator × year cells with a dense ``cell_idx``. Both members come from
    fixed-size masters, so this table has about a thousand rows and is numbered in one
    task."""
    cells = indicators.crossJoin(F.broadcast(years))
    order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in ("indicator_code", "indicator_name", "unit", "year")])
    return cells.withColumn("cell_idx", (F.row_number().over(order) - 1).cast("int"))


def observed_cells(areas: DataFrame, indicators: DataFrame, years: DataFrame, observations: DataFrame) -> DataFrame:
    """Grid rows that have observations: one row per (cell, observation) with its ``raw``,
    from joining the observations to the grid's members (indicators and years are
    fixed-size and broadcast; areas are left to adaptive execution)."""
    cells = indicators.crossJoin(F.broadcast(years))
    return (
        observations.select(*GRID_KEYS, "raw")
        .join(areas, "area_name")
        .join(F.broadcast(cells), ["indicator_code", "year"])
        .select(*GRID_COLUMNS, "raw")
    )


def missing_cells(areas: DataFrame, indicators: DataFrame, years: DataFrame, observations: DataFrame) -> DataFrame:
    """Grid rows without any observation, built in place rather than by joining the grid.

    Per area name, the observed cell numbers form a set bounded by the fixed indicator ×
    year table; each area emits the numbers missing from it (a hash-based
    ``array_except`` on integers) and looks their cells up in the broadcast cell table.
    The sets are begun where the observations are, so only they are shuffled. Columns that
    ``areas`` has beside its code and name are carried along.
    """
    cells = grid_cells(indicators, years)
    observed_sets = (
        observations.select(*GRID_KEYS).where(F.col("area_name").isNotNull())
        .join(F.broadcast(cells.select("indicator_code", "year", "cell_idx")), ["indicator_code", "year"])
        .groupBy("area_name").agg(F.collect_set("cell_idx").alias("_seen"))
    )
    # One row holding every cell number: a scalar attached to each area.
    every_cell = cells.agg(F.collect_list("cell_idx").alias("_all"))
    return (
        _spread(areas.join(observed_sets, "area_name", "left"), areas.count() * cells.count())
        .crossJoin(F.broadcast(every_cell))
        .select(*areas.columns,
                F.explode(F.when(F.col("_seen").isNull(), F.col("_all"))
                          .otherwise(F.array_except("_all", "_seen"))).alias("cell_idx"))
        .join(F.broadcast(cells), "cell_idx")
        .select(*GRID_COLUMNS, *[c for c in areas.columns if c not in GRID_COLUMNS])
    )


def missing_years(areas: DataFrame, indicators: DataFrame, years: DataFrame, rows: DataFrame,
                  given: Sequence[str]) -> DataFrame:
    """``missing_cells`` for observations that come from wide rows, with the empty cells of an
    area and indicator in one row that lists their ``years``.

    Each of ``rows`` (area_name, indicator_code) holds an observation for every one of the
    ``given`` years. So a pair lacks either all years or those that no row gives, and only the
    indicators seen for an area name are collected, a set bounded by the fixed indicator table.
    """
    order = Window.orderBy(F.col("indicator_code").asc_nulls_first())
    numbered = indicators.withColumn("_code", F.dense_rank().over(order))
    codes = numbered.select("indicator_code", "_code").distinct()
    seen = (rows.where(F.col("area_name").isNotNull()).join(F.broadcast(codes), "indicator_code")
            .groupBy("area_name").agg(F.collect_set("_code").alias("_seen")))
    every_year = years.agg(F.collect_list("year").alias("_all"), F.collect_list(
        F.when(~F.col("year").isin(*given), F.col("year"))).alias("_rest"))
    return (
        _spread(areas.join(seen, "area_name", "left"), areas.count() * indicators.count() * years.count())
        .crossJoin(F.broadcast(numbered.crossJoin(F.broadcast(every_year))))
        .select(*areas.columns, *indicators.columns,
                F.when(F.array_contains("_seen", F.col("_code")), F.col("_rest")).otherwise(F.col("_all")).alias("years"))
        .where(F.size("years") > 0)
    )


def densify(areas: DataFrame, indicators: DataFrame, years: DataFrame, observations: DataFrame) -> DataFrame:
    """The grid left-joined to observations on exact (area_name, indicator_code, year),
    without building or shuffling the grid: observed cells with their ``raw`` and every
    other cell once with a null ``raw``."""
    missing = missing_cells(areas, indicators, years, observations)
    return observed_cells(areas, indicators, years, observations).unionByName(
        missing.withColumn("raw", F.lit(None).cast("string")))


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The row with the greatest ``order`` per key (keys compared exactly, null is a key).

    A ``max_by`` aggregate: partial aggregation keeps one candidate per key in each task
    before the shuffle, so a key held by many rows costs no more than any other.
    """
    others = [c for c in df.columns if c not in keys]
    order_col = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    packed = F.max_by(F.struct(*others), order_col).alias("_kept")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in others])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The row with the smallest ``order`` per key; see ``keep_last``."""
    others = [c for c in df.columns if c not in keys]
    order_col = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    packed = F.min_by(F.struct(*others), order_col).alias("_kept")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in others])
