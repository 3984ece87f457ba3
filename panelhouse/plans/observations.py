"""From the folder listing and sheets to typed observations and the dense staging table.

``prepare`` validates before anything is written: a file must be selected, every
selected file's header must carry the required columns, every selected sheet value must
be in its master, and every present cell must be readable under its grid row's unit.

Two shapes come out of it. ``dense`` is the full grid with a value per observation (or a
null), the staging table of the warehouse. ``matched`` is its non-empty part: the same
rows for cells that have an observation, built from the observations alone, without the
grid. It is written once, so that the sheets are scanned for the checks and for this table
only. Every statistic over values (ranks, quantiles, grade counts) starts from
``matched``, which grows with the sheets rather than with areas × indicators × years.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.errors import LoadCheckError, fail_if_any
from panelhouse.functions.values import cell_fault, is_rankable, parse_value
from panelhouse.operators import quality
from panelhouse.operators.reshape import (
    GRID_COLUMNS,
    area_members,
    build_grid,
    indicator_members,
    missing_years,
    unpivot_years,
    year_members,
)
from panelhouse.sources.files import selected_wide_rows
from panelhouse.sources.masters import Masters, load_masters
from panelhouse.sources.store import materialize
from panelhouse.sources.tables import YEAR_COLUMNS, read_table

DENSE_COLUMNS = (*GRID_COLUMNS, "value")
# The dense rows of an area and indicator with the same value, in one row that lists their years.
PACKED_COLUMNS = (*[c for c in GRID_COLUMNS if c != "year"], "years", "value")


class Prepared(NamedTuple):
    """The checked observations in the shapes the jobs use: ``matched`` holds the dense
    rows that have an observation, ``missing`` the grid cells without one (value null),
    and ``dense`` is both."""

    wide: DataFrame
    observations: DataFrame
    masters: Masters
    matched: DataFrame

    @property
    def _members(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (area_members(self.masters.area), indicator_members(self.masters.indicator),
                year_members(self.masters.year))

    @property
    def grid(self) -> DataFrame:
        return build_grid(*self._members)

    @property
    def missing(self) -> DataFrame:
        """Grid cells without an observation."""
        return self._missing_years(self._members[0]).withColumn("year", F.explode("years")).select(*GRID_COLUMNS)

    def _missing_years(self, areas: DataFrame) -> DataFrame:
        _, indicators, years = self._members
        sheet_years = [c.removeprefix("year_") for c in YEAR_COLUMNS]
        given = sorted(r["year"] for r in years.where(F.col("year").isin(sheet_years)).collect())
        # Every sheet row has an observation for each given year, so those of one year show all pairs.
        rows = self.matched.where(F.col("year") == F.lit(given[0] if given else None)).select("area_name", "indicator_code")
        return missing_years(areas, indicators, years, rows, given)

    def packed_with_locations(self, dim_location: DataFrame) -> DataFrame:
        """``dense`` with the cells of an area and indicator that hold the same value in one row,
        which lists their ``years``, and with ``location_ids``: the ids of the row's area code in
        ``dim_location``, null if it has none. The ids meet the areas before their cells are
        built, so the dense table itself is neither joined nor shuffled."""
        ids = dim_location.groupBy("area_code").agg(F.collect_list("id").alias("location_ids"))
        observed = self.matched.join(ids, "area_code", "left").withColumn("years", F.array("year"))
        missing = self._missing_years(self._members[0].join(ids, "area_code", "left"))
        return observed.select(*PACKED_COLUMNS, "location_ids").unionByName(
            missing.withColumn("value", F.lit(None).cast("double")))

    @property
    def dense(self) -> DataFrame:
        return self.matched.select(*DENSE_COLUMNS).unionByName(
            self.missing.select(*GRID_COLUMNS, F.lit(None).cast("double").alias("value")))

    @property
    def population(self) -> DataFrame:
        """Matched rows that are ranked and graded: a value, and not the national total."""
        return self.matched.where(is_rankable("value", "area_code")).select(*DENSE_COLUMNS)


def selected_observations(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(wide rows of the selected files, their long observations); checks selection and headers."""
    wide = selected_wide_rows(read_table(spark, root, "source_files"), read_table(spark, root, "sheet_rows"))
    return wide, unpivot_years(wide)


def matched_observations(wide: DataFrame, areas: DataFrame, indicators: DataFrame,
                         years: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One row per (grid cell, observation of it), typed by the grid row's unit.

    Equal to the dense rows that carry an observation, but built by joining the sheets' wide
    rows to the grid's member sets: indicators and years are fixed-size and broadcast, areas
    grow and are left to adaptive execution. Areas are joined before a row becomes one for each
    year, so that a shuffle moves each row once. ``also`` names further columns of the
    observations to keep.
    """
    placed = wide.join(areas.withColumnRenamed("area_name", "province"), "province")
    return (
        unpivot_years(placed, also=["area_code"])
        .join(F.broadcast(years), "year", "left_semi")
        .join(F.broadcast(indicators), "indicator_code")
        .select(*also, *GRID_COLUMNS, parse_value("raw", "unit").alias("value"))
    )


def fault_marks(wide: DataFrame, names: DataFrame, units: DataFrame) -> DataFrame:
    """A row for each sheet row with an unknown code or an unreadable cell, and for each area
    name that is not among ``names``. Only area names are shuffled, never cells."""
    coded = wide.join(F.broadcast(units.withColumn("_known_code", F.lit(True))), "indicator_id", "left")
    unread = F.coalesce(*[cell_fault(c, "unit") for c in YEAR_COLUMNS]).isNotNull()
    return (coded.where(F.col("_known_code").isNull() | unread).select("province")
            .union(wide.select("province").distinct().join(names, "province", "left_anti")))


def validate_selected_rows(wide: DataFrame, areas: DataFrame, indicators: DataFrame, years: DataFrame) -> None:
    """Fail if a selected sheet value is outside its master or a cell that reaches the
    dense table cannot be read under its grid row's unit.

    Cells and codes are checked where the rows lie, against the fixed-size indicator set
    (broadcast, one row per unit of a code), and only the distinct area names are shuffled to
    meet the master. Whole rows meet it only when there is a fault to describe.
    """
    sheet_years = [c.removeprefix("year_") for c in YEAR_COLUMNS]
    missing_years = years.where(F.col("year").isin(sheet_years)).select("year").distinct()
    if missing_years.count() < len(sheet_years) and not wide.isEmpty():
        raise LoadCheckError("selected_sheet_value_not_in_master", ["a sheet year is not in the year master"])
    names = areas.select(F.col("area_name").alias("province")).where(F.col("province").isNotNull()).distinct()
    units = indicators.select(F.col("indicator_code").alias("indicator_id"), "unit").distinct()
    if not fault_marks(wide, names, units).count():
        return
    coded = wide.join(F.broadcast(units.withColumn("_known_code", F.lit(True))), "indicator_id", "left")
    flagged = coded.join(names.withColumn("_known_area", F.lit(True)), "province", "left")
    known = F.col("_known_area").isNotNull() & F.col("_known_code").isNotNull()
    cell_faults = [F.when(known, cell_fault(c, "unit")) for c in YEAR_COLUMNS]
    fault = (F.when(F.col("_known_area").isNull(), F.lit("province_not_in_master"))
             .when(F.col("_known_code").isNull(), F.lit("indicator_not_in_master"))
             .otherwise(F.coalesce(*cell_faults)))
    faults = flagged.select("file_id", "province", "indicator_id", "unit", fault.alias("fault")).where(
        F.col("fault").isNotNull())
    found = faults.agg(
        F.count(F.when(F.col("fault").endswith("_in_master"), 1)).alias("names"),
        F.count(F.lit(1)).alias("all"),
        F.first(F.struct(*faults.columns)).alias("sample"),
    ).first()
    if found["all"]:
        check = "selected_sheet_value_not_in_master" if found["names"] else "unreadable_cell"
        raise LoadCheckError(check, [f"{found['all']} rows", tuple(found["sample"])])


def checked_observations(spark: SparkSession, root: str, validate: bool = True) -> Prepared:
    """``prepare`` with ``matched`` not yet written, for jobs that read a part of it once."""
    wide, observations = selected_observations(spark, root)
    masters = load_masters(spark, root)
    areas = area_members(masters.area)
    indicators = indicator_members(masters.indicator)
    years = year_members(masters.year)
    if validate:
        validate_selected_rows(wide, areas, indicators, years)
    return Prepared(wide, observations, masters, matched_observations(wide, areas, indicators, years))


def prepare(spark: SparkSession, root: str, validate: bool = True) -> Prepared:
    """Read, check and shape the observations under ``root``; see the module docstring."""
    checked = checked_observations(spark, root, validate)
    return checked._replace(matched=materialize(checked.matched))


def typed_observations(spark: SparkSession, root: str, validate: bool = True) -> DataFrame:
    """Selected observations whose indicator is a master code, typed by the unit of that
    code's last master row: (file_id, area_name, indicator_code, year, raw, unit, value).
    Fails on an unreadable cell."""
    _, observations = selected_observations(spark, root)
    units = (quality.unit_of_last_row(read_table(spark, root, "indicator_master"))
             .where(F.col("indicator_code").isNotNull()))
    typed = observations.join(F.broadcast(units), "indicator_code").select(
        "file_id", "area_name", "indicator_code", "year", "raw", "unit",
        parse_value("raw", "unit").alias("value"), cell_fault("raw", "unit").alias("fault"),
    )
    if validate:
        fail_if_any(typed.where(F.col("fault").isNotNull()), "unreadable_cell")
    return typed.drop("fault")


# Reference SQL (DuckDB dialect) for the shapes above, over views named like the input
# tables. The query modules build their reference statements from these pieces; tests run
# them against the same tables and compare.

# Canonical area code and year from a sheet's number-as-text key.
AREA_CODE_SQL = ("lpad(CAST(CAST(trunc(CAST({c} AS DOUBLE)) AS BIGINT) AS VARCHAR), "
                 "CAST(greatest(length(CAST(CAST(trunc(CAST({c} AS DOUBLE)) AS BIGINT) AS VARCHAR)), 2) AS INTEGER), '0')")
YEAR_SQL = "CAST(CAST(trunc(CAST({c} AS DOUBLE)) AS BIGINT) AS VARCHAR)"
# A raw cell read by its unit; null when missing or unreadable.
VALUE_SQL = r"""CASE
  WHEN {raw} IS NULL OR {raw} = '-' THEN NULL
  WHEN {unit} IN ('%', 'Average') AND regexp_full_match(replace({raw}, ',', '.'), '-?[0-9]+(\.[0-9]+)?')
    THEN CAST(replace({raw}, ',', '.') AS DOUBLE)
  WHEN {unit} = 'Count' AND regexp_full_match(replace(replace({raw}, '.', ''), ',', ''), '-?[0-9]+')
    THEN CAST(replace(replace({raw}, '.', ''), ',', '') AS DOUBLE)
  WHEN {unit} = 'Rupiah' AND regexp_full_match({raw}, '-?[0-9]+(\.[0-9]+)?') THEN CAST({raw} AS DOUBLE)
END"""

SELECTED_OBSERVATIONS_SQL = """
selected AS (
  SELECT file_id, file_name, modified_at FROM source_files
  WHERE folder_id = 'fld-cleaned-001' AND mime_type = 'application/vnd.google-apps.spreadsheet'
    AND suffix(file_name, 'cleaned')),
wide AS (
  SELECT file_id, province, indicator_id, year_2018, year_2019, year_2020, year_2021, year_2022, year_2023
  FROM sheet_rows WHERE file_id IN (SELECT file_id FROM selected)),
obs AS (
  SELECT file_id, province AS area_name, indicator_id AS indicator_code, '2018' AS year, year_2018 AS raw FROM wide
  UNION ALL SELECT file_id, province, indicator_id, '2019', year_2019 FROM wide
  UNION ALL SELECT file_id, province, indicator_id, '2020', year_2020 FROM wide
  UNION ALL SELECT file_id, province, indicator_id, '2021', year_2021 FROM wide
  UNION ALL SELECT file_id, province, indicator_id, '2022', year_2022 FROM wide
  UNION ALL SELECT file_id, province, indicator_id, '2023', year_2023 FROM wide)"""

GRID_SQL = f"""
area_m AS (SELECT *, {AREA_CODE_SQL.format(c='id')} AS area_code FROM area_master),
year_m AS (SELECT row_no, year AS year_raw, {YEAR_SQL.format(c='year')} AS year, notes FROM year_master),
areas AS (SELECT DISTINCT area_code, area_name FROM area_m),
inds AS (SELECT DISTINCT indicator_code, indicator_name, unit FROM indicator_master),
yrs AS (SELECT DISTINCT year FROM year_m),
grid AS (
  SELECT a.area_code, a.area_name, i.indicator_code, i.indicator_name, i.unit, y.year
  FROM areas a CROSS JOIN inds i CROSS JOIN yrs y)"""

DENSE_SQL = f"""
dense_raw AS (
  SELECT g.area_code, g.area_name, g.indicator_code, g.indicator_name, g.unit, g.year, o.raw
  FROM grid g LEFT JOIN obs o
    ON g.area_name = o.area_name AND g.indicator_code = o.indicator_code AND g.year = o.year),
dense AS (
  SELECT area_code, area_name, indicator_code, indicator_name, unit, year,
         {VALUE_SQL.format(raw='raw', unit='unit')} AS value
  FROM dense_raw),
pop AS (SELECT * FROM dense WHERE value IS NOT NULL AND area_code <> '00')"""

# Dense staging rows of the warehouse.
PREPARE_OBSERVATIONS_SQL = (
    f"WITH {SELECTED_OBSERVATIONS_SQL},{GRID_SQL},{DENSE_SQL}\n"
    "SELECT area_code, area_name, indicator_code, indicator_name, unit, year, value FROM dense"
)
