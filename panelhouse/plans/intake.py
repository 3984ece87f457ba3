"""Jobs over the raw inputs: file selection, master repair, reshaping and quality reports.

Each job takes a ``SparkSession`` and the folder holding the input tables and returns a
``DataFrame``. Jobs whose result is a check return the offending rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelhouse.operators import dimensions as dims
from panelhouse.operators import quality, reshape
from panelhouse.operators.facts import THRESHOLD_COLUMNS, thresholds_in_use
from panelhouse.plans.observations import (
    DENSE_SQL,
    GRID_SQL,
    SELECTED_OBSERVATIONS_SQL,
    VALUE_SQL,
    selected_observations,
    typed_observations,
)
from panelhouse.sources import files
from panelhouse.sources.masters import load_masters, master_keys
from panelhouse.sources.store import TableStore, workspace_dir
from panelhouse.sources.tables import read_table


def select_source_files_job(spark: SparkSession, root: str) -> DataFrame:
    """The sheet files a load takes from the sources folder; fails when there is none."""
    return files.select_source_files(read_table(spark, root, "source_files"))


def check_required_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Listed files (selected or not) whose header lacks a required column."""
    return files.missing_required_columns(read_table(spark, root, "source_files"))


def consolidate_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    """All selected sheets as one wide table, written and returned as read back."""
    wide, _ = selected_observations(spark, root)
    run = TableStore(spark, workspace_dir(spark)).new_run()
    run.write("consolidated", wide)
    run.publish()
    return run.read("consolidated")


def unpivot_years_job(spark: SparkSession, root: str) -> DataFrame:
    """One long row per selected sheet row and year column."""
    return selected_observations(spark, root)[1]


def normalize_area_code_job(spark: SparkSession, root: str) -> DataFrame:
    """Each area master row with its canonical area code; fails on a null or text id."""
    return load_masters(spark, root, check=("area",)).area.select("row_no", "id", "area_code")


def normalize_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Each year master row with its canonical year; fails on a null or text year."""
    return load_masters(spark, root, check=("year",)).year.select("row_no", "year_raw", "year")


def load_masters_job(spark: SparkSession, root: str) -> DataFrame:
    """The four masters with keys repaired, as (master, row_no, business_key, label) rows."""
    return master_keys(load_masters(spark, root))


def build_grid_job(spark: SparkSession, root: str) -> DataFrame:
    """Every area × indicator × year combination the warehouse must hold."""
    m = load_masters(spark, root)
    return reshape.build_grid(reshape.area_members(m.area), reshape.indicator_members(m.indicator),
                              reshape.year_members(m.year))


def densify_job(spark: SparkSession, root: str) -> DataFrame:
    """Every grid cell next to the raw cells observed for it (null when none)."""
    m = load_masters(spark, root)
    return reshape.densify(reshape.area_members(m.area), reshape.indicator_members(m.indicator),
                           reshape.year_members(m.year), selected_observations(spark, root)[1])


def check_domains_job(spark: SparkSession, root: str) -> DataFrame:
    """Sheet values of every listed file that are not in their master."""
    m = load_masters(spark, root, check=("year",))
    return quality.check_domains(read_table(spark, root, "sheet_rows"), m.area, m.indicator, m.year)


def check_foreign_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Income master names that name no area."""
    return quality.check_foreign_key(read_table(spark, root, "income_master"), read_table(spark, root, "area_master"))


def check_unique_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Keys that repeat in the notebook's grid."""
    m = load_masters(spark, root)
    return quality.check_unique_key(m.area, m.indicator, m.year)


def profile_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct areas and indicators, and filled cells per year of the selected sheets."""
    return quality.profile_sources(selected_observations(spark, root)[0])


def approx_profile_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """The source profile with approximate distinct counts."""
    return quality.approx_profile_sources(selected_observations(spark, root)[0])


def parse_observation_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Observations typed by their indicator's unit: the sparse long table."""
    return typed_observations(spark, root)


def unparseable_cells_job(spark: SparkSession, root: str) -> DataFrame:
    """Every cell, in any listed file, that its unit rule cannot read."""
    return quality.unparseable_cells(read_table(spark, root, "sheet_rows"), read_table(spark, root, "indicator_master"))


def duplicate_observations_job(spark: SparkSession, root: str) -> DataFrame:
    """Cells given more than once across the selected sheets."""
    wide, _ = selected_observations(spark, root)
    return quality.duplicate_observations(reshape.unpivot_years(quality.repeated_rows(wide)))


def area_with_income_job(spark: SparkSession, root: str) -> DataFrame:
    """Each area master row with its income level(s) by exact area name."""
    m = load_masters(spark, root, check=("area",))
    return dims.area_with_income(m.area, m.income).select(
        "row_no", "area_code", "area_name", "income_row_no", "income_level_code", "income_level_name")


def file_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    """One quality line per listed file."""
    source_files = read_table(spark, root, "source_files")
    return quality.file_quality_report(
        source_files, read_table(spark, root, "sheet_rows"), read_table(spark, root, "area_master"),
        read_table(spark, root, "indicator_master"), files.is_selected())


def master_key_repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """Business keys repeated inside a master sheet and the row the load keeps."""
    m = load_masters(spark, root)
    return quality.master_key_repeats(m.area, m.income, m.year, m.indicator)


def indicator_thresholds_in_use_job(spark: SparkSession, root: str) -> DataFrame:
    """The hand-kept thresholds each indicator is graded with."""
    return thresholds_in_use(read_table(spark, root, "indicator_master"))


def unordered_thresholds_job(spark: SparkSession, root: str) -> DataFrame:
    """Indicators whose hand-kept thresholds are not descending from A to C."""
    return quality.unordered_thresholds(thresholds_in_use(read_table(spark, root, "indicator_master"))).select(
        "indicator_code", *THRESHOLD_COLUMNS)


# Reference SQL (DuckDB dialect) for the jobs above, over views named like the input tables.

SELECT_SOURCE_FILES_SQL = f"WITH {SELECTED_OBSERVATIONS_SQL} SELECT file_id, file_name, modified_at FROM selected"

CHECK_REQUIRED_COLUMNS_SQL = """
SELECT f.file_id, f.file_name, r.missing_column
FROM source_files f
CROSS JOIN (SELECT unnest(['Province', 'Indicator ID', '2018', '2019', '2020', '2021', '2022', '2023'])
            AS missing_column) r
WHERE NOT list_contains(coalesce(f.header, []), r.missing_column)"""

UNPIVOT_YEARS_SQL = f"WITH {SELECTED_OBSERVATIONS_SQL} SELECT file_id, area_name, indicator_code, year, raw FROM obs"

CONSOLIDATE_SHEETS_SQL = f"WITH {SELECTED_OBSERVATIONS_SQL} SELECT * FROM wide"

NORMALIZE_AREA_CODE_SQL = f"WITH {GRID_SQL} SELECT row_no, id, area_code FROM area_m"

NORMALIZE_YEAR_SQL = f"WITH {GRID_SQL} SELECT row_no, year_raw, year FROM year_m"

BUILD_GRID_SQL = f"WITH {GRID_SQL} SELECT * FROM grid"

DENSIFY_SQL = f"WITH {SELECTED_OBSERVATIONS_SQL},{GRID_SQL},{DENSE_SQL} SELECT * FROM dense_raw"

CHECK_DOMAINS_SQL = f"""
WITH {GRID_SQL}
SELECT DISTINCT file_id, 'province' AS field, province AS bad_value FROM sheet_rows
WHERE province IS NULL OR province NOT IN (SELECT area_name FROM area_master WHERE area_name IS NOT NULL)
UNION
SELECT DISTINCT file_id, 'indicator_id', indicator_id FROM sheet_rows
WHERE indicator_id IS NULL
   OR indicator_id NOT IN (SELECT indicator_code FROM indicator_master WHERE indicator_code IS NOT NULL)
UNION
SELECT DISTINCT s.file_id, 'year', y.y FROM sheet_rows s
CROSS JOIN (SELECT unnest(['2018', '2019', '2020', '2021', '2022', '2023']) AS y) y
WHERE y.y NOT IN (SELECT year FROM year_m WHERE year IS NOT NULL)"""

CHECK_FOREIGN_KEY_SQL = """
SELECT DISTINCT provinsi FROM income_master
WHERE provinsi IS NULL OR provinsi NOT IN (SELECT area_name FROM area_master WHERE area_name IS NOT NULL)"""

CHECK_UNIQUE_KEY_SQL = f"""
WITH {GRID_SQL},
nb_area AS (SELECT DISTINCT area_code, area_name FROM area_m),
nb_ind AS (SELECT DISTINCT indicator_code, unit FROM indicator_master),
nb_grid AS (SELECT a.area_name, i.indicator_code, y.year FROM nb_area a CROSS JOIN nb_ind i CROSS JOIN yrs y)
SELECT area_name, indicator_code, year, count(*) AS n FROM nb_grid
GROUP BY ALL HAVING count(*) > 1"""

PROFILE_SOURCES_SQL = f"""
WITH {SELECTED_OBSERVATIONS_SQL}
SELECT count(*) AS n_rows,
       count(DISTINCT province) + max(CASE WHEN province IS NULL THEN 1 ELSE 0 END) AS n_areas,
       count(DISTINCT indicator_id) + max(CASE WHEN indicator_id IS NULL THEN 1 ELSE 0 END) AS n_indicators,
       count(year_2018) AS filled_2018, count(year_2019) AS filled_2019, count(year_2020) AS filled_2020,
       count(year_2021) AS filled_2021, count(year_2022) AS filled_2022, count(year_2023) AS filled_2023
FROM wide"""

LAST_UNIT_SQL = """
last_unit AS (
  SELECT indicator_code, unit FROM indicator_master WHERE indicator_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY indicator_code ORDER BY row_no DESC) = 1)"""

PARSE_OBSERVATION_VALUES_SQL = f"""
WITH {SELECTED_OBSERVATIONS_SQL},{LAST_UNIT_SQL}
SELECT o.file_id, o.area_name, o.indicator_code, o.year, o.raw, u.unit,
       {VALUE_SQL.format(raw='o.raw', unit='u.unit')} AS value
FROM obs o JOIN last_unit u ON o.indicator_code = u.indicator_code"""

UNPARSEABLE_CELLS_SQL = f"""
WITH {LAST_UNIT_SQL},
all_obs AS (
  SELECT file_id, province, indicator_id AS indicator_code, '2018' AS year, year_2018 AS raw FROM sheet_rows
  UNION ALL SELECT file_id, province, indicator_id, '2019', year_2019 FROM sheet_rows
  UNION ALL SELECT file_id, province, indicator_id, '2020', year_2020 FROM sheet_rows
  UNION ALL SELECT file_id, province, indicator_id, '2021', year_2021 FROM sheet_rows
  UNION ALL SELECT file_id, province, indicator_id, '2022', year_2022 FROM sheet_rows
  UNION ALL SELECT file_id, province, indicator_id, '2023', year_2023 FROM sheet_rows),
typed AS (
  SELECT o.*, u.unit, {VALUE_SQL.format(raw='o.raw', unit='u.unit')} AS value
  FROM all_obs o JOIN last_unit u ON o.indicator_code = u.indicator_code)
SELECT file_id, province, indicator_code, year, raw, unit,
       CASE WHEN unit IS NULL OR unit NOT IN ('%', 'Average', 'Count', 'Rupiah') THEN 'unknown_unit'
            ELSE 'bad_number' END AS reason
FROM typed WHERE raw IS NOT NULL AND raw <> '-' AND value IS NULL"""

DUPLICATE_OBSERVATIONS_SQL = f"""
WITH {SELECTED_OBSERVATIONS_SQL}
SELECT area_name, indicator_code, year, count(*) AS n_obs,
       count(*) FILTER (WHERE raw IS NOT NULL AND raw <> '-') AS n_filled,
       count(DISTINCT raw) FILTER (WHERE raw IS NOT NULL AND raw <> '-') AS n_distinct
FROM obs GROUP BY ALL HAVING count(*) >= 2"""

AREA_WITH_INCOME_SQL = f"""
WITH {GRID_SQL}
SELECT a.row_no, a.area_code, a.area_name, i.row_no AS income_row_no,
       i.id_pendapatan AS income_level_code, i.tingkat_pendapatan AS income_level_name
FROM area_m a LEFT JOIN income_master i ON a.area_name = i.provinsi"""

MASTER_KEY_REPEATS_SQL = f"""
WITH {GRID_SQL}
SELECT 'area' AS master, area_code AS business_key, count(*) AS n_rows, max(row_no) AS kept_row_no
FROM area_m GROUP BY area_code HAVING count(*) >= 2
UNION ALL SELECT 'income', provinsi, count(*), max(row_no) FROM income_master GROUP BY provinsi HAVING count(*) >= 2
UNION ALL SELECT 'year', year, count(*), max(row_no) FROM year_m GROUP BY year HAVING count(*) >= 2
UNION ALL SELECT 'indicator', indicator_code, count(*), max(row_no) FROM indicator_master
GROUP BY indicator_code HAVING count(*) >= 2"""

INDICATOR_THRESHOLDS_IN_USE_SQL = """
SELECT indicator_code, threshold_grade_a, threshold_grade_b, threshold_grade_c FROM indicator_master
QUALIFY row_number() OVER (PARTITION BY indicator_code ORDER BY row_no DESC) = 1"""

UNORDERED_THRESHOLDS_SQL = f"""
SELECT * FROM ({INDICATOR_THRESHOLDS_IN_USE_SQL}) t
WHERE threshold_grade_a IS NOT NULL AND threshold_grade_b IS NOT NULL AND threshold_grade_c IS NOT NULL
  AND NOT (threshold_grade_a >= threshold_grade_b AND threshold_grade_b >= threshold_grade_c)"""

FILE_QUALITY_REPORT_SQL = f"""
WITH {LAST_UNIT_SQL},
sel AS (
  SELECT file_id, coalesce(folder_id = 'fld-cleaned-001' AND mime_type = 'application/vnd.google-apps.spreadsheet'
                           AND suffix(file_name, 'cleaned'), false) AS selected
  FROM source_files),
bad AS ({UNPARSEABLE_CELLS_SQL}),
rows AS (
  SELECT s.file_id, count(*) AS n_rows,
         sum((s.year_2018 IS NOT NULL AND s.year_2018 <> '-')::INT + (s.year_2019 IS NOT NULL AND s.year_2019 <> '-')::INT
           + (s.year_2020 IS NOT NULL AND s.year_2020 <> '-')::INT + (s.year_2021 IS NOT NULL AND s.year_2021 <> '-')::INT
           + (s.year_2022 IS NOT NULL AND s.year_2022 <> '-')::INT + (s.year_2023 IS NOT NULL AND s.year_2023 <> '-')::INT)
           AS n_filled,
         count(*) FILTER (WHERE s.province IS NULL
                             OR s.province NOT IN (SELECT area_name FROM area_master WHERE area_name IS NOT NULL)
                             OR s.indicator_id IS NULL
                             OR s.indicator_id NOT IN (SELECT indicator_code FROM last_unit)) AS n_bad_names
  FROM sheet_rows s GROUP BY s.file_id),
bad_n AS (SELECT file_id, count(*) AS n FROM bad GROUP BY file_id),
miss AS (SELECT file_id, count(*) AS n FROM ({CHECK_REQUIRED_COLUMNS_SQL}) GROUP BY file_id)
SELECT f.file_id, f.file_name, sel.selected,
       coalesce(r.n_rows, 0) AS n_rows, coalesce(r.n_filled, 0) AS n_filled, coalesce(b.n, 0) AS n_bad_cells,
       coalesce(r.n_bad_names, 0) AS n_bad_names, coalesce(m.n, 0) AS n_missing_columns
FROM source_files f JOIN sel USING (file_id)
LEFT JOIN rows r USING (file_id) LEFT JOIN bad_n b USING (file_id) LEFT JOIN miss m USING (file_id)"""
