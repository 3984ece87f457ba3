"""The warehouse loads: dimensions, the graded fact and the ranked fact.

A load checks everything first, then writes each table into a fresh run folder of the
``TableStore`` and publishes the run's tables together at the end. Later steps read the
written tables back, which keeps every step's lineage short: a lost executor costs a
re-read of a written table, not a replay of the whole load.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelhouse.errors import fail_if_any
from panelhouse.functions.values import key_is_numeric
from panelhouse.operators import dimensions as dims
from panelhouse.operators import quality
from panelhouse.operators.facts import (
    GRADED_FACT_COLUMNS,
    RANKED_FACT_COLUMNS,
    graded_fact,
    in_fact_order,
    resolve_packed_keys,
    resolve_surrogate_keys,
    rounded_thresholds,
    thresholds_in_use,
    with_year_ids,
)
from panelhouse.plans import scoring
from panelhouse.plans.observations import (
    AREA_CODE_SQL,
    DENSE_COLUMNS,
    DENSE_SQL,
    GRID_SQL,
    PREPARE_OBSERVATIONS_SQL,
    SELECTED_OBSERVATIONS_SQL,
    YEAR_SQL,
    Prepared,
    prepare,
)
from panelhouse.plans.scoring import grade_sql
from panelhouse.sources.master_files import masters_from_files
from panelhouse.sources.masters import Masters, load_masters
from panelhouse.sources.store import Run, TableStore, workspace_dir
from panelhouse.sources.tables import SCHEMAS, read_table
from panelhouse.sources.versions import VersionedTable

STORED_TABLES = {"dim_year": "wh_dim_year", "dim_location": "wh_dim_area", "dim_indicator": "wh_dim_indicator"}
STAGING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in DENSE_COLUMNS[:-1]] + [T.StructField("value", T.DoubleType())]
)
LOCATED_STAGING_SCHEMA = T.StructType(
    [f for f in STAGING_SCHEMA.fields if f.name != "year"]
    + [T.StructField("years", T.ArrayType(T.StringType())), T.StructField("location_ids", T.ArrayType(T.LongType()))])
THRESHOLDS_CSV_SCHEMA = T.StructType(
    SCHEMAS["indicator_master"].fields
    + [T.StructField(f"computed_grade_{g}", T.DoubleType()) for g in "abc"]
)
# Every write of a load counts its rows as it goes.
ROWS = {"rows": "count(1)"}
# The packed staging table counts the dense rows that its own rows stand for.
PACKED_ROWS = {"rows": "coalesce(sum(size(years)), 0)",
               "values": "coalesce(sum(CASE WHEN value IS NOT NULL THEN size(years) END), 0)"}


def _keys_used(names: tuple[str, ...]) -> tuple[str, ...]:
    """Masters whose repaired keys the given dimension upserts read."""
    used = {"dim_year": "year", "dim_location": "area"}
    return tuple(used[n] for n in names if n in used)


def store_for(spark: SparkSession) -> TableStore:
    return TableStore(spark, workspace_dir(spark))


def stored_dimensions(spark: SparkSession, root: str,
                      names: tuple[str, ...] = ("dim_year", "dim_location", "dim_indicator")) -> dict[str, DataFrame]:
    """The stored dimensions under ``root`` with canonical keys. A stored year or area
    code that is null or not a number fails, as it would in a master."""
    out = {}
    for spec in dims.DIMENSIONS:
        stored = read_table(spark, root, STORED_TABLES[spec.name])
        if spec.name in names and spec.name in ("dim_year", "dim_location"):
            fail_if_any(stored.where(~key_is_numeric(spec.key)).select("id", spec.key),
                        f"stored_{spec.key}_not_numeric")
        out[spec.name] = dims.normalize_stored(stored, spec)
    return out


def published_dimensions(spark: SparkSession, root: str, store: TableStore) -> dict[str, DataFrame]:
    """The dimensions that ``store`` published last, for a load that continues from them so
    that every key keeps its id. One that was never published comes from ``root``."""
    current = {spec.name: store.read_current(spec.name) for spec in dims.DIMENSIONS}
    first = tuple(name for name, df in current.items() if df is None)
    given = stored_dimensions(spark, root, first) if first else {}
    return {name: given[name] if df is None else df for name, df in current.items()}


def dimension_sources(masters: Masters, check: bool = True) -> dict[str, DataFrame]:
    """Source rows of each upsert. The location source fails if an income row names no area."""
    if check:
        fail_if_any(quality.check_foreign_key(masters.income, masters.area), "income_name_not_an_area")
    return {
        "dim_year": dims.year_source(masters.year),
        "dim_location": dims.location_source(dims.area_with_income(masters.area, masters.income)),
        "dim_indicator": dims.indicator_source(masters.indicator),
    }


def upsert_dimensions(stored: dict[str, DataFrame], sources: dict[str, DataFrame],
                      names: tuple[str, ...] = ("dim_year", "dim_location", "dim_indicator")) -> dict[str, DataFrame]:
    """Upserted dimensions (with their ``change`` column), by name."""
    specs = {s.name: s for s in dims.DIMENSIONS}
    return {n: dims.scd1_upsert(stored[n], sources[n], specs[n]) for n in names}


def write_dimensions(run: Run, upserted: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write each upserted dimension into ``run`` and return the tables as read back."""
    specs = {s.name: s for s in dims.DIMENSIONS}
    out = {}
    for name, df in upserted.items():
        run.write(name, dims.dimension_table(df, specs[name]), measures=ROWS)
        out[name] = run.read(name)
    return out


class GradedLoad(NamedTuple):
    run: Run
    prepared: Prepared
    staging: DataFrame
    dimensions: dict[str, DataFrame]
    upserted: dict[str, DataFrame]
    packed: DataFrame
    fact: DataFrame

    @property
    def ordered_fact(self) -> DataFrame:
        return in_fact_order(self.packed, self.dimensions["dim_indicator"],
                             self.run.measured["staging_located"]["rows"], self.dimensions["dim_year"])


def stage_graded(spark: SparkSession, root: str, store: TableStore, computed: bool = False,
                 stored: dict[str, DataFrame] | None = None) -> GradedLoad:
    """Staging and three upserted dimensions, written but not published, and the graded fact
    in no order, not yet written: ``packed`` with a list of years in each row, ``fact`` with a
    row for each. See ``load_graded``."""
    sources = dimension_sources(load_masters(spark, root))
    stored = stored or stored_dimensions(spark, root)
    prep = prepare(spark, root)
    if computed:
        thresholds = rounded_thresholds(scoring.computed_thresholds(prep))
        # Every indicator of the master keeps its rows; those without data grade 'D'.
        thresholds = (prep.masters.indicator.select("indicator_code").distinct()
                      .join(F.broadcast(thresholds), "indicator_code", "left"))
    else:
        thresholds = thresholds_in_use(prep.masters.indicator)

    run = store.new_run()
    upserted = upsert_dimensions(stored, sources)
    written = write_dimensions(run, upserted)
    staging = write_located_staging(run, prep, written["dim_location"])
    packed = graded_fact(resolve_packed_keys(staging, written["dim_indicator"]), thresholds, "years")
    return GradedLoad(run, prep, staging, written, upserted, packed, with_year_ids(packed, written["dim_year"]))


def write_located_staging(run: Run, prep: Prepared, dim_location: DataFrame) -> DataFrame:
    """The dense staging table with location ids, written into ``run`` and read back. Most of its
    cells are empty, so the years of an area and indicator that hold the same share a row."""
    run.write("staging_located", prep.packed_with_locations(dim_location), measures=PACKED_ROWS)
    return run.read("staging_located", LOCATED_STAGING_SCHEMA)


def load_graded(spark: SparkSession, root: str, store: TableStore, computed: bool = False,
                stored: dict[str, DataFrame] | None = None, fact_table: str = "fact_graded") -> GradedLoad:
    """Staging, three upserted dimensions and the dense graded fact, published together.

    ``computed=False`` grades by the hand-kept thresholds of the indicator master (rows of
    indicators without a master row are dropped by the inner join); ``computed=True`` by
    the 6-decimal thresholds computed from the data. Every check runs before any table of
    the run is written. ``stored`` holds the dimensions to upsert into: those under ``root``
    unless given, or ``published_dimensions`` to continue from the last load.
    """
    load = stage_graded(spark, root, store, computed, stored)
    measures = ROWS | {"values": "count(value)", "grades": "count(relative_value)"}
    load.run.write(fact_table, load.ordered_fact, measures=measures)
    load.run.publish()
    return load._replace(fact=load.run.read(fact_table))


def publish_graded_version(spark: SparkSession, root: str, store: TableStore, table: VersionedTable) -> int:
    """Publish the dense graded fact as the next version of ``table``, which writes only the
    years and indicators whose rows changed, and return the version's number.

    The dimensions are published just before. They keep every id that earlier versions use, so
    a run that stops in between leaves the published fact right.
    """
    load = stage_graded(spark, root, store, stored=published_dimensions(spark, root, store))
    load.run.publish()
    return table.publish(load.fact)


class RankedLoad(NamedTuple):
    run: Run
    dimensions: dict[str, DataFrame]
    thresholds_csv: DataFrame
    fact: DataFrame


def load_ranked(spark: SparkSession, root: str, store: TableStore,
                stored: dict[str, DataFrame] | None = None, fact_table: str = "fact_ranked") -> RankedLoad:
    """Dimensions, the thresholds CSV and the sparse fact scored by percent position.

    Fails before writing if the notebook grid key repeats, a source check fails, or an
    income row names no area. Fact rows are the dense rows with a value; they are built
    from the observations without densifying. For ``stored``, see ``load_graded``.
    """
    masters = load_masters(spark, root)
    fail_if_any(quality.check_unique_key(masters.area, masters.indicator, masters.year), "grid_key_not_unique")
    sources = dimension_sources(masters)
    stored = stored or stored_dimensions(spark, root)
    prep = prepare(spark, root)
    ranked = scoring.ranked_population(prep)
    thresholds = scoring.computed_thresholds(prep, ranked)
    fact_source = scoring.ranked_fact_source(prep, ranked)

    run = store.new_run()
    written = write_dimensions(run, upsert_dimensions(stored, sources))
    run.write("thresholds_csv", scoring.export_rows(prep, thresholds), fmt="csv", single_file=True)
    resolved = resolve_surrogate_keys(fact_source, written["dim_year"], written["dim_location"],
                                      written["dim_indicator"], location_id_name="dim_area_id")
    fact = resolved.select("dim_year_id", "dim_indicator_id", "dim_area_id", "value",
                           F.col("q_position").alias("grade_index"))
    run.write(fact_table, fact)
    run.publish()
    return RankedLoad(run, written, run.read("thresholds_csv", THRESHOLDS_CSV_SCHEMA),
                      run.read(fact_table))


# Jobs over a folder of input tables -------------------------------------------------

def load_graded_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild staging, upsert the three dimensions and write the dense graded fact."""
    return load_graded(spark, root, store_for(spark)).fact.select(*GRADED_FACT_COLUMNS)


def sorted_graded_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """The dense graded fact in its published order: value ascending with nulls last, then
    indicator id."""
    load = stage_graded(spark, root, store_for(spark))
    return load.ordered_fact


def grade_by_computed_thresholds_job(spark: SparkSession, root: str) -> DataFrame:
    """The dense graded fact with thresholds computed from the data instead of kept by hand."""
    return load_graded(spark, root, store_for(spark), computed=True,
                       fact_table="fact_graded_computed").fact.select(*GRADED_FACT_COLUMNS)


def graded_fact_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The graded fact joined to its dimensions with readable columns."""
    from panelhouse.operators.facts import graded_fact_report

    load = load_graded(spark, root, store_for(spark))
    d = load.dimensions
    return graded_fact_report(load.packed, d["dim_year"], d["dim_location"], d["dim_indicator"])


def resolve_surrogate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows with the ids of the freshly upserted dimensions; unmatched rows drop."""
    store = store_for(spark)
    sources = dimension_sources(load_masters(spark, root))
    stored = stored_dimensions(spark, root)
    prep = prepare(spark, root)
    run = store.new_run()
    written = write_dimensions(run, upsert_dimensions(stored, sources))
    staging = write_located_staging(run, prep, written["dim_location"])
    resolved = with_year_ids(resolve_packed_keys(staging, written["dim_indicator"]), written["dim_year"])
    return resolved.select("dim_year_id", "dim_indicator_id", "dim_location_id", "value")


def load_audit_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per stage and table of one graded load, for run logs. What the load wrote is
    counted by the writes themselves and not read again."""
    load = load_graded(spark, root, store_for(spark))
    prep = load.prepared
    from panelhouse.operators.reshape import area_members, indicator_members, year_members

    grid_rows = (area_members(prep.masters.area).count() * indicator_members(prep.masters.indicator).count()
                 * year_members(prep.masters.year).count())
    found = load.run.measured
    dense, fact = found["staging_located"], found["fact_graded"]
    metrics = [
        ("wide_rows", prep.wide.count()),
        ("long_rows", prep.observations.count()),
        ("grid_rows", grid_rows),
        ("dense_rows", dense["rows"]),
        ("dense_values", dense["values"]),
        ("dim_year_rows", found["dim_year"]["rows"]),
        ("dim_location_rows", found["dim_location"]["rows"]),
        ("dim_indicator_rows", found["dim_indicator"]["rows"]),
        ("fact_rows", fact["rows"]),
        ("fact_values", fact["values"]),
        ("fact_grades", fact["grades"]),
    ]
    schema = T.StructType([T.StructField("metric", T.StringType()), T.StructField("n", T.LongType())])
    return spark.createDataFrame([(m, int(n)) for m, n in metrics], schema)


def load_ranked_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Dimensions plus the sparse fact scored by each value's percent position."""
    return load_ranked(spark, root, store_for(spark)).fact.select(*RANKED_FACT_COLUMNS)


def export_indicator_thresholds_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the indicator master with computed thresholds beside the hand-kept ones as one
    CSV file with a header, and return the file's rows as read back."""
    prep = prepare(spark, root)
    run = store_for(spark).new_run()
    run.write("thresholds_csv", scoring.export_rows(prep, scoring.computed_thresholds(prep)),
              fmt="csv", single_file=True)
    run.publish()
    return run.read("thresholds_csv", THRESHOLDS_CSV_SCHEMA)


def stage_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the dense staging table and read it back with its keys still text."""
    prep = prepare(spark, root)
    run = store_for(spark).new_run()
    run.write("staging", prep.dense)
    run.publish()
    return run.read("staging", STAGING_SCHEMA)


def prepare_observations_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate the sources and write the dense, typed staging table; returns what was written."""
    return stage_roundtrip_job(spark, root)


def publish_dimensions(store: TableStore, stored: dict[str, DataFrame], sources: dict[str, DataFrame],
                       names: tuple[str, ...] = ("dim_year", "dim_location", "dim_indicator")) -> tuple[dict, dict]:
    """Upsert ``sources`` into ``stored`` and publish the result: (upserted, as read back)."""
    upserted = upsert_dimensions(stored, sources, names)
    run = store.new_run()
    written = write_dimensions(run, upserted)
    run.publish()
    return upserted, written


def refresh_from_files(spark: SparkSession, folder: str, stored: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Upsert the master files in ``folder`` into ``stored`` and publish the three dimensions
    together. Returns each row's key and id, with the places of its key in the files."""
    sources = dimension_sources(masters_from_files(spark, folder))
    _, written = publish_dimensions(store, stored, sources)
    return _union([dims.kept_places(written[s.name], sources[s.name], s) for s in dims.DIMENSIONS])


def refresh(spark: SparkSession, root: str, names: tuple[str, ...]) -> tuple[dict, dict]:
    masters = load_masters(spark, root, check=_keys_used(names))
    sources = dimension_sources(masters, check="dim_location" in names)
    return publish_dimensions(store_for(spark), stored_dimensions(spark, root, names), sources, names)


def upsert_dim_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 upsert of the year master into the stored year dimension."""
    return refresh(spark, root, ("dim_year",))[1]["dim_year"]


def upsert_dim_location_job(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 upsert of areas with their income level into the stored area dimension."""
    return refresh(spark, root, ("dim_location",))[1]["dim_location"]


def upsert_dim_indicator_job(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 upsert of the indicator master into the stored indicator dimension."""
    return refresh(spark, root, ("dim_indicator",))[1]["dim_indicator"]


def refresh_dimensions_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert all three dimensions in one published run; inserted, updated and retained rows."""
    upserted, _ = refresh(spark, root, ("dim_year", "dim_location", "dim_indicator"))
    specs = {s.name: s for s in dims.DIMENSIONS}
    parts = [dims.change_summary(df, specs[n]) for n, df in upserted.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _all_upserts(spark: SparkSession, root: str) -> tuple[dict, dict]:
    """The stored dimensions and their upserts, for reports: nothing is loaded, so an income
    row that names no area is no failure here."""
    masters = load_masters(spark, root)
    stored = stored_dimensions(spark, root)
    return stored, upsert_dimensions(stored, dimension_sources(masters, check=False))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def new_dimension_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Business keys each dimension upsert inserts, with their new ids."""
    _, upserted = _all_upserts(spark, root)
    specs = {s.name: s for s in dims.DIMENSIONS}
    return _union([dims.new_keys(df, specs[n]) for n, df in upserted.items()])


def stale_dimension_members_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored dimension rows whose key no longer appears in the masters."""
    _, upserted = _all_upserts(spark, root)
    specs = {s.name: s for s in dims.DIMENSIONS}
    return _union([dims.stale_members(df, specs[n]) for n, df in upserted.items()])


def dimension_attribute_diff_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored attribute values an upsert overwrites, old against new."""
    stored, upserted = _all_upserts(spark, root)
    specs = {s.name: s for s in dims.DIMENSIONS}
    return _union([dims.attribute_diff(stored[n], df, specs[n]) for n, df in upserted.items()])


# Reference SQL (DuckDB dialect) for the jobs above, over views named like the input tables.

_M = "'--EMPTY VALUE DATA--'"


def _upsert_sql(name: str, key: str, attrs: tuple[str, ...], order: str) -> str:
    """CTE ``up_<name>`` (id, key, attrs, change) from CTEs ``src_<name>`` and ``st_<name>``."""
    a = ", ".join(attrs)
    picked = ", ".join(f"CASE WHEN w._hit THEN w.{c} ELSE s.{c} END AS {c}" for c in attrs)
    return f"""
win_{name} AS (
  SELECT *, true AS _hit FROM src_{name}
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1),
up_{name} AS (
  SELECT s.id, s.{key}, {picked},
         CASE WHEN w._hit THEN 'updated' ELSE 'retained' END AS change
  FROM st_{name} s LEFT JOIN win_{name} w ON s.{key} = w.{key}
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM st_{name}) + row_number() OVER (ORDER BY row_no) AS id,
         {key}, {a}, 'inserted'
  FROM win_{name} WHERE {key} NOT IN (SELECT {key} FROM st_{name}))"""


_YEAR_ATTRS = ("note",)
_LOC_ATTRS = ("area_name", "area_type", "region_code", "region_name", "income_level_code", "income_level_name")
_IND_ATTRS = ("indicator_name", "category_id", "category_name", "sub_category_id", "sub_category_name",
              "area_type_id", "area_type_name", "unit")

DIMENSIONS_SQL = f"""
src_year AS (SELECT coalesce(year, {_M}) AS year, coalesce(notes, {_M}) AS note, row_no FROM year_m),
st_year AS (SELECT id, {YEAR_SQL.format(c='year')} AS year, note FROM wh_dim_year),
{_upsert_sql("year", "year", _YEAR_ATTRS, "row_no DESC").strip()},
awi AS (
  SELECT a.row_no, a.area_code, a.area_name, a.area_type, a.id_region, a.region_group,
         i.row_no AS income_row_no, i.id_pendapatan, i.tingkat_pendapatan
  FROM area_m a LEFT JOIN income_master i ON a.area_name = i.provinsi),
src_loc AS (
  SELECT coalesce(area_code, {_M}) AS area_code, coalesce(area_name, {_M}) AS area_name,
         coalesce(area_type, {_M}) AS area_type, coalesce(id_region, {_M}) AS region_code,
         coalesce(region_group, {_M}) AS region_name, coalesce(id_pendapatan, {_M}) AS income_level_code,
         coalesce(tingkat_pendapatan, {_M}) AS income_level_name, row_no, income_row_no
  FROM awi),
st_loc AS (
  SELECT id, {AREA_CODE_SQL.format(c='area_code')} AS area_code, {", ".join(_LOC_ATTRS)} FROM wh_dim_area),
{_upsert_sql("loc", "area_code", _LOC_ATTRS, "row_no DESC, income_row_no DESC NULLS LAST").strip()},
src_ind AS (
  SELECT coalesce(indicator_code, {_M}) AS indicator_code, coalesce(indicator_name, {_M}) AS indicator_name,
         coalesce(category_id, {_M}) AS category_id, coalesce(category, {_M}) AS category_name,
         coalesce(sub_category_id, {_M}) AS sub_category_id, coalesce(sub_category, {_M}) AS sub_category_name,
         coalesce(area_id, {_M}) AS area_type_id, coalesce(area_type, {_M}) AS area_type_name,
         coalesce(unit, {_M}) AS unit, row_no
  FROM indicator_master),
st_ind AS (SELECT id, indicator_code, {", ".join(_IND_ATTRS)} FROM wh_dim_indicator),
{_upsert_sql("ind", "indicator_code", _IND_ATTRS, "row_no DESC").strip()}"""

_WITH_DIMS = f"WITH {GRID_SQL},{DIMENSIONS_SQL}"
_WITH_ALL = f"WITH {SELECTED_OBSERVATIONS_SQL},{GRID_SQL},{DENSE_SQL},{DIMENSIONS_SQL}"

UPSERT_DIM_YEAR_SQL = f"{_WITH_DIMS} SELECT id, year, note FROM up_year"
UPSERT_DIM_LOCATION_SQL = f"{_WITH_DIMS} SELECT id, area_code, {', '.join(_LOC_ATTRS)} FROM up_loc"
UPSERT_DIM_INDICATOR_SQL = f"{_WITH_DIMS} SELECT id, indicator_code, {', '.join(_IND_ATTRS)} FROM up_ind"

REFRESH_DIMENSIONS_SQL = f"""{_WITH_DIMS}
SELECT 'dim_year' AS dimension, count(*) FILTER (WHERE change = 'inserted') AS inserted,
       count(*) FILTER (WHERE change = 'updated') AS updated, count(*) FILTER (WHERE change = 'retained') AS retained
FROM up_year
UNION ALL SELECT 'dim_location', count(*) FILTER (WHERE change = 'inserted'), count(*) FILTER (WHERE change = 'updated'),
       count(*) FILTER (WHERE change = 'retained') FROM up_loc
UNION ALL SELECT 'dim_indicator', count(*) FILTER (WHERE change = 'inserted'), count(*) FILTER (WHERE change = 'updated'),
       count(*) FILTER (WHERE change = 'retained') FROM up_ind"""

NEW_DIMENSION_KEYS_SQL = f"""{_WITH_DIMS}
SELECT 'dim_year' AS dimension, year AS business_key, id FROM up_year WHERE change = 'inserted'
UNION ALL SELECT 'dim_location', area_code, id FROM up_loc WHERE change = 'inserted'
UNION ALL SELECT 'dim_indicator', indicator_code, id FROM up_ind WHERE change = 'inserted'"""

STALE_DIMENSION_MEMBERS_SQL = f"""{_WITH_DIMS}
SELECT 'dim_year' AS dimension, id, year AS business_key FROM up_year WHERE change = 'retained'
UNION ALL SELECT 'dim_location', id, area_code FROM up_loc WHERE change = 'retained'
UNION ALL SELECT 'dim_indicator', id, indicator_code FROM up_ind WHERE change = 'retained'"""


def _diff_sql(dim: str, name: str, key: str, attrs: tuple[str, ...]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{dim}' AS dimension, s.{key} AS business_key, '{c}' AS column_name, s.{c} AS old_value, "
        f"u.{c} AS new_value FROM st_{name} s JOIN up_{name} u ON s.id = u.id "
        f"WHERE u.change = 'updated' AND s.{c} IS DISTINCT FROM u.{c}"
        for c in attrs)


DIMENSION_ATTRIBUTE_DIFF_SQL = f"""{_WITH_DIMS}
{_diff_sql("dim_year", "year", "year", _YEAR_ATTRS)}
UNION ALL {_diff_sql("dim_location", "loc", "area_code", _LOC_ATTRS)}
UNION ALL {_diff_sql("dim_indicator", "ind", "indicator_code", _IND_ATTRS)}"""

_HAND = """
hand AS (
  SELECT indicator_code, threshold_grade_a, threshold_grade_b, threshold_grade_c FROM indicator_master
  QUALIFY row_number() OVER (PARTITION BY indicator_code ORDER BY row_no DESC) = 1)"""
_COMPUTED = """
rounded AS (
  SELECT indicator_code, round(quantile_cont(value, 0.7), 6) AS threshold_grade_a,
         round(quantile_cont(value, 0.55), 6) AS threshold_grade_b,
         round(quantile_cont(value, 0.4), 6) AS threshold_grade_c
  FROM pop GROUP BY indicator_code)"""
_RESOLVED = """
resolved AS (
  SELECT y.id AS dim_year_id, i.id AS dim_indicator_id, l.id AS dim_location_id, d.value, d.area_code,
         d.indicator_code
  FROM dense d JOIN up_year y ON d.year = y.year JOIN up_loc l ON d.area_code = l.area_code
  JOIN up_ind i ON d.indicator_code = i.indicator_code)"""

RESOLVE_SURROGATE_KEYS_SQL = f"""{_WITH_ALL},{_RESOLVED}
SELECT dim_year_id, dim_indicator_id, dim_location_id, value FROM resolved"""

LOAD_GRADED_WAREHOUSE_SQL = f"""{_WITH_ALL},{_RESOLVED},{_HAND}
SELECT r.dim_year_id, r.dim_indicator_id, r.dim_location_id, r.value, {grade_sql('h', 'r')} AS relative_value
FROM resolved r JOIN hand h ON r.indicator_code = h.indicator_code"""

SORTED_GRADED_FACT_SQL = f"""SELECT * FROM ({LOAD_GRADED_WAREHOUSE_SQL})
ORDER BY value ASC NULLS LAST, dim_indicator_id"""

GRADE_BY_COMPUTED_THRESHOLDS_SQL = f"""{_WITH_ALL},{_RESOLVED},{_COMPUTED}
SELECT r.dim_year_id, r.dim_indicator_id, r.dim_location_id, r.value, {grade_sql('t', 'r')} AS relative_value
FROM resolved r LEFT JOIN rounded t ON r.indicator_code = t.indicator_code"""

GRADED_FACT_REPORT_SQL = f"""WITH fact AS ({LOAD_GRADED_WAREHOUSE_SQL}),
{GRID_SQL.strip()},{DIMENSIONS_SQL}
SELECT y.year, l.area_code, l.area_name, l.region_name, l.income_level_name, i.indicator_code, i.indicator_name,
       i.category_name, i.unit, f.value, f.relative_value
FROM fact f JOIN up_year y ON f.dim_year_id = y.id JOIN up_loc l ON f.dim_location_id = l.id
JOIN up_ind i ON f.dim_indicator_id = i.id"""

LOAD_RANKED_WAREHOUSE_SQL = f"""{_WITH_ALL},
positions AS (
  SELECT indicator_code, value, count(*) OVER (PARTITION BY indicator_code) AS group_size,
         rank() OVER (PARTITION BY indicator_code ORDER BY value) AS rank
  FROM pop),
stats AS (SELECT DISTINCT indicator_code, value,
                 CASE WHEN group_size = 1 THEN NULL ELSE (rank - 1)::DOUBLE / (group_size - 1) * 100 END AS q
          FROM positions)
SELECT y.id AS dim_year_id, i.id AS dim_indicator_id, l.id AS dim_area_id, d.value,
       CASE WHEN d.area_code <> '00' THEN s.q END AS grade_index
FROM dense d JOIN up_year y ON d.year = y.year JOIN up_loc l ON d.area_code = l.area_code
JOIN up_ind i ON d.indicator_code = i.indicator_code
LEFT JOIN stats s ON d.indicator_code = s.indicator_code AND d.value = s.value
WHERE d.value IS NOT NULL"""

STAGE_ROUNDTRIP_SQL = PREPARE_OBSERVATIONS_SQL

LOAD_AUDIT_COUNTS_SQL = f"""{_WITH_ALL},{_RESOLVED},{_HAND},
fact AS (
  SELECT r.value, {grade_sql('h', 'r')} AS relative_value
  FROM resolved r JOIN hand h ON r.indicator_code = h.indicator_code)
SELECT 'wide_rows' AS metric, count(*) AS n FROM wide
UNION ALL SELECT 'long_rows', count(*) FROM obs
UNION ALL SELECT 'grid_rows', count(*) FROM grid
UNION ALL SELECT 'dense_rows', count(*) FROM dense
UNION ALL SELECT 'dense_values', count(value) FROM dense
UNION ALL SELECT 'dim_year_rows', count(*) FROM up_year
UNION ALL SELECT 'dim_location_rows', count(*) FROM up_loc
UNION ALL SELECT 'dim_indicator_rows', count(*) FROM up_ind
UNION ALL SELECT 'fact_rows', count(*) FROM fact
UNION ALL SELECT 'fact_values', count(value) FROM fact
UNION ALL SELECT 'fact_grades', count(relative_value) FROM fact"""
