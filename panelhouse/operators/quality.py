"""Data-quality checks and profiles.

Each check returns its offending rows as a ``DataFrame``; an empty result means the check
passes. The loads call ``panelhouse.errors.fail_if_any`` on them before writing anything.
Membership tests are anti joins against distinct master keys, after a partial distinct on
the checked side, so repeated sheet rows are collapsed before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelhouse.functions.values import cell_fault, cell_is_missing
from panelhouse.operators.reshape import unpivot_years
from panelhouse.sources.tables import YEAR_COLUMNS


def check_domains(sheet_rows: DataFrame, area_master: DataFrame, indicator_master: DataFrame,
                  year_master: DataFrame) -> DataFrame:
    """(file_id, field, bad_value) for every sheet value outside its master.

    A province must be an area name, an indicator id an indicator code, and each year
    column's year a canonical master year. Exact text; null is always offending. Rows are
    checked even when all their cells are empty.
    """
    names = area_master.select(F.col("area_name").alias("province")).where(F.col("province").isNotNull()).distinct()
    codes = (indicator_master.select(F.col("indicator_code").alias("indicator_id"))
             .where(F.col("indicator_id").isNotNull()).distinct())
    years = year_master.select(F.col("year").alias("bad_value")).where(F.col("bad_value").isNotNull()).distinct()

    bad_province = (sheet_rows.select("file_id", "province").distinct()
                    .join(names, "province", "left_anti")
                    .select("file_id", F.lit("province").alias("field"), F.col("province").alias("bad_value")))
    bad_indicator = (sheet_rows.select("file_id", "indicator_id").distinct()
                     .join(F.broadcast(codes), "indicator_id", "left_anti")
                     .select("file_id", F.lit("indicator_id").alias("field"),
                             F.col("indicator_id").alias("bad_value")))
    sheet_years = F.array(*[F.lit(c.removeprefix("year_")) for c in YEAR_COLUMNS])
    bad_year = (sheet_rows.select("file_id").distinct()
                .select("file_id", F.lit("year").alias("field"), F.explode(sheet_years).alias("bad_value"))
                .join(F.broadcast(years), "bad_value", "left_anti")
                .select("file_id", "field", "bad_value"))
    return bad_province.unionByName(bad_indicator).unionByName(bad_year)


def check_foreign_key(income_master: DataFrame, area_master: DataFrame) -> DataFrame:
    """Distinct income-master names that name no area (exact text); null is offending."""
    names = area_master.select(F.col("area_name").alias("provinsi")).where(F.col("provinsi").isNotNull()).distinct()
    return income_master.select("provinsi").distinct().join(names, "provinsi", "left_anti")


def check_unique_key(area_master: DataFrame, indicator_master: DataFrame, year_master: DataFrame) -> DataFrame:
    """Keys (area_name, indicator_code, year) held by two or more rows of the notebook grid.

    That grid crosses the first area row per (area_code, area_name), the first indicator
    row per (indicator_code, unit) and the distinct years, so a key repeats exactly when
    an area name has several codes or an indicator code several units; n is then the
    product of the two counts. Only offending keys are built: the repeated names (or
    codes) against the fixed-size indicator (or area) side, never the whole grid.
    """
    codes_per_name = (area_master.select("area_code", "area_name").distinct()
                      .groupBy("area_name").agg(F.count(F.lit(1)).alias("n_codes")))
    units_per_code = (indicator_master.select("indicator_code", "unit").distinct()
                      .groupBy("indicator_code").agg(F.count(F.lit(1)).alias("n_units")))
    years = year_master.select("year").distinct()
    indicator_years = F.broadcast(units_per_code.crossJoin(F.broadcast(years)))
    repeated_names = codes_per_name.where(F.col("n_codes") > 1).crossJoin(indicator_years)
    single_names = codes_per_name.where(F.col("n_codes") == 1)
    repeated_codes = F.broadcast(units_per_code.where(F.col("n_units") > 1).crossJoin(F.broadcast(years)))
    by_code = single_names.crossJoin(repeated_codes)
    cols = ["area_name", "indicator_code", "year",
            (F.col("n_codes") * F.col("n_units")).cast("long").alias("n")]
    return repeated_names.select(*cols).unionByName(by_code.select(*cols))


def profile_sources(wide: DataFrame) -> DataFrame:
    """One row: n_rows, distinct provinces and indicator ids (null counts as a value),
    and non-null cells per year column ('-' counts as filled)."""
    return wide.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("province")).alias("n_areas"),
        F.count_distinct(F.struct("indicator_id")).alias("n_indicators"),
        *[F.count(c).alias(f"filled_{c.removeprefix('year_')}") for c in YEAR_COLUMNS],
    )


def approx_profile_sources(wide: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``profile_sources`` with HyperLogLog distinct counts (relative error ``rsd``);
    null still counts as one value. Everything else is exact."""
    def with_null(c: str):
        return F.approx_count_distinct(c, rsd) + F.when(F.count(F.lit(1)) > F.count(c), 1).otherwise(0)

    return wide.agg(
        F.count(F.lit(1)).alias("n_rows"),
        with_null("province").cast("long").alias("n_areas"),
        with_null("indicator_id").cast("long").alias("n_indicators"),
        *[F.count(c).alias(f"filled_{c.removeprefix('year_')}") for c in YEAR_COLUMNS],
    )


def repeated_rows(wide: DataFrame) -> DataFrame:
    """Sheet rows whose area name and indicator stand in another row too; null equals null.
    Each row gives every year once, so no other row can repeat an observation."""
    pairs = (wide.groupBy(F.col("province").alias("_province"), F.col("indicator_id").alias("_indicator"))
             .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    same = F.col("province").eqNullSafe(F.col("_province")) & F.col("indicator_id").eqNullSafe(F.col("_indicator"))
    return wide.join(pairs, same, "left_semi")


def duplicate_observations(observations: DataFrame) -> DataFrame:
    """(area_name, indicator_code, year) cells given two or more times, with the number of
    observations, of filled ones, and of distinct filled texts."""
    filled = ~cell_is_missing("raw")
    return (
        observations.groupBy("area_name", "indicator_code", "year")
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.count(F.when(filled, F.lit(1))).alias("n_filled"),
            F.count_distinct(F.when(filled, F.col("raw"))).alias("n_distinct"),
        )
        .where(F.col("n_obs") >= 2)
    )


def unit_of_last_row(indicator_master: DataFrame) -> DataFrame:
    """(indicator_code, unit) from each code's last master row (highest row_no)."""
    return (indicator_master.groupBy("indicator_code")
            .agg(F.max_by("unit", "row_no").alias("unit")))


def unparseable_cells(sheet_rows: DataFrame, indicator_master: DataFrame) -> DataFrame:
    """Every present cell, in any file, that its indicator's unit rule cannot read.

    Rows whose indicator id is a master code are unpivoted and typed by that code's last
    unit; ``reason`` is 'unknown_unit' or 'bad_number'. Repeated rows each give a row.
    """
    units = unit_of_last_row(indicator_master).where(F.col("indicator_code").isNotNull())
    long = unpivot_years(sheet_rows.select("file_id", "province", "indicator_id", *YEAR_COLUMNS))
    typed = long.join(F.broadcast(units), "indicator_code")
    return (typed.withColumn("reason", cell_fault("raw", "unit"))
            .where(F.col("reason").isNotNull())
            .select("file_id", F.col("area_name").alias("province"), "indicator_code", "year", "raw", "unit",
                    "reason"))


def master_key_repeats(area_master: DataFrame, income_master: DataFrame, year_master: DataFrame,
                       indicator_master: DataFrame) -> DataFrame:
    """(master, business_key, n_rows, kept_row_no) for keys held by two or more master rows;
    the kept row is the last one (highest row_no), whose values the upserts keep."""
    def repeats(df: DataFrame, master: str, key: str) -> DataFrame:
        return (df.groupBy(F.col(key).alias("business_key"))
                .agg(F.count(F.lit(1)).alias("n_rows"), F.max("row_no").alias("kept_row_no"))
                .where(F.col("n_rows") >= 2)
                .select(F.lit(master).alias("master"), "business_key", "n_rows", "kept_row_no"))

    return (repeats(area_master, "area", "area_code")
            .unionByName(repeats(income_master, "income", "provinsi"))
            .unionByName(repeats(year_master, "year", "year"))
            .unionByName(repeats(indicator_master, "indicator", "indicator_code")))


def unordered_thresholds(thresholds: DataFrame) -> DataFrame:
    """Indicators whose three thresholds are all set but not descending from A to C."""
    a, b, c = (F.col(f"threshold_grade_{g}") for g in "abc")
    return thresholds.where(a.isNotNull() & b.isNotNull() & c.isNotNull() & ~((a >= b) & (b >= c)))


def file_quality_report(source_files: DataFrame, sheet_rows: DataFrame, area_master: DataFrame,
                        indicator_master: DataFrame, selected_flag) -> DataFrame:
    """One line per listed file: selected, rows, filled cells, unreadable cells, rows with
    an unknown province or indicator, and missing header columns. Files without sheet
    rows show zeros. All per-file counts come from one grouped aggregate over the sheets.
    """
    from panelhouse.sources.files import missing_required_columns

    names = (area_master.select(F.col("area_name").alias("province")).where(F.col("province").isNotNull())
             .distinct().withColumn("_known_area", F.lit(True)))
    units = (unit_of_last_row(indicator_master).where(F.col("indicator_code").isNotNull())
             .withColumnRenamed("indicator_code", "indicator_id").withColumn("_known_code", F.lit(True)))
    rows = (sheet_rows.select("file_id", "province", "indicator_id", *YEAR_COLUMNS)
            .join(names, "province", "left")
            .join(F.broadcast(units), "indicator_id", "left"))
    has_code = F.col("_known_code").isNotNull()
    bad_name = F.col("_known_area").isNull() | ~has_code
    filled = [F.when(~cell_is_missing(c), 1).otherwise(0) for c in YEAR_COLUMNS]
    bad_cells = [F.when(has_code & cell_fault(F.col(c), F.col("unit")).isNotNull(), 1).otherwise(0)
                 for c in YEAR_COLUMNS]
    per_file = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(sum(filled[1:], filled[0])).alias("n_filled"),
        F.sum(sum(bad_cells[1:], bad_cells[0])).alias("n_bad_cells"),
        F.sum(F.when(bad_name, 1).otherwise(0)).alias("n_bad_names"),
    )
    missing = missing_required_columns(source_files).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_missing_columns"))
    return (
        source_files.select("file_id", "file_name", selected_flag.alias("selected"))
        .join(per_file, "file_id", "left")
        .join(missing, "file_id", "left")
        .select(
            "file_id", "file_name", "selected",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
              for c in ("n_rows", "n_filled", "n_bad_cells", "n_bad_names", "n_missing_columns")],
        )
    )

