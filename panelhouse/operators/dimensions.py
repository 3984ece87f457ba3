"""Type 1 slowly changing dimensions: upsert, change capture and diffs.

An upsert never deletes: a stored row whose key is in the source takes the source's
attributes (the source always wins, as nulls were replaced by the marker first); other
stored rows stay as they are; each unseen source key becomes a new row whose id continues
after the stored maximum, in the order of the winning source rows. Stored ids never
change, so a rerun on the result returns the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelhouse.functions.values import fill_marker, normalize_area_code, normalize_year
from panelhouse.operators.ranking import prefix_counts
from panelhouse.operators.reshape import keep_first, keep_last

INSERTED, UPDATED, RETAINED = "inserted", "updated", "retained"


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    key: str
    attributes: tuple[str, ...]
    # Fixed-size dimensions number their new rows in one small task; the others use the
    # distributed prefix count.
    fixed_size: bool = False

    @property
    def columns(self) -> list[str]:
        return ["id", self.key, *self.attributes]


DIM_YEAR = DimensionSpec("dim_year", "year", ("note",), fixed_size=True)
DIM_LOCATION = DimensionSpec(
    "dim_location", "area_code",
    ("area_name", "area_type", "region_code", "region_name", "income_level_code", "income_level_name"),
)
DIM_INDICATOR = DimensionSpec(
    "dim_indicator", "indicator_code",
    ("indicator_name", "category_id", "category_name", "sub_category_id", "sub_category_name",
     "area_type_id", "area_type_name", "unit"),
    fixed_size=True,
)
DIMENSIONS = (DIM_YEAR, DIM_LOCATION, DIM_INDICATOR)


# Source shapes -----------------------------------------------------------------------

def year_source(year_master: DataFrame) -> DataFrame:
    """Year master (keys repaired) as dimension rows: year, note, row_no."""
    return year_master.select(fill_marker("year").alias("year"), fill_marker("notes").alias("note"), "row_no")


def area_with_income(area_master: DataFrame, income_master: DataFrame) -> DataFrame:
    """Each area master row with every income row whose province name equals its area
    name (exact text), or one row with null income columns when there is none."""
    income = income_master.select(
        F.col("provinsi").alias("_income_name"),
        F.col("row_no").alias("income_row_no"),
        F.col("id_pendapatan").alias("income_level_code"),
        F.col("tingkat_pendapatan").alias("income_level_name"),
    )
    joined = area_master.join(income, area_master["area_name"] == income["_income_name"], "left")
    return joined.drop("_income_name")


def location_source(area_income: DataFrame) -> DataFrame:
    """Areas with income as dimension rows, nulls replaced by the marker; ordered by
    (row_no, income_row_no)."""
    mapped = {
        "area_code": "area_code", "area_name": "area_name", "area_type": "area_type",
        "region_code": "id_region", "region_name": "region_group",
        "income_level_code": "income_level_code", "income_level_name": "income_level_name",
    }
    return area_income.select(*[fill_marker(src).alias(dst) for dst, src in mapped.items()],
                              "row_no", "income_row_no")


def indicator_source(indicator_master: DataFrame) -> DataFrame:
    """Indicator master as dimension rows (thresholds dropped), nulls replaced by the marker."""
    mapped = {
        "indicator_code": "indicator_code", "indicator_name": "indicator_name",
        "category_id": "category_id", "category_name": "category",
        "sub_category_id": "sub_category_id", "sub_category_name": "sub_category",
        "area_type_id": "area_id", "area_type_name": "area_type", "unit": "unit",
    }
    return indicator_master.select(*[fill_marker(src).alias(dst) for dst, src in mapped.items()], "row_no")


SOURCE_ORDER = {
    "dim_year": ("row_no",),
    "dim_location": ("row_no", "income_row_no"),
    "dim_indicator": ("row_no",),
}


def normalize_stored(stored: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Stored rows with their key in canonical form (area codes padded, years as integers)."""
    if spec.name == "dim_year":
        stored = stored.withColumn("year", normalize_year("year"))
    elif spec.name == "dim_location":
        stored = stored.withColumn("area_code", normalize_area_code("area_code"))
    return stored.select(*spec.columns)


# The upsert --------------------------------------------------------------------------

def winning_source_rows(source: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One source row per key: the last in source order."""
    order = SOURCE_ORDER[spec.name]
    return keep_last(source.select(spec.key, *spec.attributes, *order), [spec.key], list(order))


def scd1_upsert(stored: DataFrame, source: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The upserted dimension with a ``change`` column: 'updated' or 'retained' for stored
    rows, 'inserted' for new ones. ``stored`` must already have canonical keys."""
    order = SOURCE_ORDER[spec.name]
    winners = winning_source_rows(source, spec)
    src = winners.select(F.col(spec.key).alias("_src_key"),
                         *[F.col(a).alias(f"_src_{a}") for a in spec.attributes],
                         F.lit(True).alias("_matched"))
    kept = stored.join(src, stored[spec.key] == src["_src_key"], "left")
    matched = F.col("_matched").isNotNull()
    kept = kept.select(
        "id", spec.key,
        *[F.when(matched, F.col(f"_src_{a}")).otherwise(F.col(a)).alias(a) for a in spec.attributes],
        F.when(matched, F.lit(UPDATED)).otherwise(F.lit(RETAINED)).alias("change"),
    )

    max_id = stored.agg(F.max("id")).first()[0] or 0
    new = winners.join(stored.select(spec.key), spec.key, "left_anti")
    numbered = number_new_rows(new, order[0], spec.fixed_size)
    inserted = numbered.select(
        (F.lit(max_id) + F.col("_seq")).cast("long").alias("id"), spec.key, *spec.attributes,
        F.lit(INSERTED).alias("change"),
    )
    return kept.unionByName(inserted)


def number_new_rows(new: DataFrame, order_col: str, fixed_size: bool) -> DataFrame:
    """Adds ``_seq`` = 1, 2, … in ascending ``order_col`` (unique among the rows)."""
    if fixed_size:
        return new.withColumn("_seq", F.row_number().over(Window.orderBy(order_col)))
    counted = prefix_counts(new.withColumn("_one", F.lit(1)), [], order_col, count_col="_one")
    return counted.withColumn("_seq", F.col("rows_before") + 1)


def dimension_table(upserted: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The stored shape of an upserted dimension."""
    return upserted.select(*spec.columns)


def change_summary(upserted: DataFrame, spec: DimensionSpec) -> DataFrame:
    """(dimension, inserted, updated, retained) of one upsert."""
    return upserted.agg(
        *[F.count(F.when(F.col("change") == c, 1)).alias(c) for c in (INSERTED, UPDATED, RETAINED)]
    ).select(F.lit(spec.name).alias("dimension"), INSERTED, UPDATED, RETAINED)


def new_keys(upserted: DataFrame, spec: DimensionSpec) -> DataFrame:
    """(dimension, business_key, id) of the rows an upsert inserts."""
    return upserted.where(F.col("change") == INSERTED).select(
        F.lit(spec.name).alias("dimension"), F.col(spec.key).alias("business_key"), "id")


def stale_members(upserted: DataFrame, spec: DimensionSpec) -> DataFrame:
    """(dimension, id, business_key) of stored rows whose key is not in the source."""
    return upserted.where(F.col("change") == RETAINED).select(
        F.lit(spec.name).alias("dimension"), "id", F.col(spec.key).alias("business_key"))


def attribute_diff(stored: DataFrame, upserted: DataFrame, spec: DimensionSpec) -> DataFrame:
    """(dimension, business_key, column_name, old_value, new_value) for every attribute of
    an updated stored row whose text the upsert changes (exact comparison)."""
    new = upserted.where(F.col("change") == UPDATED).select(
        "id", *[F.col(a).alias(f"_new_{a}") for a in spec.attributes])
    pairs = stored.join(new, "id")
    cells = F.array(*[
        F.struct(F.lit(a).alias("column_name"), F.col(a).cast("string").alias("old_value"),
                 F.col(f"_new_{a}").cast("string").alias("new_value"))
        for a in spec.attributes
    ])
    return (pairs.select(F.col(spec.key).alias("business_key"), F.inline(cells))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select(F.lit(spec.name).alias("dimension"), "business_key", "column_name", "old_value",
                    "new_value"))


def keys_by_load(versions: Sequence[DataFrame], spec: DimensionSpec) -> DataFrame:
    """(dimension, business_key, id, added_by) for the last of successive versions of a
    dimension; ``added_by`` is the number of the first version that holds the key, from 0."""
    held = reduce(DataFrame.unionByName, [v.select(spec.key, F.lit(i).alias("_in")) for i, v in enumerate(versions)])
    first = held.groupBy(spec.key).agg(F.min("_in").alias("added_by"))
    return versions[-1].select(spec.key, "id").join(first, spec.key).select(
        F.lit(spec.name).alias("dimension"), F.col(spec.key).alias("business_key"), "id", "added_by")


def kept_places(dimension: DataFrame, source: DataFrame, spec: DimensionSpec) -> DataFrame:
    """(dimension, business_key, id, first_row, kept_row): the places of the first and the last
    source row with each key of ``dimension``; null if the source has none."""
    rows = source.select(spec.key, "row_no")
    first = keep_first(rows, [spec.key], ["row_no"]).withColumnRenamed("row_no", "first_row")
    last = keep_last(rows, [spec.key], ["row_no"]).withColumnRenamed("row_no", "kept_row")
    return dimension.join(first.join(last, spec.key), spec.key, "left").select(
        F.lit(spec.name).alias("dimension"), F.col(spec.key).alias("business_key"), "id", "first_row", "kept_row")
