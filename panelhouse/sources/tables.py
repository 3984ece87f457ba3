"""Declared schemas of the input tables and a reader that applies them.

Tables are read with an explicit ``StructType`` (no inference), so a column that changes
type upstream fails loudly instead of shifting meaning. Only the columns a plan uses reach
the Parquet reader: Catalyst prunes the rest and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


YEAR_COLUMNS = tuple(f"year_{y}" for y in range(2018, 2024))

SCHEMAS: dict[str, T.StructType] = {
    # Folder listing of the sheets, one row per file.
    "source_files": _schema(
        ("file_id", L), ("folder_id", S), ("file_name", S), ("mime_type", S),
        ("created_at", T.TimestampType()), ("modified_at", T.TimestampType()),
        ("header", T.ArrayType(S, True)),
    ),
    # Rows of the sheets in wide form, aligned by column name whatever the file's order.
    "sheet_rows": _schema(
        ("file_id", L), ("province", S), ("indicator_id", S),
        *[(c, S) for c in YEAR_COLUMNS],
        ("id_province", S), ("keterangan", S),
    ),
    "area_master": _schema(
        ("row_no", L), ("id", S), ("area_name", S), ("area_type", S),
        ("id_region", S), ("region_group", S),
    ),
    "income_master": _schema(
        ("row_no", L), ("provinsi", S), ("id_pendapatan", S), ("tingkat_pendapatan", S),
    ),
    "year_master": _schema(("row_no", L), ("year", S), ("notes", S)),
    "indicator_master": _schema(
        ("row_no", L), ("indicator_code", S), ("indicator_name", S), ("category_id", S),
        ("category", S), ("sub_category_id", S), ("sub_category", S), ("area_id", S),
        ("area_type", S), ("unit", S),
        ("threshold_grade_a", D), ("threshold_grade_b", D), ("threshold_grade_c", D),
    ),
    "wh_dim_area": _schema(
        ("id", L), ("area_code", S), ("area_name", S), ("area_type", S), ("region_code", S),
        ("region_name", S), ("income_level_code", S), ("income_level_name", S),
    ),
    "wh_dim_indicator": _schema(
        ("id", L), ("indicator_code", S), ("indicator_name", S), ("category_id", S),
        ("category_name", S), ("sub_category_id", S), ("sub_category_name", S),
        ("area_type_id", S), ("area_type_name", S), ("unit", S),
    ),
    "wh_dim_year": _schema(("id", L), ("year", S), ("note", S)),
    # Log of loads, and the staging and fact rows with a value that the last one published.
    "wh_load": _schema(("load_id", L), ("started_at", T.TimestampType()), ("finished_at", T.TimestampType()),
                       ("status", S)),
    "wh_staging": _schema(("area_code", S), ("indicator_code", S), ("year", S), ("value", D)),
    "wh_fact": _schema(("dim_year_id", L), ("dim_indicator_id", L), ("dim_location_id", L), ("value", D),
                       ("relative_value", S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
