"""The Type 1 upsert on a hand-worked case (made-up years and notes)."""

from pyspark.sql import functions as F

from panelhouse.functions.values import EMPTY_MARKER
from panelhouse.operators import dimensions as dims
from panelhouse.sources.masters import repair_year_master

STORED = [(1, "2019", "old"), (2, "2018", "kept"), (3, "2010", "retired")]
SOURCE = [(1, "2018", None), (2, "2021", "a"), (3, "2019.0", "x"), (4, "2020", "b"), (5, "2019", "y"),
          (6, "2021", "c")]
EXPECTED = {(1, "2019", "y"), (2, "2018", EMPTY_MARKER), (3, "2010", "retired"), (4, "2020", "b"), (5, "2021", "c")}


def _upsert(spark, stored_rows):
    stored = dims.normalize_stored(spark.createDataFrame(stored_rows, "id long, year string, note string"),
                                   dims.DIM_YEAR)
    source = dims.year_source(repair_year_master(
        spark.createDataFrame(SOURCE, "row_no long, year string, notes string")))
    return dims.scd1_upsert(stored, source, dims.DIM_YEAR)


def test_golden_upsert(spark):
    up = _upsert(spark, STORED)
    assert {tuple(r) for r in dims.dimension_table(up, dims.DIM_YEAR).collect()} == EXPECTED
    summary = dims.change_summary(up, dims.DIM_YEAR).first()
    assert (summary["inserted"], summary["updated"], summary["retained"]) == (2, 2, 1)
    assert {(r["business_key"], r["id"]) for r in dims.new_keys(up, dims.DIM_YEAR).collect()} == {("2020", 4),
                                                                                                   ("2021", 5)}
    assert [tuple(r) for r in dims.stale_members(up, dims.DIM_YEAR).collect()] == [("dim_year", 3, "2010")]


def test_rerun_on_own_result_changes_nothing(spark):
    first = {tuple(r) for r in dims.dimension_table(_upsert(spark, STORED), dims.DIM_YEAR).collect()}
    second_up = _upsert(spark, sorted(first))
    second = {tuple(r) for r in dims.dimension_table(second_up, dims.DIM_YEAR).collect()}
    assert second == first
    assert dims.change_summary(second_up, dims.DIM_YEAR).first()["inserted"] == 0


def test_empty_store_numbers_from_one(spark):
    up = _upsert(spark, [])
    rows = sorted(tuple(r) for r in dims.dimension_table(up, dims.DIM_YEAR).collect())
    # New keys in order of their winning (last) source rows: 2018 (1), 2020 (4), 2019 (5), 2021 (6).
    assert [(r[0], r[1]) for r in rows] == [(1, "2018"), (2, "2020"), (3, "2019"), (4, "2021")]


def test_distributed_numbering_matches_single_task(spark):
    rows = [(i * 2 + 1, f"code-{i}", f"name {i}") for i in range(300)]
    src = spark.createDataFrame(rows, "row_no long, area_code string, area_name string")
    for col in dims.DIM_LOCATION.attributes[1:]:
        src = src.withColumn(col, F.lit("x"))
    src = src.withColumn("income_row_no", F.lit(None).cast("long"))
    stored = spark.createDataFrame([(10, "code-0", "old", "x", "x", "x", "x", "x")],
                                   "id long, area_code string, area_name string, area_type string, "
                                   "region_code string, region_name string, income_level_code string, "
                                   "income_level_name string")
    up = dims.scd1_upsert(stored, src, dims.DIM_LOCATION)
    got = {r["area_code"]: r["id"] for r in up.collect()}
    assert got["code-0"] == 10
    assert sorted(v for k, v in got.items() if k != "code-0") == list(range(11, 310))
    assert got["code-1"] == 11 and got["code-299"] == 309


def test_attribute_diff(spark):
    stored = dims.normalize_stored(spark.createDataFrame(STORED, "id long, year string, note string"),
                                   dims.DIM_YEAR)
    up = _upsert(spark, STORED)
    diff = {tuple(r) for r in dims.attribute_diff(stored, up, dims.DIM_YEAR).collect()}
    assert diff == {("dim_year", "2019", "note", "old", "y"), ("dim_year", "2018", "note", "kept", EMPTY_MARKER)}
