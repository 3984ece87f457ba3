"""Plan shape: the jobs run on built-in expressions, prune columns at the scan and
build the dense table without shuffling the grid."""

from helpers import plan_text
from panelhouse.operators import reshape
from panelhouse.plans import scoring
from panelhouse.plans.observations import checked_observations, prepare, selected_observations

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def test_dense_plan(spark, small_tables):
    prep = prepare(spark, small_tables)
    plan = plan_text(prep.dense)
    assert not any(op in plan for op in PYTHON_OPERATORS)
    assert "Generate" in plan  # empty cells are emitted per area, in place
    sheet_scan = [line for line in plan_text(prep.observations).splitlines() if "ReadSchema" in line and "year_2018" in line]
    assert sheet_scan and all("keterangan" not in line and "id_province" not in line for line in sheet_scan)


def test_flagship_plan_has_no_python(spark, small_tables):
    plan = plan_text(scoring.grade_each_area_indicator_year_job(spark, small_tables))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_sheets_are_scanned_for_the_checks_and_once_more(spark, small_tables):
    _, observations = selected_observations(spark, small_tables)
    assert plan_text(observations).count("sheet_rows.parquet") == 1
    for job in (scoring.grade_each_area_indicator_year_job, scoring.dense_with_group_stats_job):
        assert "sheet_rows.parquet" not in plan_text(job(spark, small_tables))


def test_grid_partitions_follow_its_size(spark, monkeypatch):
    areas = spark.createDataFrame([(str(i), f"area {i}") for i in range(50)], "area_code string, area_name string")
    indicators = spark.createDataFrame([("I1", "one", "%")], "indicator_code string, indicator_name string, unit string")
    years = spark.createDataFrame([("2018",), ("2019",)], "year string")
    monkeypatch.setattr(reshape, "CELLS_PER_TASK", 10)
    grid = reshape.build_grid(areas, indicators, years)
    assert "hashpartitioning(area_code#" in plan_text(grid) and ", 10), REPARTITION_BY_NUM" in plan_text(grid)
    assert grid.count() == 100


def test_sorted_fact_is_in_order(spark, small_tables):
    from panelhouse.plans.warehouse import sorted_graded_fact_job

    rows = sorted_graded_fact_job(spark, small_tables).collect()
    keys = [(r["value"] is None, r["value"] or 0.0, r["dim_indicator_id"]) for r in rows]
    assert keys == sorted(keys)


def test_only_the_sets_of_observed_cells_are_shuffled(spark):
    areas = spark.createDataFrame([("01", "a"), ("02", "b")], "area_code string, area_name string")
    indicators = spark.createDataFrame([("I1", "one", "%")], "indicator_code string, indicator_name string, unit string")
    years = spark.createDataFrame([("2018",), ("2019",)], "year string")
    seen = spark.createDataFrame([("a", "I1", "2018")] * 3 + [(None, "I1", "2019")], "area_name string, indicator_code string, year string")
    missing = reshape.missing_cells(areas, indicators, years, seen)
    assert "hashpartitioning(area_name#" in plan_text(missing)
    assert not [line for line in plan_text(missing).splitlines() if "hashpartitioning(area_name#" in line and "indicator_code#" in line]
    assert sorted((r["area_code"], r["year"]) for r in missing.collect()) == [("01", "2019"), ("02", "2018"), ("02", "2019")]


def test_sheet_rows_are_shuffled_before_they_become_one_for_each_year(spark, small_tables):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)  # As with areas that are too many to broadcast.
    try:
        plan = plan_text(checked_observations(spark, small_tables).matched)
    finally:
        spark.conf.set(setting, before)
    # After the tree, the plan describes each step, inputs first.
    assert "hashpartitioning(province#" in plan.split("Expand")[1]
