"""The staging table of a graded load keeps the years of an area and indicator together."""

from pyspark.sql import functions as F

from helpers import plan_text, rows_of
from panelhouse.operators import facts
from panelhouse.plans.observations import DENSE_COLUMNS
from panelhouse.plans.warehouse import stage_graded
from panelhouse.sources.store import TableStore

PACKED = "years array<string>, dim_indicator_id long, dim_location_id long, value double, relative_value string"


def test_empty_cells_of_an_indicator_share_a_staging_row(spark, small_tables, scratch):
    load = stage_graded(spark, small_tables, TableStore(spark, f"{scratch}/store"))
    dense = load.prepared.dense
    assert rows_of(load.staging.withColumn("year", F.explode("years")).select(*DENSE_COLUMNS)) == rows_of(dense)
    counted = dense.agg(F.count(F.lit(1)).alias("rows"), F.count("value").alias("values")).first().asDict()
    assert load.run.measured["staging_located"] == counted
    assert load.staging.count() < counted["rows"] / 3


def test_years_are_unpacked_after_rows_are_dealt(spark):
    packed = spark.createDataFrame(
        [(["2018", "2019", "1900"], 7, 1, None, None), (["2019"], 5, 1, None, None), (["2018"], 7, 2, 3.0, "A")], PACKED)
    years = spark.createDataFrame([(1, "2018"), (2, "2019")], "id long, year string")
    ordered = facts.in_fact_order(packed, spark.createDataFrame([(5,), (7,)], "id long"), 5, years)
    rows = [tuple(r) for r in ordered.collect()]
    assert rows[:2] == [(1, 7, 2, 3.0, "A"), (2, 5, 1, None, None)]
    assert sorted(rows[2:], key=str) == [(1, 7, 1, None, None), (2, 7, 1, None, None)]


def test_report_shuffles_packed_rows(spark):
    packed = spark.createDataFrame([(["2018", "2019"], 7, 1, None, None), (["2018"], 7, 2, 3.0, "A")], PACKED)
    years = spark.createDataFrame([(1, "2018"), (2, "2019")], "id long, year string")
    locations = spark.createDataFrame([(1, "01", "a", "r", "i"), (2, "02", "b", "r", "i")],
                                      "id long, area_code string, area_name string, region_name string, income_level_name string")
    indicators = spark.createDataFrame([(7, "I", "one", "c", "%")],
                                       "id long, indicator_code string, indicator_name string, category_name string, unit string")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)  # As with locations that are too many to broadcast.
    try:
        report = facts.graded_fact_report(packed, years, locations, indicators)
        # After the tree, the plan describes each step, inputs first.
        assert "hashpartitioning(dim_location_id#" in plan_text(report).split("explode(years#")[0]
        found = sorted((r["year"], r["area_name"], r["value"]) for r in report.collect())
    finally:
        spark.conf.set(setting, before)
    assert found == [("2018", "a", None), ("2018", "b", 3.0), ("2019", "a", None)]
