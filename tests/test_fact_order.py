"""The published order of the graded fact."""

import pytest
from pyspark.sql import functions as F

from panelhouse.operators import facts


@pytest.mark.parametrize("rows_per_task", [1, 4_000_000])
def test_rows_without_value_come_last_by_indicator_and_are_not_sorted(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(facts, "EMPTY_ROWS_PER_TASK", rows_per_task)
    values = [None, 2.5, None, None, 1.0, None, 2.5]
    rows = [(y, i, a, values[(y + i * a) % 7]) for y in range(3) for i in (9, 4, 30) for a in range(5)] + [(0, 4, 0, None)] * 2
    fact = spark.createDataFrame(rows, "dim_year_id long, dim_indicator_id long, dim_location_id long, value double").withColumn(
        "relative_value", F.when(F.col("value").isNotNull(), "B"))
    indicators = spark.createDataFrame([(30,), (4,), (9,), (77,)], "id long")
    ordered = facts.in_fact_order(fact.repartition(4), indicators, len(rows))
    found = [tuple(r) for r in ordered.collect()]
    assert [(r[3] is None, r[3] or 0, r[1]) for r in found] == sorted((v is None, v or 0, i) for _, i, _, v in rows)
    assert sorted(map(str, found)) == sorted(str((*r, r[3] and "B")) for r in rows)
    # Only the rows with a value, the lesser part, go through a sort.
    plan = ordered._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Sort [value") == 1 and "isnotnull(value" in plan.split("Sort [value")[1]
