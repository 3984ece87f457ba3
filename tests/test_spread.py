"""The spread of areas, worked out by hand on made-up values."""

import pytest

from panelhouse.plans.spread import area_spread


def test_spread_of_few_areas(spark):
    values = [("1", "I", "2020", 1.0), ("2", "I", "2020", 1.0), ("2", "I", "2020", 3.0), ("3", "I", "2020", 6.0),
              ("1", "I", "2021", 4.0), ("3", "I", "2021", 4.0), ("1", "I", "2022", -4.0), ("2", "I", "2022", 2.0)]
    population = spark.createDataFrame(values, "area_code string, indicator_code string, year string, value double")
    regions = spark.createDataFrame([("1", "A"), ("2", "A"), ("3", None)], "area_code string, region string")
    found = {r["year"]: tuple(r)[2:] for r in area_spread(population, regions).collect()}
    assert found["2020"] == pytest.approx((3, 3.0, 20 / 54, 13.5 / 14))
    assert found["2021"] == (2, 4.0, 0.0, None)
    assert found["2022"] == (2, -1.0, None, None)
