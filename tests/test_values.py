"""Cell parsing, key repair and grading on small rows built here."""

import pytest
from pyspark.sql import functions as F

from helpers import plan_text
from panelhouse.functions.values import (
    BAD_NUMBER,
    UNKNOWN_UNIT,
    cell_fault,
    grade,
    normalize_area_code,
    normalize_year,
    parse_value,
)

PARSE_CASES = [
    # unit, raw cell, value, fault
    ("%", None, None, None),
    ("%", "-", None, None),
    ("Kg", "-", None, None),
    ("Kg", None, None, None),
    ("%", "12,5", 12.5, None),
    ("%", "12.5", 12.5, None),
    ("Average", "12,5", 12.5, None),
    ("%", "-3,25", -3.25, None),
    ("%", "1.234,5", None, BAD_NUMBER),
    ("%", "12%", None, BAD_NUMBER),
    ("%", " 12", None, BAD_NUMBER),
    ("%", "NaN", None, BAD_NUMBER),
    ("Count", "1234", 1234.0, None),
    ("Count", "1.234", 1234.0, None),
    ("Count", "1,234", 1234.0, None),
    ("Count", "12,5", 125.0, None),
    ("Count", "1e3", None, BAD_NUMBER),
    ("Rupiah", "1500000", 1500000.0, None),
    ("Rupiah", "734.500", 734.5, None),
    ("Rupiah", "1.500.000", None, BAD_NUMBER),
    ("Rupiah", "1,500", None, BAD_NUMBER),
    ("Kg", "1", None, UNKNOWN_UNIT),
    ("Count ", "1", None, UNKNOWN_UNIT),
    (None, "1", None, UNKNOWN_UNIT),
]


def test_parse_value_and_fault_by_unit(spark):
    df = spark.createDataFrame(PARSE_CASES, "unit string, raw string, value double, fault string")
    got = df.select("unit", "raw", parse_value("raw", "unit").alias("v"), cell_fault("raw", "unit").alias("f"))
    for row, (unit, raw, value, fault) in zip(got.collect(), PARSE_CASES):
        assert row["v"] == value, (unit, raw, row["v"])
        assert row["f"] == fault, (unit, raw, row["f"])


@pytest.mark.parametrize("raw,code", [("0", "00"), ("1.0", "01"), ("12", "12"), ("123", "123"),
                                      ("12000345", "12000345"), ("7.9", "07"), ("1e1", "10"),
                                      (None, None), ("abc", None)])
def test_normalize_area_code(spark, raw, code):
    row = spark.createDataFrame([(raw,)], "id string").select(normalize_area_code("id").alias("c")).first()
    assert row["c"] == code


@pytest.mark.parametrize("raw,year", [("2019.0", "2019"), ("2020", "2020"), (None, None), ("x", None)])
def test_normalize_year(spark, raw, year):
    row = spark.createDataFrame([(raw,)], "y string").select(normalize_year("y").alias("y")).first()
    assert row["y"] == year


GRADE_CASES = [
    # value, a, b, c, area, grade
    (50.0, 45.0, 35.0, 20.0, "12", "A"),
    (45.0, 45.0, 35.0, 20.0, "12", "B"),   # strict: equal to A is not above it
    (20.0, 45.0, 35.0, 20.0, "12", "D"),
    (21.0, 45.0, 35.0, 20.0, "12", "C"),
    (99.5, 45.0, 35.0, 20.0, "00", None),  # the national total is never graded
    (None, 45.0, 35.0, 20.0, "12", None),
    (1234.0, None, None, None, "01", "D"),  # null thresholds never match
    (30.0, 10.0, 40.0, 20.0, "01", "A"),   # unordered thresholds are used as they are
]


def test_grade(spark):
    df = spark.createDataFrame(GRADE_CASES, "value double, a double, b double, c double, area string, g string")
    for row in df.select(grade("value", "a", "b", "c", "area").alias("got"), "g").collect():
        assert row["got"] == row["g"]


def test_no_python_in_value_expressions(spark):
    df = spark.createDataFrame(PARSE_CASES, "unit string, raw string, value double, fault string")
    plan = plan_text(df.select(parse_value("raw", "unit"), cell_fault("raw", "unit"), normalize_area_code(F.col("raw"))))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_line_breaks_and_long_codes_are_read_strictly(spark):
    cells = spark.createDataFrame([("12\n", u) for u in ("%", "Average", "Count", "Rupiah")], "raw string, unit string")
    assert [tuple(r) for r in cells.select(parse_value("raw", "unit"), cell_fault("raw", "unit")).collect()] == [(None, "bad_number")] * 4
    codes = spark.createDataFrame([("9007199254740993",), ("9007199254740992",), ("12.0",), ("1e3",), ("7\n",)], "raw string")
    assert [r[0] for r in codes.select(normalize_area_code("raw")).collect()] == ["9007199254740993", "9007199254740992", "12", "1000", None]
