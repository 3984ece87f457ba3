"""Checks of the selected sheet rows move no more than they need."""

from panelhouse.operators.quality import duplicate_observations, repeated_rows
from panelhouse.operators.reshape import unpivot_years
from panelhouse.plans.observations import fault_marks
from panelhouse.sources.tables import SCHEMAS


def sheet(spark, *rows):
    """Sheet rows of (province, indicator_id, cell of 2018)."""
    return spark.createDataFrame([(1, p, i, c, *[None] * 7) for p, i, c in rows], SCHEMAS["sheet_rows"])


def test_cells_are_checked_without_being_shuffled(spark, capsys):
    wide = sheet(spark, ("Asa", "I1", "1,5"), ("Asa", "I1", "1.5.2"), ("Asa", "I9", "1"), ("Bo", "I1", "-"), ("Bo", "I1", None), (None, "I1", "2"))
    names = spark.createDataFrame([("Asa",)], "province string")
    marks = fault_marks(wide, names, spark.createDataFrame([("I1", "%")], "indicator_id string, unit string"))
    assert sorted(str(r[0]) for r in marks.collect()) == ["Asa", "Asa", "Bo", "None"]
    capsys.readouterr()
    marks.explain("formatted")
    moved = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange" in part]
    assert moved and not any("year_" in part for part in moved)


def test_only_rows_with_a_repeated_area_and_indicator_can_repeat_a_cell(spark):
    wide = sheet(spark, ("Asa", "I1", "1"), ("Asa", "I1", "2"), ("Asa", "I2", "1"), ("Bo", "I1", "1"), (None, "I1", "1"), (None, "I1", "1"), (None, None, "3"))
    repeated = repeated_rows(wide)
    assert sorted((str(r["province"]), r["indicator_id"]) for r in repeated.collect()) == [("Asa", "I1")] * 2 + [("None", "I1")] * 2
    found, whole = (sorted(map(str, duplicate_observations(unpivot_years(rows)).collect())) for rows in (repeated, wide))
    assert found == whole and len(found) == 12
