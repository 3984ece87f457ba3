"""Masters in plain files, sheets with typed cells, and summaries per file. All inputs are made
up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from golden import golden_rows
from helpers import rows_of, write_tables
from panelhouse.errors import LoadCheckError
from panelhouse.operators.dimensions import DIM_YEAR, kept_places
from panelhouse.plans.history import threshold_history, update_summaries
from panelhouse.plans.typed_sheets import load_typed_sheets
from panelhouse.sources.master_files import read_master
from panelhouse.sources.store import TableStore
from panelhouse.sources.tables import SCHEMAS, YEAR_COLUMNS, read_table


def write(folder, files):
    os.makedirs(folder)
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", newline="") as f:
            f.write(text)


def test_places_follow_file_names_and_records(spark, scratch):
    write(f"{scratch}/m/year_master", {
        "b.csv": 'year,notes\n2019,"two\nlines"\n2018,late\n', "a.csv": "year,notes\n2018,\n,\n", "c.csv": "year,notes\n",
        "d.csv": "year,notes\n" + "".join(f"{i},x\n" for i in range(3000, 9000))})
    rows = read_master(spark, f"{scratch}/m", "year_master")
    assert rows_of(rows.where("row_no < 6")) == [(1, "2018", None), (2, None, None), (3, "2019", "two\nlines"), (4, "2018", "late"), (5, "3000", "x")]
    assert rows.agg(F.max("row_no"), F.count_distinct("row_no")).first()[:] == (6004, 6004)
    years = spark.createDataFrame([(7, "2018", "?"), (8, "1999", "?")], "id long, year string, note string")
    assert rows_of(kept_places(years, rows, DIM_YEAR)) == [("dim_year", "1999", 8, None, None), ("dim_year", "2018", 7, 1, 4)]


def test_number_and_text_cells(spark, scratch):
    files = spark.createDataFrame(golden_rows()["source_files"], SCHEMAS["source_files"])
    indicators = spark.createDataFrame(golden_rows()["indicator_master"], SCHEMAS["indicator_master"])
    cells = ["1.234D", "'1.234'", "-0.5D", "'-'", "NULL", "7"]
    typed = {c: F.expr(f"cast({x} as variant)") for c, x in zip(YEAR_COLUMNS, cells)}
    rows = spark.createDataFrame(golden_rows()["sheet_rows"], SCHEMAS["sheet_rows"]).where("province = 'North'").withColumns(typed)
    found = load_typed_sheets(files, rows, indicators, TableStore(spark, f"{scratch}/store"))
    read = {r["indicator_code"]: {} for r in found.collect()}
    for r in found.collect():
        read[r["indicator_code"]][r["year"]] = (r["is_number"], r["value"])
    expected = [(True, 1.0), (False, 1234.0), (True, 0.0), (False, None), (False, None), (True, 7.0)]
    assert read["I2"] == dict(zip(("2018", "2019", "2020", "2021", "2022", "2023"), expected))
    assert (read["I1"]["2018"], read["I1"]["2019"], read["I1"]["2020"]) == ((True, 1.234), (False, 1.234), (True, -0.5))
    bad = TableStore(spark, f"{scratch}/bad")
    with pytest.raises(LoadCheckError, match="unreadable_cell"):
        load_typed_sheets(files, rows, indicators.withColumn("unit", F.lit("Kg")), bad)
    assert not os.path.exists(bad.root)


def test_months_come_from_stored_summaries(spark, scratch):
    rows = golden_rows()
    rows["source_files"][1] = (*rows["source_files"][1][:5], dt.datetime(2024, 3, 31, 23), rows["source_files"][1][6])
    store = TableStore(spark, f"{scratch}/store")
    first = write_tables(spark, f"{scratch}/first", rows)
    history = threshold_history(update_summaries(spark, first, store), read_table(spark, first, "source_files"))
    assert rows_of(history.select("month", "indicator_code", "n_values", "n_areas")) == [("2024-01", "I1", 6, 2), ("2024-03", "I1", 6, 2), ("2024-03", "I2", 1, 1)]
    # An unchanged file is not scanned again, so its new cells go unseen; a modified one is.
    rows["sheet_rows"][0] = (1, "North", "I1", *["5"] * 6, None, None)
    rows["sheet_rows"][3] = (2, "North", "I2", *["5"] * 6, None, None)
    rows["source_files"][1] = (*rows["source_files"][1][:5], dt.datetime(2024, 4, 1), rows["source_files"][1][6])
    second = write_tables(spark, f"{scratch}/second", rows)
    found = {r["indicator_code"]: r["n_values"] for r in update_summaries(spark, second, store).collect()}
    assert found == {"I1": 6, "I2": 6}
