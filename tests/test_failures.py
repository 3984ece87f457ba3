"""Every run-time check stops a load before it publishes anything. Faults are planted
into the made-up golden tables."""

import copy

import pytest

from golden import golden_rows
from helpers import write_tables
from panelhouse.errors import LoadCheckError
from panelhouse.plans import warehouse
from panelhouse.plans.intake import normalize_area_code_job
from panelhouse.sources.store import TableStore


def _with(change):
    rows = copy.deepcopy(golden_rows())
    change(rows)
    return rows


def _no_selected_file(rows):
    rows["source_files"] = [r[:2] + (r[2].replace("cleaned", "raw"),) + r[3:] for r in rows["source_files"]]


def _missing_column(rows):
    first = rows["source_files"][0]
    rows["source_files"][0] = first[:6] + ([c for c in first[6] if c != "2021"],)


def _unknown_province(rows):
    rows["sheet_rows"].append((1, "Atlantis", "I1", None, None, None, None, None, None, None, None))


def _unknown_indicator(rows):
    rows["sheet_rows"].append((2, "North", "I7", None, None, None, None, None, None, None, None))


def _year_missing_from_master(rows):
    rows["year_master"] = [r for r in rows["year_master"] if r[1] != "2023"]


def _bad_cell(rows):
    rows["sheet_rows"].append((1, "South", "I1", None, None, None, "12%", None, None, None, None))


def _income_names_no_area(rows):
    rows["income_master"].append((2, "Nowhere", "1", "Low"))


FAULTS = {
    "no_selected_file": (_no_selected_file, "no_source_file_selected"),
    "missing_column": (_missing_column, "selected_file_missing_required_column"),
    "unknown_province": (_unknown_province, "selected_sheet_value_not_in_master"),
    "unknown_indicator": (_unknown_indicator, "selected_sheet_value_not_in_master"),
    "year_missing": (_year_missing_from_master, "selected_sheet_value_not_in_master"),
    "bad_cell": (_bad_cell, "unreadable_cell"),
    "income_names_no_area": (_income_names_no_area, "income_name_not_an_area"),
}


@pytest.mark.parametrize("fault", sorted(FAULTS))
def test_graded_load_fails_and_publishes_nothing(spark, scratch, tmp_path, fault):
    change, check = FAULTS[fault]
    tables = write_tables(spark, str(tmp_path), _with(change))
    store = TableStore(spark, scratch)
    with pytest.raises(LoadCheckError) as err:
        warehouse.load_graded(spark, tables, store)
    assert err.value.check == check
    assert store.current_path("fact_graded") is None
    assert store.current_path("dim_year") is None


def test_text_area_id_fails(spark, tmp_path):
    def change(rows):
        rows["area_master"].append((4, "twelve", "East", "province", "1", "Upper"))

    tables = write_tables(spark, str(tmp_path), _with(change))
    with pytest.raises(LoadCheckError):
        normalize_area_code_job(spark, tables)


def test_duplicate_grid_key_stops_ranked_load(spark, scratch, tmp_path):
    def change(rows):
        rows["indicator_master"].append(
            (3, "I2", "People", "C2", "People", "S2", "Sub", "2", "Province", "Rupiah", None, None, None))

    tables = write_tables(spark, str(tmp_path), _with(change))
    store = TableStore(spark, scratch)
    with pytest.raises(LoadCheckError) as err:
        warehouse.load_ranked(spark, tables, store)
    assert err.value.check in {"grid_key_not_unique", "unreadable_cell"}
    assert store.current_path("fact_ranked") is None


def test_text_stored_year_fails(spark, scratch, tmp_path):
    def change(rows):
        rows["wh_dim_year"] = [(1, "twenty", "made-up stored row")]

    tables = write_tables(spark, str(tmp_path), _with(change))
    with pytest.raises(LoadCheckError) as err:
        warehouse.upsert_dim_year_job(spark, tables)
    assert err.value.check == "stored_year_not_numeric"
