"""Reports and checks on hand-worked tables with repeats.

All names and cells are made up for the tests. North is in the area master twice and has two
income rows, South has two codes, one year and one indicator repeat, and North's sheet row is
given twice. File 3 is not selected and holds faults.
"""

import pytest

from golden import HEADER_A, T0
from helpers import write_tables
from panelhouse.functions.values import EMPTY_MARKER
from panelhouse.plans import intake, scoring, warehouse

SHEET = "application/vnd.google-apps.spreadsheet"
YEARS = [str(y) for y in range(2018, 2024)]
ROWS = {
    "source_files": [
        (1, "fld-cleaned-001", "a_cleaned", SHEET, T0, T0, HEADER_A),
        (2, "fld-cleaned-001", "b_cleaned", SHEET, T0, T0, HEADER_A),
        (3, "fld-cleaned-001", "c_raw", SHEET, T0, T0, HEADER_A[:-1]),
        (4, "fld-cleaned-001", "d_cleaned", "text/plain", T0, T0, HEADER_A),
    ],
    "sheet_rows": [
        (1, "North", "I1", "10,0", "20,0", "-", None, None, "40,0", None, None),
        (1, "North", "I1", "10,0", "21,0", None, None, None, None, None, None),
        (1, "South", "I1", "8", None, None, None, None, None, None, None),
        (2, "Country", "I2", "1.234", None, None, None, None, None, None, None),
        (3, "Nowhere", "I9", "1", None, None, None, None, None, None, None),
        (3, "North", "I2", "x", "5", None, None, None, None, None, None),
    ],
    "area_master": [
        (1, "0", "Country", "national", "0", "All"),
        (2, "1.0", "North", "province", "1", "Upper"),
        (3, "12", "South", "province", "1", "Upper"),
        (4, "1", "North", "province", "1", "Upper"),
        (5, "13", "South", "province", "1", "Upper"),
    ],
    "income_master": [(1, "North", "2", "Lower middle"), (2, "North", "3", "Upper middle")],
    "year_master": [*[(i + 1, y, None) for i, y in enumerate(YEARS)], (7, "2018.0", "again")],
    "indicator_master": [
        (1, "I1", "Share online", "C1", "Access", "S1", "Sub", "2", "Province", "%", 45.0, 35.0, 20.0),
        (2, "I2", "People", "C2", "People", "S2", "Sub", "2", "Province", "Count", None, None, None),
        (3, "I1", "Share online", "C1", "Access", "S1", "Sub", "2", "Province", "%", 10.0, 20.0, 5.0),
    ],
}
NO_INCOME = (None, None, None)
LOW, HIGH = (1, "2", "Lower middle"), (2, "3", "Upper middle")
ONLINE, PEOPLE = ("I1", "Share online", "Access", "%"), ("I2", "People", "People", "Count")

EXPECTED = {
    intake.check_domains_job: [(3, "indicator_id", "I9"), (3, "province", "Nowhere")],
    intake.check_required_columns_job: [(3, "c_raw", "2023")],
    intake.check_unique_key_job: [("South", code, year, 2) for code in ("I1", "I2") for year in YEARS],
    intake.duplicate_observations_job: [
        ("North", "I1", year, 2, *filled) for year, filled in
        zip(YEARS, [(2, 1), (2, 2), (0, 0), (0, 0), (0, 0), (1, 1)])],
    intake.file_quality_report_job: [
        (1, "a_cleaned", True, 3, 6, 0, 0, 0), (2, "b_cleaned", True, 1, 1, 0, 0, 0),
        (3, "c_raw", False, 2, 3, 1, 1, 1), (4, "d_cleaned", False, 0, 0, 0, 0, 0)],
    intake.master_key_repeats_job: [
        ("area", "01", 2, 4), ("income", "North", 2, 2), ("year", "2018", 2, 7), ("indicator", "I1", 2, 3)],
    intake.unordered_thresholds_job: [("I1", 10.0, 20.0, 5.0)],
    intake.profile_sources_job: [(4, 3, 2, 4, 2, 1, 0, 0, 1)],
    intake.area_with_income_job: [
        (1, "00", "Country", *NO_INCOME), (2, "01", "North", *LOW), (2, "01", "North", *HIGH),
        (3, "12", "South", *NO_INCOME), (4, "01", "North", *LOW), (4, "01", "North", *HIGH),
        (5, "13", "South", *NO_INCOME)],
    scoring.indicator_coverage_job: [
        *[("I1", year, 5, *n) for year, n in zip(YEARS, [(4, 3), (2, 1), (0, 0), (0, 0), (0, 0), (1, 1)])],
        ("I2", "2018", 4, 1, 1), *[("I2", year, 4, 0, 0) for year in YEARS[1:]]],
    scoring.grade_distribution_job: [("I1", "2018", "C", 4), ("I1", "2019", "A", 2), ("I1", "2023", "A", 1)],
    # Computed thresholds: 20.2, 13 and 10.
    scoring.grade_shift_hand_vs_computed_job: [("I1", "C", "D", 4), ("I1", "A", "B", 1), ("I1", "A", "A", 2)],
    warehouse.load_audit_counts_job: [
        ("wide_rows", 4), ("long_rows", 24), ("grid_rows", 48), ("dense_rows", 54), ("dense_values", 8),
        ("dim_year_rows", 6), ("dim_location_rows", 4), ("dim_indicator_rows", 2), ("fact_rows", 54),
        ("fact_values", 8), ("fact_grades", 7)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("reports")), ROWS)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report(spark, tables, job):
    assert sorted(map(tuple, job(spark, tables).collect()), key=str) == sorted(EXPECTED[job], key=str)


def test_graded_fact_report(spark, tables):
    got = warehouse.graded_fact_report_job(spark, tables).where("value is not null").collect()
    north, south = ("01", "North", "Upper", "Upper middle"), ("South", "Upper", EMPTY_MARKER)
    assert sorted(map(tuple, got), key=str) == sorted([
        ("2018", *north, *ONLINE, 10.0, "C"), ("2018", *north, *ONLINE, 10.0, "C"),
        ("2019", *north, *ONLINE, 20.0, "A"), ("2019", *north, *ONLINE, 21.0, "A"),
        ("2023", *north, *ONLINE, 40.0, "A"),
        ("2018", "12", *south, *ONLINE, 8.0, "C"), ("2018", "13", *south, *ONLINE, 8.0, "C"),
        ("2018", "00", "Country", "All", EMPTY_MARKER, *PEOPLE, 1234.0, None)], key=str)


def test_dense_rows_with_group_stats(spark, tables):
    rows = scoring.dense_with_group_stats_job(spark, tables).collect()
    assert len(rows) == 54
    got = sorted((r["value"], r["q_position"], r["threshold_grade_a"], r["threshold_grade_b"], r["threshold_grade_c"])
                 for r in rows if r["q_position"] is not None)
    positions = [(8, 0), (8, 0), (10, 100 / 3), (10, 100 / 3), (20, 200 / 3), (21, 250 / 3), (40, 100)]
    assert got == [pytest.approx((*p, 20.2, 13, 10)) for p in positions]


def test_reports_stop_only_for_tables_they_read(spark, scratch):
    faulty = write_tables(spark, f"{scratch}/bad-year", ROWS | {"year_master": [(1, "soon", None)]})
    assert intake.area_with_income_job(spark, faulty).count() == 7
    assert intake.normalize_area_code_job(spark, faulty).count() == 5
    faulty = write_tables(spark, f"{scratch}/bad-income", ROWS | {"income_master": [(1, "Nowhere", "1", "Low")]})
    assert warehouse.new_dimension_keys_job(spark, faulty).count() == 12
    assert warehouse.stale_dimension_members_job(spark, faulty).count() == 0
    assert warehouse.dimension_attribute_diff_job(spark, faulty).count() == 0
