"""A hand-worked star schema: three areas, two indicators, six years.

All names, codes and cells are made up for the tests. Expected results were worked out
by hand from the rules: thresholds A 45, B 35, C 20 for I1 (unit '%'), none for I2
('Count'); only North has an income row; the stored dimensions start empty.
"""

import datetime as dt

HEADER_A = ["Province", "Indicator ID", "2018", "2019", "2020", "2021", "2022", "2023"]
HEADER_B = ["Indicator ID", "ID.PROVINCE", "Province", "2023", "2022", "2021", "2020", "2019", "2018", "Keterangan"]
T0 = dt.datetime(2024, 1, 1)


def golden_rows():
    return {
        "source_files": [
            (1, "fld-cleaned-001", "a_cleaned", "application/vnd.google-apps.spreadsheet", T0, T0, HEADER_A),
            (2, "fld-cleaned-001", "b_cleaned", "application/vnd.google-apps.spreadsheet", T0, T0, HEADER_B),
            (3, "fld-cleaned-001", "c_raw", "application/vnd.google-apps.spreadsheet", T0, T0, HEADER_A),
        ],
        "sheet_rows": [
            (1, "North", "I1", "10,0", "20,0", "-", None, None, "40,0", None, None),
            (1, "South", "I1", "20", "30,0", "50.0", None, None, None, None, None),
            (1, "Country", "I1", "99,5", None, None, None, None, None, None, None),
            (2, "North", "I2", "1.234", None, None, None, None, None, "01", "remark"),
            (3, "Nowhere", "I9", "1", None, None, None, None, None, None, None),
        ],
        "area_master": [
            (1, "0", "Country", "national", "0", "All"),
            (2, "1.0", "North", "province", "1", "Upper"),
            (3, "12", "South", "province", "1", "Upper"),
        ],
        "income_master": [(1, "North", "2", "Lower middle")],
        "year_master": [(i + 1, str(2018 + i), f"note {2018 + i}") for i in range(6)],
        "indicator_master": [
            (1, "I1", "Share online", "C1", "Access", "S1", "Sub", "2", "Province", "%", 45.0, 35.0, 20.0),
            (2, "I2", "People", "C2", "People", "S2", "Sub", "2", "Province", "Count", None, None, None),
        ],
    }


# (area_code, indicator_code, year) -> (value, rank, index, hand grade, computed grade)
EXPECTED = {
    ("01", "I1", "2018"): (10.0, 1, 0.0, "D", "D"),
    ("01", "I1", "2019"): (20.0, 2, 20.0, "D", "D"),
    ("12", "I1", "2018"): (20.0, 2, 20.0, "D", "D"),
    ("12", "I1", "2019"): (30.0, 4, 60.0, "C", "B"),
    ("01", "I1", "2023"): (40.0, 5, 80.0, "B", "A"),
    ("12", "I1", "2020"): (50.0, 6, 100.0, "A", "A"),
    ("00", "I1", "2018"): (99.5, None, None, None, None),
    ("01", "I2", "2018"): (1234.0, 1, None, "D", "D"),
}
COMPUTED_THRESHOLDS = {"I1": (35.0, 27.5, 20.0), "I2": (1234.0, 1234.0, 1234.0)}
