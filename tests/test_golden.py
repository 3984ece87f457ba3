"""The hand-worked star schema of ``golden.py`` through every stage."""

import pytest
from pyspark.sql import functions as F

from golden import COMPUTED_THRESHOLDS, EXPECTED, golden_rows
from helpers import write_tables
from panelhouse.plans import scoring, warehouse
from panelhouse.plans.observations import prepare
from panelhouse.sources.store import TableStore


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), golden_rows())


def test_counts(spark, golden):
    prep = prepare(spark, golden)
    assert prep.wide.count() == 4
    assert prep.observations.count() == 24
    assert prep.grid.count() == 36
    assert prep.dense.count() == 36
    assert prep.dense.where(F.col("value").isNotNull()).count() == 8


def test_computed_thresholds(spark, golden):
    got = {r[0]: tuple(r[1:]) for r in scoring.indicator_quantile_thresholds_job(spark, golden).collect()}
    assert got == COMPUTED_THRESHOLDS


def test_percent_positions(spark, golden):
    got = scoring.indicator_percent_position_job(spark, golden).collect()
    assert len(got) == 7
    for r in got:
        value, rank, index, _, _ = EXPECTED[(r["area_code"], r["indicator_code"], r["year"])]
        assert (r["value"], r["rank"], r["q_position"]) == (value, rank, index)


def test_flagship_grades(spark, golden):
    rows = scoring.grade_each_area_indicator_year_job(spark, golden).collect()
    assert len(rows) == 36
    graded = {(r["area_code"], r["indicator_code"], r["year"]): r["grade"] for r in rows if r["grade"]}
    assert len(graded) == 7
    for key, (_, _, _, _, computed) in EXPECTED.items():
        assert graded.get(key) == computed


def test_graded_load(spark, golden, scratch):
    load = warehouse.load_graded(spark, golden, TableStore(spark, scratch))
    dims = {name: {tuple(r) for r in df.collect()} for name, df in load.dimensions.items()}
    assert {r[1] for r in dims["dim_location"]} == {"00", "01", "12"}
    north = [r for r in dims["dim_location"] if r[1] == "01"][0]
    assert north[-2:] == ("2", "Lower middle")
    south = [r for r in dims["dim_location"] if r[1] == "12"][0]
    assert south[-2:] == ("--EMPTY VALUE DATA--", "--EMPTY VALUE DATA--")
    fact = load.fact.collect()
    assert len(fact) == 36
    assert sum(1 for r in fact if r["relative_value"]) == 7
    assert sum(1 for r in fact if r["value"] is not None) == 8
    loc = {r[0]: r[1] for r in dims["dim_location"]}
    ind = {r[0]: r[1] for r in dims["dim_indicator"]}
    year = {r[0]: r[1] for r in dims["dim_year"]}
    for r in fact:
        if r["value"] is None:
            continue
        key = (loc[r["dim_location_id"]], ind[r["dim_indicator_id"]], year[r["dim_year_id"]])
        assert r["relative_value"] == EXPECTED[key][3]


def test_ranked_load(spark, golden, scratch):
    load = warehouse.load_ranked(spark, golden, TableStore(spark, scratch))
    fact = load.fact.collect()
    assert len(fact) == 8
    assert sum(1 for r in fact if r["grade_index"] is not None) == 6
    csv = {r["indicator_code"]: (r["computed_grade_a"], r["computed_grade_b"], r["computed_grade_c"])
           for r in load.thresholds_csv.collect()}
    assert csv == COMPUTED_THRESHOLDS


def test_load_continues_from_published_dimensions(spark, golden, scratch):
    store = TableStore(spark, scratch)
    rows = golden_rows()
    rows["area_master"] = rows["area_master"][1:] + rows["area_master"][:1]
    rows["year_master"] = rows["year_master"][::-1]
    before = warehouse.load_graded(spark, golden, store,
                                   stored=warehouse.published_dimensions(spark, golden, store)).dimensions
    # New first rows in each master would take the first ids if the load started afresh.
    rows["area_master"] = [(0, "7", "East", "province", "1", "Upper"), *rows["area_master"]]
    rows["year_master"] = [(0, "2017", "early"), *rows["year_master"]]
    rows["indicator_master"] = [(0, "I0", "New", "C1", "Access", "S1", "Sub", "2", "Province", "%", 1.0, 1.0, 1.0),
                                *rows["indicator_master"]]
    grown = write_tables(spark, f"{scratch}/grown", rows)
    after = warehouse.load_graded(spark, grown, store,
                                  stored=warehouse.published_dimensions(spark, grown, store)).dimensions
    for name in before:
        old, new = ({r[1]: r[0] for r in d[name].collect()} for d in (before, after))
        assert len(new) == len(old) + 1
        assert old.items() <= new.items()


def test_thresholds_file_keeps_texts(spark, scratch):
    texts = ["two\nlines", "a \"quoted\" word", "", None, " blanks ", "back\\slash, comma", "return\r\nline", "\\"]
    rows = golden_rows()
    rows["indicator_master"] += [(10 + i, f"X{i}", t, *["c"] * 6, "%", None, None, None) for i, t in enumerate(texts)]
    got = warehouse.export_indicator_thresholds_job(spark, write_tables(spark, f"{scratch}/in", rows)).collect()
    assert len(got) == len(rows["indicator_master"])
    assert [r["indicator_name"] for r in sorted(got, key=lambda r: r["row_no"])][2:] == texts


def test_rerun_publishes_the_same_tables(spark, golden, scratch):
    store = TableStore(spark, scratch)
    first = warehouse.load_graded(spark, golden, store)
    second = warehouse.load_graded(spark, golden, store)
    for name in first.dimensions:
        assert sorted(first.dimensions[name].collect()) == sorted(second.dimensions[name].collect())
    assert sorted(first.fact.collect(), key=str) == sorted(second.fact.collect(), key=str)
    current = store.read_current("fact_graded")
    assert current.count() == 36
    assert store.current_path("fact_graded")[0] == second.run.path("fact_graded")
