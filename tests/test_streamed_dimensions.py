"""Dimensions fed by streams of master rows end as after one upsert of everything, in whatever
order the rows arrive and wherever a stream stops. All rows are made up for the tests."""

import pytest

from helpers import rows_of
from panelhouse.errors import LoadCheckError
from panelhouse.operators import dimensions as dims
from panelhouse.plans.warehouse import upsert_dimensions
from panelhouse.sources.masters import repair_area_master
from panelhouse.sources.store import Run, TableStore
from panelhouse.sources.tables import SCHEMAS
from panelhouse.streaming.dimensions import StreamedDimension, follow

AREAS = [(i, str(i % 7 + 1), f"Area {i % 7 + 1}", f"type {i}", None, "R") for i in range(1, 13)]


@pytest.fixture()
def parts(spark, scratch):
    stored = spark.createDataFrame([(5, "03", *["old"] * 6), (2, "77", *["old"] * 6)], dims_schema())
    income = spark.createDataFrame([(1, "Area 3", "1", "Low"), (2, "Area 3", "2", "High"), (3, "Nowhere", "1", "Low")], SCHEMAS["income_master"])
    return stored, income, f"{scratch}/arriving"


def dims_schema():
    return "id long, area_code string, " + ", ".join(f"{a} string" for a in dims.DIM_LOCATION.attributes)


def arriving(spark, folder):
    return spark.readStream.schema(SCHEMAS["area_master"]).option("maxFilesPerTrigger", 1).parquet(folder)


def test_arrival_order_and_stops_change_nothing(spark, scratch, parts, monkeypatch):
    stored, income, folder = parts
    for some in (AREAS[8:], AREAS[:3], AREAS[3:8]):
        spark.createDataFrame(some, SCHEMAS["area_master"]).coalesce(1).write.mode("append").parquet(folder)
    store = TableStore(spark, f"{scratch}/store")
    dimension = StreamedDimension(store, dims.DIM_LOCATION, stored, income)

    publish, stops = Run.publish, iter([False, True])

    def stopping(run):
        if next(stops, False):
            raise RuntimeError("stopped between write and publish")
        publish(run)

    monkeypatch.setattr(Run, "publish", stopping)
    with pytest.raises(Exception, match="stopped between"):
        follow(dimension, arriving(spark, folder), f"{scratch}/checkpoint")
    assert dimension.last_batch() == 0
    follow(dimension, arriving(spark, folder), f"{scratch}/checkpoint")

    areas = repair_area_master(spark.createDataFrame(AREAS, SCHEMAS["area_master"]))
    expected = upsert_dimensions({"dim_location": stored}, {"dim_location": dims.location_source(dims.area_with_income(areas, income))}, ("dim_location",))
    attributes = ["area_code", *dims.DIM_LOCATION.attributes]
    assert rows_of(dimension.current().select(attributes)) == rows_of(expected["dim_location"].select(attributes))
    ids = {r["area_code"]: r["id"] for r in dimension.current().collect()}
    assert (ids["03"], ids["77"]) == (5, 2) and sorted(ids.values()) == [2, 5, 6, 7, 8, 9, 10, 11]

    runs = store.published().count()
    dimension.apply(spark.createDataFrame(AREAS, SCHEMAS["area_master"]), dimension.last_batch())
    assert store.published().count() == runs
    with pytest.raises(LoadCheckError):
        dimension.apply(spark.createDataFrame([(99, "x", *["?"] * 4)], SCHEMAS["area_master"]), 99)


def test_ids_start_at_zero_without_stored_rows(spark, scratch):
    years = spark.createDataFrame([(1, "2020.0", None), (2, "2021", "b"), (3, "2020", "c")], SCHEMAS["year_master"])
    nothing = spark.createDataFrame([], "id long, year string, note string")
    dimension = StreamedDimension(TableStore(spark, f"{scratch}/store"), dims.DIM_YEAR, nothing, None)
    dimension.apply(years, 0)
    assert rows_of(dimension.current()) == [(0, "2021", "b"), (1, "2020", "c")]
