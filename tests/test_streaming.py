"""Streaming jobs: exactly-once output across a stop and restart, and a bad cell stops
the stream. Inputs are the made-up golden tables."""

import copy

import pytest
from pyspark.sql import functions as F

from golden import golden_rows
from helpers import write_tables
from panelhouse.plans.observations import typed_observations
from panelhouse.sources.tables import SCHEMAS, read_table
from panelhouse.streaming import observations as streams


def _append_sheet_rows(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMAS["sheet_rows"]).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def golden(spark, tmp_path):
    return write_tables(spark, str(tmp_path / "tables"), golden_rows())


def test_restart_neither_loses_nor_repeats_rows(spark, golden, tmp_path):
    source = str(tmp_path / "arriving")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    rows = golden_rows()["sheet_rows"]
    files, master = read_table(spark, golden, "source_files"), read_table(spark, golden, "indicator_master")

    _append_sheet_rows(spark, source, rows[:2], "part1")
    streams.run_until_caught_up(
        streams.long_observations(streams.read_sheet_rows_stream(spark, source), files, master), out, ckpt)
    assert spark.read.parquet(out).count() == 12

    _append_sheet_rows(spark, source, rows[2:], "part2")
    for _ in range(2):  # the second restart finds nothing new
        streams.run_until_caught_up(
            streams.long_observations(streams.read_sheet_rows_stream(spark, source), files, master), out, ckpt)
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(*streams.LONG_COLUMNS).collect())
    want = sorted(tuple(r) for r in typed_observations(spark, golden).collect())
    assert got == want and len(got) == 24


def test_bad_cell_stops_the_stream(spark, golden, tmp_path):
    source = str(tmp_path / "arriving")
    rows = copy.deepcopy(golden_rows()["sheet_rows"])
    rows.append((1, "South", "I1", None, None, None, "12%", None, None, None, None))
    _append_sheet_rows(spark, source, rows, "bad")
    stream = streams.long_observations(streams.read_sheet_rows_stream(spark, source),
                                       read_table(spark, golden, "source_files"),
                                       read_table(spark, golden, "indicator_master"))
    with pytest.raises(Exception):
        streams.run_until_caught_up(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"))


def test_quarantine_stream_keeps_only_bad_cells(spark, golden, tmp_path):
    source = str(tmp_path / "arriving")
    rows = copy.deepcopy(golden_rows()["sheet_rows"])
    rows.append((3, "Nowhere", "I1", "1.234,5", "-", None, None, None, "12%", None, None))
    _append_sheet_rows(spark, source, rows, "all")
    out = str(tmp_path / "out")
    streams.run_until_caught_up(
        streams.unparseable_cells(streams.read_sheet_rows_stream(spark, source),
                                  read_table(spark, golden, "indicator_master")), out, str(tmp_path / "ckpt"))
    got = sorted((r["year"], r["raw"], r["reason"]) for r in spark.read.parquet(out).collect())
    assert got == [("2018", "1.234,5", "bad_number"), ("2023", "12%", "bad_number")]
    assert spark.read.parquet(out).where(F.col("reason").isNull()).count() == 0


def test_registered_stream_reads_folders_and_goes_on(spark, small_tables, scratch):
    """The input as a folder of files gives the rows of the single file; a second call adds
    only the rows of files that came since."""
    for name in ("source_files", "indicator_master"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    rows = spark.read.parquet(f"{small_tables}/sheet_rows.parquet")
    rows.where("pmod(xxhash64(province, indicator_id), 2) = 0").repartition(3).write.parquet(f"{scratch}/sheet_rows.parquet")
    first = streams.stream_unparseable_cells_job(spark, scratch).count()
    rows.where("pmod(xxhash64(province, indicator_id), 2) = 1").write.mode("append").parquet(f"{scratch}/sheet_rows.parquet")
    whole = streams.stream_unparseable_cells_job(spark, scratch)
    assert first < whole.count() == streams.stream_unparseable_cells_job(spark, small_tables).count()
