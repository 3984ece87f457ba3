"""How the sources and each indicator's thresholds developed, month by month.

Each sheet file leaves one summary per indicator: its number of values, a quantile sketch of
them and a distinct-count sketch of their areas. Summaries merge, so any month is built from
those of the files that were there, and a new or changed file costs only its own scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.functions.values import is_rankable
from panelhouse.operators.ranking import GRADE_QUANTILES
from panelhouse.operators.reshape import area_members, indicator_members, year_members
from panelhouse.plans.observations import matched_observations, validate_selected_rows
from panelhouse.plans.ranked_refresh import members_mark
from panelhouse.sources.files import select_source_files, selected_wide_rows
from panelhouse.sources.masters import load_masters
from panelhouse.sources.store import TableStore, workspace_dir
from panelhouse.sources.tables import read_table

SUMMARIES = "file_summaries"
# Sizes of the sketches: ranks are off by about 0.3%, distinct counts by about 0.8%.
RANK_SKETCH, AREA_SKETCH = 1000, 14


def summarize(cells: DataFrame) -> DataFrame:
    """One row per file and indicator of ``cells`` that are ranked, with its sketches."""
    return cells.where(is_rankable("value", "area_code")).groupBy("file_id", "modified_at", "indicator_code").agg(
        F.count(F.lit(1)).alias("n_values"), F.kll_sketch_agg_double("value", F.lit(RANK_SKETCH)).alias("value_sketch"),
        F.hll_sketch_agg("area_code", F.lit(AREA_SKETCH)).alias("area_sketch"))


def update_summaries(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    """Scan the selected files that ``store`` has no summary of in their present state and under
    the present area, indicator and year members, and publish the summaries of all selected
    files. Checks run on the files that are scanned."""
    listing, masters = read_table(spark, root, "source_files"), load_masters(spark, root)
    selected = select_source_files(listing).select("file_id", "modified_at")
    known = store.read_current(SUMMARIES)
    members = area_members(masters.area), indicator_members(masters.indicator), year_members(masters.year)
    mark = members_mark(*members)
    known = None if known is None else known.where(F.col("members") == mark)
    new = selected if known is None else selected.join(known, ["file_id", "modified_at"], "left_anti")
    wide = selected_wide_rows(listing, read_table(spark, root, "sheet_rows")).join(new.select("file_id"), "file_id", "left_semi")
    validate_selected_rows(wide, *members)
    cells = matched_observations(wide, *members, also=["file_id"])
    summaries = summarize(cells.join(new, "file_id")).withColumn("members", F.lit(mark))
    if known is not None:
        summaries = summaries.unionByName(known.join(selected, ["file_id", "modified_at"], "left_semi"))
    run = store.new_run()
    run.write(SUMMARIES, summaries)
    run.publish()
    return run.read(SUMMARIES)


def threshold_history(summaries: DataFrame, modified: DataFrame) -> DataFrame:
    """For each month in ``modified`` (``modified_at`` of the files), each indicator's values,
    areas and thresholds over the files modified until its end, in the session's time zone."""
    def month(of: str):
        return F.date_format(of, "yyyy-MM")

    months = modified.select(month("modified_at").alias("month")).distinct()
    # A file counts from its own month on; months are few, and sketches are small.
    merged = summaries.join(F.broadcast(months), F.col("month") >= month("modified_at")).groupBy("month", "indicator_code").agg(
        F.sum("n_values").alias("n_values"), F.hll_union_agg("area_sketch").alias("areas"),
        F.kll_merge_agg_double("value_sketch", F.lit(RANK_SKETCH)).alias("values"))
    quantiles = [F.kll_sketch_get_quantile_double("values", F.lit(p)).alias(name) for name, p in GRADE_QUANTILES]
    return merged.select("month", "indicator_code", "n_values", F.hll_sketch_estimate("areas").alias("n_areas"), *quantiles)


def threshold_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The history of all selected files, from summaries that later calls go on from."""
    # Each folder of tables has summaries of its own.
    folder = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    summaries = update_summaries(spark, root, TableStore(spark, f"{workspace_dir(spark)}/history/{folder}"))
    return threshold_history(summaries, select_source_files(read_table(spark, root, "source_files")))
