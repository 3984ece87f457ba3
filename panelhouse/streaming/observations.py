"""Continuous versions of the observation jobs, as Structured Streaming queries.

Sheet rows arrive as an append-only stream of Parquet files; the listing and the indicator
master are read whole and joined to each micro-batch. Only the master has a fixed size and
is broadcast; the listing grows with the areas, so its measured size decides. Results go to a Parquet sink whose commit log, together with the
query's checkpoint, gives exactly-once output: after a stop and restart on the same
checkpoint, every input row contributes its rows once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelhouse.functions.values import cell_fault, parse_value
from panelhouse.operators import quality
from panelhouse.operators.quality import unit_of_last_row
from panelhouse.operators.reshape import unpivot_years
from panelhouse.sources.files import is_selected
from panelhouse.sources.store import workspace_dir
from panelhouse.sources.tables import SCHEMAS, YEAR_COLUMNS, read_table

LONG_COLUMNS = ("file_id", "area_name", "indicator_code", "year", "raw", "unit", "value")
QUARANTINE_COLUMNS = ("file_id", "province", "indicator_code", "year", "raw", "unit", "reason")
# The sheet rows inside a folder of input tables. As a pattern, it names a single file as well
# as a folder of files; a plain path would have to be a folder.
SHEET_ROWS_FILES = "sheet_rows.parque[t]"


def read_sheet_rows_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Sheet rows as a stream of the Parquet files arriving in ``folder`` (only those whose
    name matches ``file_glob``, if given)."""
    reader = spark.readStream.schema(SCHEMAS["sheet_rows"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _units(indicator_master: DataFrame) -> DataFrame:
    return unit_of_last_row(indicator_master).where(F.col("indicator_code").isNotNull())


def long_observations(sheet_rows: DataFrame, source_files: DataFrame, indicator_master: DataFrame) -> DataFrame:
    """Typed long observations of the selected files; a row whose present cell cannot be
    read raises, which stops the stream before that micro-batch is committed."""
    selected = source_files.where(is_selected()).select("file_id")
    rows = sheet_rows.select("file_id", "province", "indicator_id", *YEAR_COLUMNS).join(
        selected, "file_id", "left_semi")
    typed = unpivot_years(rows).join(F.broadcast(_units(indicator_master)), "indicator_code")
    fault = cell_fault("raw", "unit")
    checked = F.when(fault.isNotNull(),
                     F.raise_error(F.concat(F.lit("unreadable cell: "), F.coalesce(F.col("raw"), F.lit("")),
                                            F.lit(" under unit "), F.coalesce(F.col("unit"), F.lit("null")))))
    value = F.coalesce(checked.cast("double"), parse_value("raw", "unit"))
    return typed.select("file_id", "area_name", "indicator_code", "year", "raw", "unit", value.alias("value"))


def unparseable_cells(sheet_rows: DataFrame, indicator_master: DataFrame) -> DataFrame:
    """Present cells of any file that their unit rule cannot read, with the reason. The
    batch transform has no aggregate, so it runs unchanged on a stream."""
    return quality.unparseable_cells(sheet_rows, indicator_master)


def start_to_table(df: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    """Append ``df`` to a Parquet table, with progress in ``checkpoint_path``."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start(output_path)


def run_until_caught_up(df: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Process everything that has arrived, then stop; raises if a micro-batch failed."""
    query = start_to_table(df, output_path, checkpoint_path, available_now=True)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream stopped: {error}")


def stream_folder(spark: SparkSession, name: str, root: str) -> tuple[str, str]:
    """Where the job ``name`` keeps its output and progress for the tables in ``root``. It is
    the same on every call, so a later call goes on where the last one ended."""
    base = f"{workspace_dir(spark)}/streams/{name}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"
    return f"{base}/output", f"{base}/checkpoint"


def stream_long_observations_job(spark: SparkSession, root: str) -> DataFrame:
    """Keep the typed long observations current while sheet rows arrive: runs the stream
    until it has caught up with ``root``'s sheet rows and returns the output table."""
    output, checkpoint = stream_folder(spark, "long_observations", root)
    stream = long_observations(read_sheet_rows_stream(spark, f"{root}/{SHEET_ROWS_FILES}"),
                               read_table(spark, root, "source_files"), read_table(spark, root, "indicator_master"))
    run_until_caught_up(stream, output, checkpoint)
    return spark.read.schema(stream.schema).parquet(output).select(*LONG_COLUMNS)


def stream_unparseable_cells_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine unreadable cells while sheet rows arrive: runs the stream until it has
    caught up and returns the quarantine table."""
    output, checkpoint = stream_folder(spark, "unparseable_cells", root)
    stream = unparseable_cells(read_sheet_rows_stream(spark, f"{root}/{SHEET_ROWS_FILES}"),
                               read_table(spark, root, "indicator_master"))
    run_until_caught_up(stream, output, checkpoint)
    return spark.read.schema(stream.schema).parquet(output).select(*QUARANTINE_COLUMNS)
