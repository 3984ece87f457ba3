"""A versioned table store for the warehouse's outputs.

Each run writes its tables into a fresh run folder, ``<root>/runs/<run_id>/<table>``, and
never touches an earlier one. A run becomes visible only when ``publish`` appends one
manifest file naming all of its tables; Spark's job commit makes that file appear whole.
Readers take each table from the newest published run, so a stopped run leaves the
previous tables in place and a reader never sees a half-written one. Because nothing is
overwritten, a run may read the tables it replaces.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_published"
RUN_STAMP = "%Y%m%dT%H%M%S%f"
_MANIFEST_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("format", T.StringType()),
])
# Text survives a CSV file exactly: blanks, quotes, line breaks, and empty text beside null.
CSV_OPTIONS = {
    "header": True, "escape": '"', "nullValue": "\\N", "emptyValue": "", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder this session writes warehouse tables to.

    ``panelhouse.warehouse.dir`` if set, else a folder under the session's
    ``spark.checkpoint.dir``. On a cluster one of them must name shared storage; only a
    local-mode session without either gets a fresh scratch checkpoint folder.
    """
    explicit = spark.conf.get("panelhouse.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = checkpoint_dir(spark)
    if checkpoint:
        return f"{checkpoint.rstrip('/')}/panelhouse"
    if spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so a fresh local folder is shared by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelhouse-") + "/checkpoints")
        return f"{checkpoint_dir(spark).rstrip('/')}/panelhouse"
    raise RuntimeError("set panelhouse.warehouse.dir or spark.checkpoint.dir to a shared folder")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the session names, if any."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    return found or None


def new_run_id() -> str:
    """Run ids sort by start time; the random tail keeps concurrent runs apart."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime(RUN_STAMP)
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass
class Run:
    store: "TableStore"
    run_id: str
    written: dict[str, tuple[str, str]] = field(default_factory=dict)
    measured: dict[str, dict[str, int]] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.store.root}/runs/{self.run_id}/{table}"

    def write(self, table: str, df: DataFrame, fmt: str = "parquet", single_file: bool = False,
              measures: dict[str, str] | None = None) -> str:
        """Write ``df`` as this run's version of ``table``; not visible until published.
        ``measures`` are aggregates, as SQL, that the write itself takes and keeps in ``measured``."""
        out = self.path(table)
        observation = Observation()
        if measures:
            df = df.observe(observation, *[F.expr(value).alias(name) for name, value in measures.items()])
        writer_df = df.coalesce(1) if single_file else df
        writer = writer_df.write.mode("errorifexists")
        if fmt == "csv":
            writer = writer.options(**CSV_OPTIONS, quoteAll=True)
        writer.format(fmt).save(out)
        self.written[table] = (out, fmt)
        if measures:
            self.measured[table] = observation.get
        return out

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        out, fmt = self.written[table]
        return self.store.read_path(out, fmt, schema)

    def publish(self) -> None:
        """Make every table this run wrote visible at once."""
        rows = [(self.run_id, name, p, fmt) for name, (p, fmt) in sorted(self.written.items())]
        spark = self.store.spark
        (spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1)
         .write.mode("append").json(f"{self.store.root}/{MANIFEST}"))


class TableStore:
    """Versioned tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_run(self) -> Run:
        return Run(self, new_run_id())

    def read_path(self, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if fmt == "csv":
            reader = reader.options(**CSV_OPTIONS, multiLine=True)
        return reader.format(fmt).load(path)

    def published(self) -> DataFrame:
        return self.spark.read.schema(_MANIFEST_SCHEMA).json(f"{self.root}/{MANIFEST}")

    def superseded(self, older_than: _dt.timedelta) -> DataFrame:
        """(table_name, path) of published tables that a newer run replaced, and whose own run
        began longer ago than ``older_than``, so that readers have had time to finish. Nothing
        is removed here; that is up to whoever owns the storage."""
        newest = F.max("run_id").over(Window.partitionBy("table_name"))
        limit = (_dt.datetime.now(_dt.timezone.utc) - older_than).strftime(RUN_STAMP)
        return (self.published().withColumn("_newest", newest)
                .where((F.col("run_id") < F.col("_newest")) & (F.col("run_id") < limit)).select("table_name", "path"))

    def current_path(self, table: str) -> tuple[str, str] | None:
        """Path and format of the newest published version of ``table``, if any."""
        try:
            rows = (self.published().where(F.col("table_name") == table)
                    .orderBy(F.col("run_id").desc()).limit(1).collect())
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return (rows[0]["path"], rows[0]["format"]) if rows else None

    def read_current(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        found = self.current_path(table)
        return None if found is None else self.read_path(found[0], found[1], schema)


def materialize(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage so that every later read sees exactly the same rows.

    Writes ``df`` once as a Parquet table in the session's shared folder (see
    ``workspace_dir``) and reads it back: one computation, and a lost executor costs a
    re-read rather than a recomputation that could differ.
    """
    spark = df.sparkSession
    path = f"{workspace_dir(spark)}/_materialized/{new_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
