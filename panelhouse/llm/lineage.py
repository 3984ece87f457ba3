"""Cutting long lineages at reliably stored copies."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder.

    Later reads see exactly these rows, also after executors are lost. The folder is the
    one that ``spark.checkpoint.dir`` names. A session on one machine that names none gets
    a scratch folder; on a cluster the setting is required. Spark removes the files with
    the DataFrame if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    _checkpoint_folder(df)
    return df.checkpoint()


def _checkpoint_folder(df: DataFrame) -> str:
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        named = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not named and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def written(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet into the session's checkpoint folder and read again. Unlike
    ``stored``, this keeps columns apart, so later steps read only those they need."""
    path = f"{_checkpoint_folder(df)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
