"""Fixed folds of documents, so that every model leaves the same ones out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is in the fold that models may not learn from: the CRC-32 of its
    id, as decimal text, is divisible by ``folds``. A null id is never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))
