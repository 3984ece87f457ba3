"""Short codes for vectors: each is cut into parts, and each part replaced by the number of the
nearest entry in that position's codebook.

Codebooks are fitted to all vectors in rounds of assigning and averaging, in whole numbers, so
the result doesn't depend on how the rows lie in partitions. The parts of each slice of rows
are put into metric trees once (see ``metric_tree``). Every round only walks these trees and
sends around sums and counts for each entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelhouse.llm.lineage import written
from panelhouse.llm.metric_tree import Tree, build_tree, nearest_entries, sums_by_entry
from panelhouse.llm.vectors import all_finite, as_matrix

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Rows whose parts share a tree.
SLICE = 8192
#: Whole components must stay below this, so that squared distances fit 64 bits.
LARGEST = 2**26


class Compressed(NamedTuple):
    """``rows`` has ``vec_id``, ``label``, ``code`` (a byte for each part) and ``error`` (the
    squared distance to the entries); ``codebooks`` is indexed by part, entry and component."""

    rows: DataFrame
    codebooks: np.ndarray


def whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    scaled = np.floor(scale * vectors)
    if np.abs(scaled).max(initial=0) >= LARGEST:
        raise ValueError(f"vector components must stay below {LARGEST // scale}")
    return scaled.astype(np.int64)


def plant_trees(kept: DataFrame, parts: int, scale: int) -> DataFrame:
    """A row for each slice of ``kept``: its ids, its labels and a tree for each part."""
    fields = {f.name: f.dataType for f in kept.schema}
    schema = T.StructType([T.StructField("ids", T.ArrayType(fields["vec_id"])), T.StructField("labels", T.ArrayType(fields["label"])),
                           T.StructField("trees", T.ArrayType(T.BinaryType()))])

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                some = batch.slice(at, SLICE)
                trees = [build_tree(part).to_bytes() for part in np.split(whole(as_matrix(some["embedding"]), scale), parts, axis=1)]
                yield pa.record_batch({
                    "ids": pa.ListArray.from_arrays([0, some.num_rows], some["vec_id"]),
                    "labels": pa.ListArray.from_arrays([0, some.num_rows], some["label"]),
                    "trees": pa.array([trees])})

    return kept.mapInArrow(plant, schema)


def averaged(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """``codebooks`` with each entry replaced by the floor of the mean of its parts."""
    width = codebooks.shape[2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for row in batch["trees"]:
                for part, tree in enumerate(row):
                    sums, counts = sums_by_entry(Tree.from_bytes(tree.as_py()), codebooks[part])
                    total[part] += sums
                    count[part] += counts
        part, entry = np.nonzero(count)
        yield pa.record_batch({"part": part, "entry": entry, "rows": count[part, entry],
                               "total": pa.array(list(total[part, entry]), pa.list_(pa.int64()))})

    sums = (trees.select("trees").mapInArrow(add_up, "part long, entry long, rows long, total array<long>")
            .groupBy("part", "entry").agg(F.sum("rows").alias("rows"), F.array(*[F.sum(F.get("total", i)) for i in range(width)]).alias("total")))
    out = codebooks.copy()
    for row in sums.collect():  # At most one for each entry of each part.
        out[row.part, row.entry] = [total // row.rows for total in row.total]
    return out


def encoded(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The rows behind ``trees`` with their codes and errors."""
    schema = T.StructType([T.StructField("vec_id", trees.schema["ids"].dataType.elementType),
                           T.StructField("label", trees.schema["labels"].dataType.elementType),
                           T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                codes, error = [], 0
                for part, packed in enumerate(batch["trees"][at]):
                    tree = Tree.from_bytes(packed.as_py())
                    codes.append(nearest_entries(tree, codebooks[part]))
                    apart = np.empty(len(tree.order), np.int64)
                    apart[tree.order] = ((tree.points - codebooks[part][codes[-1][tree.order]]) ** 2).sum(axis=1)
                    error = error + apart
                code = np.stack(codes, axis=1).astype(np.uint8)
                yield pa.record_batch({"vec_id": batch["ids"][at].values, "label": batch["labels"][at].values,
                                       "code": pa.array([c.tobytes() for c in code], pa.binary()), "error": error})

    return trees.mapInArrow(encode, schema)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> Compressed:
    """Fit codebooks to ``vectors`` (``vec_id``, ``embedding``, ``label``; other columns are
    ignored) and encode them.

    Components count as floor(``scale`` * x). The codebooks start as the parts of the rows with
    the smallest ids. Ties go to the first entry, and an entry that no part is nearest to stays
    as it is. Rows whose vector is null or empty, or holds null, NaN or infinity, are left out,
    and so are those of another length than the first row's. Repeated rows each count. Null ids
    come last. No usable row gives no rows and empty codebooks. A length that ``parts`` doesn't
    divide, or components of 2^26 / ``scale`` or more, raise ``ValueError``.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    order = [F.col("vec_id").asc_nulls_last(), "embedding"]
    kept = vectors.select("vec_id", "embedding", "label").where(all_finite(F.col("embedding")))
    first = kept.orderBy(*order).select(F.size("embedding")).first()
    length = first[0] if first else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("embedding") == length)
    start = np.array([r[0] for r in kept.orderBy(*order).limit(entries).select("embedding").collect()], np.float64)
    codebooks = whole(start.reshape(len(start), parts, length // parts), scale).transpose(1, 0, 2)
    trees = written(plant_trees(kept, parts, scale))
    for _ in range(rounds if len(start) else 0):
        codebooks = averaged(trees, codebooks)
    return Compressed(written(encoded(trees, codebooks)), codebooks)


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_codes_job(spark: SparkSession, tables: str) -> DataFrame:
    """The code and error of every embedding, with the error of all that share its label."""
    rows, codebooks = compress_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    # Written, so that its true size decides whether it is broadcast.
    by_label = written(rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    return rows.join(by_label, rows["label"].eqNullSafe(by_label["_label"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
