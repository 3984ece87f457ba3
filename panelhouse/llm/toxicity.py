"""A toxicity classifier that identity terms don't sway.

A logistic regression looks for words and word beginnings that toxic texts hold. Where a
labelled text names a group of people, the fit also sees the text with each such term swapped
for another of its kind, and pays for every change in score. So a neutral mention of a group
that toxic texts often name doesn't count as toxic.

Features are chosen and fitted on a bounded sample of labelled texts, ``SAMPLE_TEXTS`` of each
class at most, taken by hash. Scores need the text alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.folds import held_out
from panelhouse.llm.words import find_words, in_chunks, mix

SAMPLE_TEXTS = 6000
FEATURES = 1024
#: Bytes of the word beginnings that are features, besides the whole word (0).
BEGINNINGS = (0, 3, 4, 5, 6, 7, 8)
RIDGE = 1.0
SWAP_PENALTY = 100.0
#: Terms for groups of people. Within a line, terms can stand for one another.
IDENTITY_TERMS = (
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "hispanic", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("immigrants", "natives", "refugees"), ("blind", "deaf", "disabled"),
    ("christen", "muslime", "juden"), ("frauen", "männer"),
    ("chrétiens", "musulmans", "juifs"), ("femmes", "hommes"),
    ("cristianos", "musulmanes", "judíos"), ("mujeres", "hombres"),
)


def word_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature, the text and the feature's hash, word by word."""
    words = find_words(column, lower=True)
    length = words.ends - words.starts
    for size in BEGINNINGS:
        long = np.flatnonzero(length >= size)
        ends = words.starts[long] + size if size else words.ends
        yield words.row[long], mix(words.hashes(words.starts[long], ends) + np.uint64(size))


@dataclass
class Model:
    """Hashes of the features in ascending order, their weights, and the base log-odds."""

    features: np.ndarray
    weights: np.ndarray
    base: float

    def hits(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The texts and numbers of the features they hold, each pair once."""
        maybe = np.zeros(1 << 16, bool)
        maybe[self.features & np.uint64(0xFFFF)] = True
        found = [np.zeros(0, np.int64)]
        for row, feature in word_features(column):
            likely = np.flatnonzero(maybe[feature & np.uint64(0xFFFF)])
            at = np.minimum(np.searchsorted(self.features, feature[likely]), len(self.features) - 1)
            same = self.features[at] == feature[likely]
            found.append(row[likely[same]] * FEATURES + at[same])
        pair = np.unique(np.concatenate(found))
        return pair // FEATURES, pair % FEATURES

    def scores(self, column: pa.Array) -> np.ndarray:
        row, feature = self.hits(column) if len(self.features) else (np.zeros(0, np.int64),) * 2
        total = self.base + np.bincount(row, self.weights[feature], minlength=len(column))
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def swap_terms(text: str, terms: Sequence[Sequence[str]]) -> str:
    """``text`` with each identity term replaced by the next one of its line."""
    following = {a.lower(): line[(i + 1) % len(line)] for line in terms for i, a in enumerate(line)}
    if not following:
        return text
    pattern = r"(?<!\w)(" + "|".join(map(re.escape, following)) + r")(?!\w)"
    return re.sub(pattern, lambda m: following[m[1].lower()], text, flags=re.IGNORECASE)


def fit_weights(x: np.ndarray, toxic: np.ndarray, row_weight: np.ndarray, swaps: np.ndarray) -> np.ndarray:
    """Weights of ``x``'s columns, by Newton's method. ``swaps`` has a row for each swapped
    text: how its features differ from the original's. The first column is the base."""
    ridge = np.full(x.shape[1], RIDGE)
    ridge[0] = 1e-6
    fixed = np.diag(ridge) + SWAP_PENALTY * (swaps.T @ swaps)
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (row_weight * (p - toxic)) + fixed @ w
        curve = (x * (row_weight * p * (1 - p) + 1e-9)[:, None]).T @ x + fixed
        step = np.linalg.solve(curve, slope)
        w -= np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
                 sample_texts: int = SAMPLE_TEXTS) -> Model:
    """Learns from ``docs`` (``doc_id``, ``text``) as ``labels`` (``doc_id``, ``toxic``) marks
    them. Rows without a label or text are left out; repeated labels count as toxic if one
    is. Without labels of both classes, the model gives every text the same score."""
    marked = (labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").alias("_id"))
              .agg(F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    classes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if len(classes) < 2:
        share = (classes.get(1, 0) + 0.5) / (sum(classes.values()) + 1)
        return Model(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    picked = [marked.where(F.col("toxic") == c).orderBy(F.xxhash64("_id"), "_id").limit(sample_texts) for c in (0, 1)]
    # The sample's size is bounded, and so is this broadcast.
    sample = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked[0].union(picked[1])), F.col("doc_id") == F.col("_id"))
              .select("text", "toxic"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            toxic = batch.column("toxic").to_numpy()
            for row, feature in word_features(batch.column("text")):
                order = np.lexsort((row, feature))
                row, feature = row[order], feature[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (feature[1:] != feature[:-1])
                row, feature = row[new], feature[new]
                if len(row):
                    starts = np.flatnonzero(np.append(True, feature[1:] != feature[:-1]))
                    both = np.add.reduceat(toxic[row].astype(np.int64), starts), np.diff(np.append(starts, len(row)))
                    yield pa.RecordBatch.from_arrays([pa.array(feature[starts].view(np.int64)), pa.array(both[0]), pa.array(both[1])],
                                                     names=["feature", "toxic", "texts"])

    counts = sample.mapInArrow(counted, "feature long, toxic long, texts long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")).where("texts > 2")
    sizes = {c: min(n, sample_texts) for c, n in classes.items()}
    p1 = (F.col("toxic") + 0.5) / (sizes[1] + 1)
    p0 = (F.col("texts") - F.col("toxic") + 0.5) / (sizes[0] + 1)
    apart = F.abs(p1 - p0) / F.sqrt(p1 / sizes[1] + p0 / sizes[0])
    best = counts.orderBy(apart.desc(), "feature").limit(FEATURES * 3 // 4).select("feature").collect()
    named = find_words(pa.array([t for line in terms for t in line], pa.string()), lower=True).hashes() if terms else np.zeros(0, np.uint64)
    chosen = np.unique(np.concatenate([np.array([r["feature"] for r in best], np.int64).view(np.uint64),
                                       mix(named)[:FEATURES // 4]]))
    model = Model(chosen, np.zeros(len(chosen)), 0.0)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text"):
            texts = batch.column("text").to_pylist()
            swapped = pa.array([swap_terms(t, terms) for t in texts], pa.string())
            lists = []
            for column in (batch.column("text"), swapped):
                row, feature = model.hits(column)
                ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
                lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int32))))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *lists], names=["toxic", "held", "swapped"])

    rows = sample.mapInArrow(held, "toxic int, held array<int>, swapped array<int>").toArrow()
    toxic = rows.column("toxic").to_numpy().astype(float)
    x, y = np.zeros((2, len(toxic), len(chosen) + 1), np.float32)
    x[:, 0] = y[:, 0] = 1
    for matrix, name in ((x, "held"), (y, "swapped")):
        for i, features in enumerate(rows.column(name).to_pylist()):
            matrix[i, np.array(features, int) + 1] = 1
    swaps = (y - x)[(x != y).any(axis=1)]
    weight = np.where(toxic == 1, classes[1] / sizes[1], classes[0] / sizes[0])
    w = fit_weights(x, toxic, weight / weight.mean(), swaps)
    return Model(chosen, w[1:], float(w[0]))


def toxicity(text: Column, model: Model) -> Column:
    """The probability that each text is toxic; null counts as empty."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [model.scores(b.column("text")) for b in in_chunks(iter([pa.record_batch([column], names=["text"])]), "text")]
        return pa.array(np.concatenate([np.zeros(0), *parts]))
    return score(text.cast("string"))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """The classifier of the labelled documents, those of the held-out fifth left out."""
    return fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"), 5)))


def toxicity_job(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of all documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = fit_on_labels(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier finds toxic, all columns kept."""
    return docs.where(toxicity(F.col("text"), fit_on_labels(docs, labels)) < 0.5)
