"""Quality rules for texts, with a verdict on the hosts that texts come from.

Each text is measured and held against simple rules. A host's failure rate is shrunk towards
the rate that is usual among hosts, by a beta prior fitted to all hosts, so a host with few
texts is not judged by one of them. Texts of a host that mostly fails are dropped as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.lineage import stored
from panelhouse.llm.words import IS_SPACE, equal_before, find_words, in_chunks, mix

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Symbols for each word and repeated lines for each word that a good text stays below. A text
#: beyond them counts against its host and is not dropped for that alone.
MOST_SYMBOLS, MOST_REPEATED_LINES = 0.5, 0.1
#: A host is dropped if more than this share of its texts would fail, by the shrunk rate.
MOST_FAILING = 0.5

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def _row_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts for each text: ``n_words``; ``word_chars``, the characters in words;
    ``n_symbols``; ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words in a run of three words that occurs twice or more."""
    words = find_words(column)
    data, offsets, row = words.data, words.offsets, words.row
    hashes = words.hashes()
    m = max(len(hashes) - 2, 0)
    inside = np.flatnonzero(row[:m] == row[len(row) - m:])
    factor = np.uint64(0xD6E8FEB86659FD93)
    three = mix(((hashes[inside] * factor + hashes[inside + 1]) * factor + hashes[inside + 2]) ^ mix(row[inside].astype(np.uint64)))
    _, number, count = np.unique(three, return_inverse=True, return_counts=True)
    often = inside[count[number] > 1]
    repeated = np.zeros(len(hashes), bool)
    for j in range(3):
        repeated[often + j] = True

    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = np.where(data[ends - 1] == 10, ends - 1, ends) if len(starts) else ends[:0]
    has = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[has], ends[has]
    line_row = np.searchsorted(offsets, starts, side="right") - 1
    again = equal_before(words.hashes(starts, ends) ^ mix(line_row.astype(np.uint64))) > 0
    return {
        "n_words": np.diff(words.first_of_row()),
        "word_chars": _row_sums(((data & 0xC0) != 0x80) & ~IS_SPACE[data], offsets),
        "n_symbols": _row_sums(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_row[again], minlength=words.rows),
        "n_repeat_words": np.bincount(row[repeated], minlength=words.rows),
    }


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_chunks(batches, "text"):
        counts = measure(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("host"), *map(pa.array, counts.values())],
                                         names=["doc_id", "host", *counts])


def host_verdicts(hosts: DataFrame) -> DataFrame:
    """``hosts`` (``host``, ``texts``, ``failed``) with ``failure_rate``, shrunk by a beta prior
    whose mean and spread are those of the hosts, and ``host_kept``."""
    rate = F.col("failed") / F.col("texts")
    sums = hosts.agg(F.sum("texts").alias("n"), F.sum("failed").alias("k"), F.sum(rate * rate * F.col("texts")).alias("squares"),
                     F.count("*").alias("hosts")).collect()[0]
    n, hosts_seen = sums["n"] or 1, sums["hosts"] or 1
    mean = min(max((sums["k"] or 0) / n, 1e-6), 1 - 1e-6)
    noise = mean * (1 - mean) * hosts_seen / n
    spread = max((sums["squares"] or 0) / n - mean * mean - noise, 1e-6)
    weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6)
    shrunk = (F.col("failed") + mean * weight) / (F.col("texts") + weight)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_kept", F.col("failure_rate") <= MOST_FAILING)


def judge_texts(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``, ``source`` as its host; other columns are
    ignored) with its counts, ``base_failed``, the host's ``failure_rate`` and ``kept``.

    Null texts count as empty and fail. Texts without a host share one.
    """
    host = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("host")
    texts = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), host, "text").mapInArrow(
        _measured, f"doc_id long, host string, {MEASURES}"))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    against = failed | (F.col("n_symbols") > F.col("n_words") * MOST_SYMBOLS) | (
        F.col("n_dup_lines") > F.col("n_words") * MOST_REPEATED_LINES)
    hosts = texts.groupBy("host").agg(F.count("*").alias("texts"), F.sum(against.cast("long")).alias("failed"))
    judged = texts.withColumn("base_failed", failed).join(host_verdicts(hosts).select("host", "failure_rate", "host_kept"), "host")
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("host_kept")).drop("host", "host_kept")


def judge_texts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdicts for all documents."""
    return judge_texts(spark.read.parquet(f"{tables}/documents.parquet"))
