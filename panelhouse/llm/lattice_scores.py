"""Log-probabilities of texts under a lattice of subwords.

A word can be cut into pieces of a public tokenizer's vocabulary in many ways. The lattice
holds all of them, and a forward recursion in log space adds up their probabilities. A word
seen in training is also an arc of its own, so the share of a word among all words is

    share(word) = known * count / words + (1 - known) * lattice(word)

``known`` is the share of tokens seen before, estimated by the share that training saw once.
Piece probabilities are fitted to the distinct training words. Texts keep to a language and
repeat their words, so what a text has said counts besides: after i words, ``said`` of them
this one,

    P(word) = (1 - P(end)) * (PRIOR_WORDS * share(word) + said) / (PRIOR_WORDS + i)

All probabilities add up to one at most, so scores of different texts and models compare.

Word counts grow with the corpus and stay in Spark. The words that make up more than one
token in a million are at most a million; tasks get those. Occurrences of all other words meet
their counts in a join, where by the same bound no word has many rows.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.byte_pairs import RANKS_FILE, encode_pieces, read_ranks
from panelhouse.llm.folds import held_out
from panelhouse.llm.lineage import stored
from panelhouse.llm.words import Words, equal_before, find_words, in_chunks, mix, text_bytes

FREQUENT_SHARE = 1e-6
#: Words of up to so many bytes are worked on together, longer ones one by one.
TOGETHER_BYTES = 64
FLOOR = 0.01
#: How many words of a text weigh as much as all that training says.
PRIOR_WORDS = 300.0
PIECE_ROUNDS = 3


_BEGIN = np.uint64(0x5851F42D4C957F2D)


class Pieces:
    """A tokenizer's pieces that can be part of a word, with natural log-probabilities.

    Pieces that begin a word are marked in their hashes. Number 0 is the blank before a word.
    """

    def __init__(self, ranks_path: str):
        ranks = read_ranks(ranks_path)
        tokens = [ranks.bytes[b - n:b].tobytes() for b, n in zip(ranks.ends.tolist(), ranks.lengths.tolist())]
        self.ranks = np.array([tokens.index(b" "), *(
            i for i, t in enumerate(tokens)
            if t.strip(b" ") and b" " not in t[1:] and not any(c in b"\t\n\v\f\r" for c in t))])
        kept = [tokens[i] for i in self.ranks[1:].tolist()]
        ends = np.cumsum([len(t.lstrip(b" ")) for t in kept])
        column = pa.array([b"".join(t.lstrip(b" ") for t in kept)], pa.large_binary())
        hashes = find_words(column).hashes(np.concatenate([[0], ends[:-1]]), ends)
        #: The lengths that pieces have, in bytes without the blank.
        self.sizes = np.unique(np.diff(ends, prepend=0)).tolist()
        hashes = np.where([t[:1] == b" " for t in kept], mix(hashes ^ _BEGIN), hashes)
        order = np.argsort(hashes)
        self.hashes, self.ranks[1:] = hashes[order], self.ranks[1:][order]
        self.maybe = np.zeros(1 << 21, bool)
        self.maybe[self.hashes & np.uint64((1 << 21) - 1)] = True
        self.weigh(np.ones(len(self.ranks)))

    def weigh(self, counts: np.ndarray) -> None:
        """Sets the pieces' probabilities to their share of ``counts``, none of it zero."""
        self.logs = np.log((counts + FLOOR) / (counts + FLOOR).sum())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are pieces, and the pieces' numbers."""
        likely = np.flatnonzero(self.maybe[hashes & np.uint64((1 << 21) - 1)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
        same = self.hashes[at] == hashes[likely]
        return likely[same], at[same] + 1


def lattice(words: Words, starts: np.ndarray, ends: np.ndarray, pieces: Pieces, uses: np.ndarray | None = None) -> np.ndarray:
    """The natural log of the summed probability of all segmentations of each word.

    If ``uses`` is given, the expected number of times that each piece is used is added to it.
    """
    total = np.zeros(len(starts))
    length = ends - starts
    order = np.argsort(-length, kind="stable")
    long = int((length > TOGETHER_BYTES).sum())
    for word in order[:long].tolist():
        total[word] = _forward_long(words, int(starts[word]), int(ends[word]), pieces, uses)
    for block in np.split(order[long:], range(40_000, len(order) - long, 40_000)):
        total[block] = _forward(words, starts[block], length[block], pieces, uses)
    return total


def _forward(words: Words, begin: np.ndarray, length: np.ndarray, pieces: Pieces, uses: np.ndarray | None) -> np.ndarray:
    """``lattice`` of words in descending order of length."""
    reached = np.full((int(length.max(initial=0)) + 1, len(begin)), -np.inf)
    reached[0] = pieces.logs[0]
    open_at = np.searchsorted(-length, -np.arange(len(reached)), side="right")
    arcs = []
    for i in range(len(reached) - 1):
        for size in pieces.sizes:
            if i + size >= len(reached):
                break
            n = open_at[i + size]
            hashes = words.hashes(begin[:n] + i, begin[:n] + i + size)
            at, piece = pieces.find(hashes)
            came = reached[i, at] + pieces.logs[piece]
            reached[i + size, at] = np.logaddexp(reached[i + size, at], came)
            arcs.append((i, size, at, piece, came))
            if i == 0:
                at, piece = pieces.find(mix(hashes ^ _BEGIN))
                reached[size, at] = np.logaddexp(reached[size, at], pieces.logs[piece])
                arcs.append((-1, size + 1, at, piece, pieces.logs[piece]))
    total = reached[length, np.arange(len(begin))]
    if uses is not None:
        # The row -1 takes what begins before the word, which is of no further use.
        onward = np.full((len(reached) + 1, len(begin)), -np.inf)
        onward[length, np.arange(len(begin))] = 0
        for i, size, at, piece, came in reversed(arcs):
            rest = onward[i + size, at]
            uses += np.bincount(piece, np.exp(came + rest - total[at]), len(uses))
            onward[i, at] = np.logaddexp(onward[i, at], pieces.logs[piece] + rest)
        uses[0] += np.exp(pieces.logs[0] + onward[0] - total).sum()
    return total


def _arcs(words: Words, start: int, end: int, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the pieces found in one word begin and end, and their numbers, in order of their
    ends. The blank before the word lies between places 0 and 1."""
    found = [(np.array([0]), np.array([1]), np.array([0]))]
    for size in pieces.sizes:
        if start + size <= end:
            begin = np.arange(start, end - size + 1)
            hashes = words.hashes(begin, begin + size)
            at, piece = pieces.find(hashes)
            found.append((at + 1, at + 1 + size, piece))
            at, piece = pieces.find(mix(hashes[:1] ^ _BEGIN))
            found.append((at, at + 1 + size, piece))
    begin, to, piece = (np.concatenate(x).astype(np.int32) for x in zip(*found))
    order = np.argsort(to, kind="stable")
    return begin[order], to[order], piece[order]


def _forward_long(words: Words, start: int, end: int, pieces: Pieces, uses: np.ndarray | None) -> float:
    """``lattice`` of one word. All its pieces are found first, so each place costs only the
    pieces that end there."""
    begin, to, piece = _arcs(words, start, end, pieces)
    logs = pieces.logs[piece]
    reached = [0.0] + [-math.inf] * (end - start + 1)
    bounds = np.searchsorted(to, np.arange(1, len(reached) + 1)).tolist()
    for place, (a, b) in enumerate(zip(bounds, bounds[1:]), 1):
        came = [reached[i] + log for i, log in zip(begin[a:b].tolist(), logs[a:b].tolist())]
        most = max(came, default=-math.inf)
        if most > -math.inf:
            reached[place] = most + math.log(sum(math.exp(x - most) for x in came))
    total = reached[-1]
    if uses is not None:
        onward = [-math.inf] * (len(reached) - 1) + [0.0]
        for i, j, log in zip(begin[::-1].tolist(), to[::-1].tolist(), logs[::-1].tolist()):
            onward[i] = float(np.logaddexp(onward[i], log + onward[j]))
        np.add.at(uses, piece, np.exp(np.array(reached)[begin] + logs + np.array(onward)[to] - total))
    return total


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_chunks(batches, "text"):
        words = find_words(batch.column("text"), lower=True)
        hashes, first, counts = np.unique(words.hashes(), return_index=True, return_counts=True)
        data = words.data.tobytes()
        texts = [data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        # The empty word stands for the ends of texts.
        yield pa.RecordBatch.from_arrays([pa.array(np.append(hashes.view(np.int64), 0)), pa.array([*texts, b""], pa.binary()),
                                          pa.array(np.append(counts, batch.num_rows))], names=["hash", "word", "count"])


def count_words(docs: DataFrame) -> DataFrame:
    """``hash``, ``word`` and ``count`` of each lower-cased word of ``docs``; the empty word
    counts texts."""
    return docs.select("text").mapInArrow(_count_words, "hash long, word binary, count long").groupBy("hash", "word").agg(
        F.sum("count").alias("count"))


def fit_pieces(words: DataFrame, ranks_path: str) -> Pieces:
    """Pieces with the probabilities that suit the distinct ``words`` best.

    The first counts come from the tokenizer's own segmentation, and the next ones from all
    segmentations, each as often as it is likely. Pieces matter for new words, and those are
    like the many rare words and not like the few frequent ones, so each word counts once.
    """
    pieces = Pieces(ranks_path)

    def own(column: pa.Array) -> np.ndarray:
        ranks = read_ranks(ranks_path)
        data, offsets = text_bytes(column)
        tokens, _ = encode_pieces(np.insert(data, offsets[:-1], 32), np.diff(offsets) + 1, ranks)
        return np.bincount(tokens, minlength=len(ranks.ends))[pieces.ranks]

    def expected(column: pa.Array) -> np.ndarray:
        found, uses = find_words(column), np.zeros(len(pieces.ranks))
        lattice(found, found.starts, found.ends, pieces, uses)
        return uses

    def summed(count):
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(pieces.ranks))
            for batch in in_chunks(batches, "word"):
                total += count(batch.column("word"))
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["piece", "uses"])
        rows = words.where("word <> X''").select("word").mapInArrow(counted, "piece long, uses double")
        rows = rows.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        uses = np.zeros(len(pieces.ranks))
        uses[rows.column("piece").to_numpy()] = rows.column("uses").to_numpy()
        return uses

    for count in (own, *[expected] * PIECE_ROUNDS):
        pieces.weigh(summed(count))
    return pieces


def lattice_scores(docs: DataFrame, training: DataFrame, ranks_path: str) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``; other columns are ignored), scored by what
    the texts of ``training`` teach: ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that training has), ``train_tokens``, ``base_score`` (log10 under
    smoothed word counts), ``score`` (log10 under words, lattice and what the text has said)
    and ``lattice_score`` (log10 under the lattice alone).

    Null texts count as empty and have an end only. Without training texts every piece is as
    likely as any other and the end has probability one half.
    """
    counts = stored(count_words(training))
    sums = counts.agg(F.sum("count").alias("n"), F.count("*").alias("v"), F.sum((F.col("count") == 1).cast("long")).alias("once"),
                      F.sum(F.when(F.col("word") == b"", F.col("count"))).alias("ends")).collect()[0]
    n, distinct, ends, once = sums["n"] or 0, sums["v"], sums["ends"] or 0, sums["once"] or 0
    end = ends / n if n > ends > 0 else 0.5
    known = min(max(1 - once / n, 0.05), 0.999) if n else 0.05
    scale = n + 0.1 * (distinct + 1)
    pieces = fit_pieces(counts, ranks_path)
    often = counts.where((F.col("count") >= n * FREQUENT_SHARE) & (F.col("word") != b"")).select("hash", "count").toArrow()
    frequent = often.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(frequent)
    frequent, frequent_counts = frequent[order], often.column("count").to_numpy()[order].astype(float)
    known_share = known / max(n - ends, 1)
    shared = docs.sparkSession.sparkContext.broadcast((pieces, frequent, frequent_counts))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, frequent, frequent_counts = shared.value
        for batch in in_chunks(batches, "text"):
            words = find_words(batch.column("text"), lower=True)
            hashes, first, number = np.unique(words.hashes(), return_index=True, return_inverse=True)
            alone = lattice(words, words.starts[first], words.ends[first], pieces) / np.log(10)
            new = np.log10(1 - known) + alone
            at = np.minimum(np.searchsorted(frequent, hashes), max(len(frequent) - 1, 0))
            common = frequent[at] == hashes if len(frequent) else np.zeros(len(hashes), bool)
            count = np.where(common, frequent_counts[at], 0) if len(frequent) else np.zeros(len(hashes))
            base = np.where(common, np.log10((count + 0.1) / scale), 0)
            share = known_share * count + 10 ** new
            before = words.first_of_row()
            said = equal_before(words.row * len(hashes) + number)
            place = np.arange(len(number)) - before[words.row]
            full = np.log10(1 - end) - np.log10(PRIOR_WORDS + place)
            often = common[number]
            full[often] += np.log10(PRIOR_WORDS * share[number[often]] + said[often])
            rare = np.flatnonzero(~often)
            bounds = np.searchsorted(words.row[rare], np.arange(words.rows + 1)).astype(np.int32)
            values = hashes.view(np.int64)[number[rare]], new.astype(np.float32)[number[rare]], said[rare].astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(x)) for x in values]
            sums = [np.bincount(words.row, x, words.rows) for x in (often, base[number], full, alone[number] + np.log10(1 - end))]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(before) + 1), pa.array(sums[0].astype(np.int64)),
                *map(pa.array, sums[1:]), *lists],
                names=["doc_id", "n_tokens", "n_common", "base", "full", "alone", "words", "new", "said"])

    parts = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scored, "doc_id long, n_tokens long, n_common long, base double, full double, alone double, words array<long>, new array<float>, said array<int>"))
    parts = parts.withColumn("row", F.monotonically_increasing_id())
    rare = parts.select("row", F.inline(F.arrays_zip("words", "new", "said"))).join(
        counts.where((F.col("count") < n * FREQUENT_SHARE) & (F.col("word") != b"")).select(F.col("hash").alias("words"), "count"),
        "words", "left")
    count = F.coalesce("count", F.lit(0))
    new = F.col("new").cast("double")
    likelihood = F.log10((count * known_share + F.pow(F.lit(10.0), new)) * PRIOR_WORDS + F.col("said"))
    # A new word's probability may be too small for a double, its logarithm never is.
    likelihood = F.when((count == 0) & (F.col("said") == 0), new + float(np.log10(PRIOR_WORDS))).otherwise(likelihood)
    sums = rare.groupBy("row").agg(F.sum((count > 0).cast("long")).alias("more_known"), F.sum(likelihood).alias("more"),
                                   F.sum(F.log10((count + 0.1) / F.lit(scale))).alias("more_base"))
    zero = F.lit(0)
    return parts.join(sums, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("more_known", zero) + int(ends > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero) + float(np.log10((ends + 0.1) / scale))).alias("base_score"),
        (F.col("full") + F.coalesce("more", zero) + float(np.log10(end))).alias("score"),
        (F.col("alone") + float(np.log10(end))).alias("lattice_score"))


def lattice_scores_job(spark: SparkSession, tables: str, ranks_path: str | None = None) -> DataFrame:
    """Scores of all documents, with ``held_out`` for the tenth that is not learned from. The
    rank file is looked for in the folder that the environment variable TOKENIZER_DIR names,
    unless a path is given."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    out = held_out(F.col("doc_id"), 10)
    scores = lattice_scores(docs, docs.where(~out), ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return scores.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "lattice_score")
