"""Groups of near-duplicate documents, by b-bit MinHash and a check on the full sets.

A document's set holds its distinct shingles of five lower-cased words. Two documents are
linked if the Jaccard similarity of their sets is 0.75 or more, and links join documents
into groups.

1. Each text becomes a sketch: the minima of 128 hash functions over its set. Bands of four
   whole minima give bucket keys; of each minimum, the low eight bits are kept and packed.
   Documents with equal sets are one document from here on.
2. Within a bucket, bit counts of the packed signatures estimate similarities, corrected
   for chance agreement of eight bits. Estimates well below 0.75 are dropped.
3. What remains forms candidate groups. Their documents meet again with full sets, and
   exact similarities decide about links.

Large buckets and groups are dealt out in blocks, so no task holds a whole group. Each block
first meets one leader, a document that is like many others. This links most near copies at a
cost that grows in line with their number. Members linked so far needn't be compared with each
other again: only the others still meet all blocks, so no link that joins documents is missed.
Tasks emit a star for each group they find, not its pairs.
Two documents of similarity 0.75 share no bucket with probability (1 - 0.75^4)^32, about
5 in a million; higher similarities are missed far more rarely still.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.components import connected_components, local_components
from panelhouse.llm.lineage import stored
from panelhouse.llm.membership import build_filter, maybe_in
from panelhouse.llm.words import find_words, in_chunks, mix

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
MINIMA, BAND_MINIMA = 128, 4
#: Pairs whose estimate is this far below the limit (five standard errors) are not checked.
ESTIMATE_SLACK = 0.19
#: Documents in a block, when signatures and when full sets are compared. Up to two blocks
#: meet at once, so larger ones mean fewer meetings, and full sets take more memory.
BLOCK_SIGNATURES, BLOCK_SETS = 2048, 128
BLOCK_SHINGLES = 500_000

_random = np.random.default_rng(7)
_FLIP = _random.integers(0, 2**32, MINIMA, dtype=np.uint32)
_FACTOR = _random.integers(0, 2**32, MINIMA, dtype=np.uint32) | np.uint32(1)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted, and where each text's begin.

    A text of one to four words has its whole sequence as its one shingle. An empty text
    has none.
    """
    words = find_words(column, lower=True)
    first, hashes = words.first_of_row(), words.hashes()
    count = np.diff(first)
    m = max(len(hashes) - SHINGLE_WORDS + 1, 0)
    value = np.zeros(m, np.uint64)
    for j in range(SHINGLE_WORDS):
        value = (value + hashes[j:j + m]) * _STEP
    inside = words.row[:m] == words.row[len(words.row) - m:]
    value, row = mix(value[inside]), words.row[:m][inside]
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    if len(short):
        whole = count[short].astype(np.uint64)
        for j in range(SHINGLE_WORDS - 1):
            has = count[short] > j
            whole[has] = (whole[has] + hashes[first[short[has]] + j]) * _STEP
        value, row = np.concatenate([value, mix(whole)]), np.concatenate([row, short])
        order = np.argsort(row, kind="stable")
        value, row = value[order], row[order]
    bounds = np.searchsorted(row, np.arange(words.rows + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        value[a:b].sort()
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def minima(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The minima of each hash function over each set; rows of empty sets are dropped."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    short = (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), MINIMA), np.uint32)
    for k in range(MINIMA if len(starts) else 0):
        out[:, k] = np.minimum.reduceat((short ^ _FLIP[k]) * _FACTOR[k], starts)
    return out


SKETCH = ("doc_id long, n_shingles long, set_sum long, set_mix long, signature binary, buckets array<long>")


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_chunks(batches, "text"):
        values, bounds = shingle_sets(batch.column("text"))
        size = np.diff(bounds)
        some = np.flatnonzero(size)
        full = minima(values, bounds)
        low = np.zeros((len(size), MINIMA), np.uint8)
        low[some] = full.astype(np.uint8)
        keys = np.zeros((len(some), MINIMA // BAND_MINIMA), np.uint64) + np.arange(MINIMA // BAND_MINIMA, dtype=np.uint64)
        for j in range(BAND_MINIMA):
            keys = mix(keys * _STEP + full[:, j::BAND_MINIMA])
        total = np.zeros((2, len(values) + 1), np.uint64)
        np.cumsum(values, out=total[0, 1:])
        np.cumsum(mix(values ^ _STEP), out=total[1, 1:])
        sums = (total[:, bounds[1:]] - total[:, bounds[:-1]]).view(np.int64)
        listed = np.concatenate([[0], np.cumsum((size > 0) * keys.shape[1])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(size.astype(np.int64)), pa.array(sums[0]), pa.array(sums[1]),
            pa.array([x.tobytes() for x in low], pa.binary()),
            pa.ListArray.from_arrays(pa.array(listed), pa.array(keys.view(np.int64).ravel())),
        ], names=["doc_id", "n_shingles", "set_sum", "set_mix", "signature", "buckets"])


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold all rows of the cells they begin, from rows sorted by cell, each
    with the cell number of its rows."""
    rest: list[pa.RecordBatch] = []
    for batch in _and_end(batches):
        if batch is not None and not batch.num_rows:
            continue
        if batch is not None:
            rest.append(batch)
        if not rest:
            return
        table = pa.Table.from_batches(rest)
        keys = np.stack([table.column(c).to_numpy() for c in ("bucket", "low", "high")])
        new = np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
        cut = table.num_rows if batch is None else int(np.flatnonzero(new)[-1])
        if cut:
            yield table.slice(0, cut), np.cumsum(new[:cut]) - 1
            rest = table.slice(cut).to_batches()


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _estimated_pairs(table: pa.Table, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers of pairs in a cell whose signatures suggest enough similarity, and that
    similarity."""
    packed = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(len(cell), -1)
    size = table.column("n_shingles").to_numpy()
    left = np.searchsorted(cell, cell, side="right") - np.arange(len(cell))
    chance = 1 / 256
    floor = SIMILARITY_PERCENT / 100 - ESTIMATE_SLACK
    first, found, alike = np.arange(len(cell)), [], []
    for d in range(1, int(left.max())):
        first = first[left[first] > d]
        i = first[np.minimum(size[first], size[first + d]) * 100 >= SIMILARITY_PERCENT * np.maximum(size[first], size[first + d])]
        differ = packed[i] ^ packed[i + d]
        for shift in (4, 2, 1):
            differ |= differ >> np.uint64(shift)
        unequal = np.bitwise_count(differ & np.uint64(0x0101010101010101)).sum(axis=1)
        estimate = (1 - unequal / MINIMA - chance) / (1 - chance)
        i = i[estimate >= floor]
        found.append(np.stack([i, i + d]))
        alike.append(estimate[estimate >= floor])
    return (*np.concatenate(found, axis=1), np.concatenate(alike)) if found else (first[:0], first[:0], np.zeros(0))


def _similar_pairs(table: pa.Table, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers of pairs in a cell whose full sets are similar enough, and that similarity."""
    sets = table.column("shingles").to_pylist()
    size = np.array([len(s) // 8 for s in sets])
    row = np.repeat(np.arange(len(cell)), size)
    value = np.frombuffer(b"".join(sets), np.uint64) ^ mix(cell.astype(np.uint64))[row]
    order = np.argsort(value, kind="stable")
    value, row = value[order], row[order]
    width = int(np.bincount(cell).max())
    shared = np.zeros(len(cell) * width, np.int64)
    at, d = np.arange(len(value)), 1
    while len(at := at[at + d < len(value)]) and len(at := at[value[at] == value[at + d]]):
        shared += np.bincount(row[at] * width + row[at + d] - row[at], minlength=len(shared))
        d += 1
    pair = np.flatnonzero(shared)
    i, j = pair // width, pair // width + pair % width
    both = size[i] + size[j] - shared[pair]
    linked = 100 * shared[pair] >= SIMILARITY_PERCENT * both
    return i[linked], j[linked], shared[pair][linked] / both[linked]


def _stars(pairs: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links the documents of each group within a cell (``b``) to the one that is most like
    the others (``a``). ``led`` says whether the bucket's leader is among them."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cell in _whole_cells(batches):
            i, j, alike = pairs(table, cell)
            group = local_components(len(cell), i, j)
            likeness = np.bincount(i, alike, len(cell)) + np.bincount(j, alike, len(cell))
            centre = np.zeros(len(cell), np.int64)
            order = np.argsort(likeness, kind="stable")
            centre[group[order]] = order
            tied = np.flatnonzero(centre[group] != np.arange(len(cell)))
            node, bucket = table.column("node").to_numpy(), table.column("bucket").to_numpy()
            led = np.zeros(len(cell), bool)
            led[group[node == table.column("leader").to_numpy()]] = True
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                bucket[tied], node[centre[group[tied]]], node[tied], led[group[tied]])], names=["bucket", "a", "b", "led"])
    return links


def _meet(rows: DataFrame, pairs: Callable) -> DataFrame:
    """Links found by ``pairs`` among the rows of each bucket that share one of their ``cells``."""
    dealt = rows.withColumn("cell", F.explode("cells")).select("*", "cell.*").drop("cell", "cells")
    dealt = dealt.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    return dealt.mapInArrow(_stars(pairs), "bucket long, a long, b long, led boolean")


def with_leader_cells(members: DataFrame, capacity: int) -> DataFrame:
    """``members`` (``bucket``, ``node``, ``load``, ``rank``) of buckets that have several, with
    the ``cells`` in which they meet. A bucket has as many ``blocks`` as its loads need, each of
    about ``capacity``. Each block is a cell, and the member of the highest rank joins them all."""
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.ceil(F.sum("load") / capacity).alias("blocks"),
        F.max_by("node", F.struct("rank", "node")).alias("leader")).where("n > 1")
    return members.join(buckets, "bucket").select("bucket", "node", "load", "leader", "blocks", F.expr("""
        transform(if(node = leader, sequence(0L, blocks - 1), array(pmod(xxhash64(node), blocks))),
                  i -> struct(i as low, i as high))""").alias("cells"))


def with_remaining_cells(members: DataFrame, led: DataFrame, capacity: int) -> DataFrame:
    """The members of buckets that aren't all ``led`` (``bucket``, ``node``: linked with the
    leader), with the ``cells`` in which they still have to meet.

    Led members are linked already. They meet each block of the other members, but not each
    other, so a few strangers in a large group add little work.
    """
    known = members.join(led.withColumn("led", F.lit(True)), ["bucket", "node"], "left").withColumn("led", F.col("led").isNotNull())
    others, linked = (F.coalesce(F.ceil(F.sum(F.when(x, F.col("load"))) / capacity), F.lit(0)) for x in (~F.col("led"), F.col("led")))
    buckets = known.groupBy("bucket").agg(others.alias("others"), linked.alias("linked")).where("others > 0")
    # Blocks of other members are numbered from 0, those of led members follow them.
    return known.join(buckets, "bucket").select("bucket", "node", "leader", F.expr("""
        if(led,
           transform(sequence(0L, others - 1), i -> struct(i as low, others + pmod(xxhash64(node), linked) as high)),
           transform(filter(sequence(0L, others + linked - 1), i -> i <> pmod(xxhash64(node), others)),
                     i -> struct(least(i, pmod(xxhash64(node), others)) as low,
                                 greatest(i, pmod(xxhash64(node), others)) as high)))""").alias("cells"))


def _joined(members: DataFrame, capacity: int, attach: Callable, pairs: Callable) -> DataFrame:
    """Links that join the same documents as comparing every two members of each bucket would.
    ``attach`` adds what ``pairs`` reads."""
    dealt = stored(with_leader_cells(members, capacity))
    links = stored(_meet(attach(dealt), pairs))
    large = dealt.where("blocks > 1").drop("cells")
    if large.isEmpty():
        return links
    led = links.where("led").select("bucket", F.explode(F.array("a", "b")).alias("node")).distinct()
    rest = stored(with_remaining_cells(large, led, capacity))
    return links if rest.isEmpty() else stored(links.union(_meet(attach(rest), pairs)))


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_chunks(batches, "text"):
        values, bounds = shingle_sets(batch.column("text"))
        sets = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "bucket", "leader", "cells")), pa.array(sets, pa.binary())],
                                         names=["node", "bucket", "leader", "cells", "shingles"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document of ``docs`` (``doc_id``, ``text``; other columns are ignored) with
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` it is linked with, directly or
    over others, itself included) and ``kept`` (true for that smallest one).

    Documents without words have no shingles and are linked with nothing, as are rows
    without ``doc_id``, which keep a null component and stay. Rows that share a ``doc_id``
    count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(_sketches, SKETCH))
    whole = F.struct("n_shingles", "signature", "buckets")
    distinct = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_sum", "set_mix")
                      .agg(F.min("doc_id").alias("node"), F.min_by(whole, "doc_id").alias("sketch"))
                      .select("set_sum", "set_mix", "node", "sketch.*"))

    def with_signatures(members: DataFrame) -> DataFrame:
        return members.join(distinct.select("node", "n_shingles", "signature"), "node")

    def with_sets(members: DataFrame) -> DataFrame:
        likely = maybe_in(texts, F.col("doc_id"), build_filter(members, F.col("node")), "likely").where("likely")
        found = likely.join(members, likely["doc_id"] == members["node"]).select("node", "bucket", "leader", "cells", "text")
        return found.mapInArrow(_packed_sets, "node long, bucket long, leader long, cells array<struct<low: long, high: long>>, shingles binary")

    in_buckets = distinct.select("node", F.explode("buckets").alias("bucket"), F.lit(1).alias("load"), F.lit(0).alias("rank"))
    likenesses = _joined(in_buckets, BLOCK_SIGNATURES, with_signatures, _estimated_pairs)
    groups = connected_components(likenesses.select("a", "b"))
    central = likenesses.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("rank"))
    load = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_SETS))
    members = (groups.join(distinct.select("node", load.alias("load")), "node").join(central, "node", "left")
               .select(F.col("component").alias("bucket"), "node", "load", F.coalesce("rank", F.lit(0)).alias("rank")))
    linked = connected_components(_joined(members, BLOCK_SHINGLES, with_sets, _similar_pairs).select("a", "b"))

    result = (sketches.select("doc_id", "n_shingles", "set_sum", "set_mix")
              .join(distinct.select("set_sum", "set_mix", "node"), ["set_sum", "set_mix"], "left")
              .join(linked, "node", "left"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id"))
    return (result.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the whole table of documents."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns kept."""
    dropped = stored(near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct())
    marked = maybe_in(docs, F.col("doc_id").cast("long"), build_filter(dropped, F.col("_dropped")), "_maybe")
    rest = marked.where("_maybe").join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")
    return marked.where("not _maybe").union(rest).drop("_maybe")
