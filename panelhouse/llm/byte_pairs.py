"""Byte-level byte-pair encoding and decoding of texts with the ranks of a public tokenizer.

Texts are split into pieces by a pattern, and each piece is encoded for itself. The distinct
pieces of many texts are encoded together by replaying merges over all of them: an index from
rank to positions says where each pair of tokens stands, the lowest rank is applied at all its
positions at once, and only the neighbours of merged tokens are looked up again.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.words import cut_rows, find_words, in_chunks

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: The split pattern of the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text whose pieces are encoded together.
TOGETHER_BYTES = 6 << 20
#: Tokens that are decoded at once.
TOGETHER_TOKENS = 1 << 18
NONE = np.int32(2**31 - 1)


class Ranks:
    """A rank file's tokens, and the token that each pair of tokens forms."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        pairs = {}
        for token, rank in tokens.items():
            for cut in range(1, len(token)):
                left, right = tokens.get(token[:cut]), tokens.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.merged = np.fromiter(pairs.values(), np.int32, len(pairs))[order]
        self.of_byte = np.array([tokens[bytes([b])] for b in range(256)], np.int32)
        size = max(tokens.values()) + 1
        by_rank: list[bytes] = [b""] * size
        for token, rank in tokens.items():
            by_rank[rank] = token
        self.bytes = np.frombuffer(b"".join(by_rank), np.uint8)
        self.ends = np.cumsum([len(t) for t in by_rank])
        self.lengths = np.diff(self.ends, prepend=0)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair forms, or NONE."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.merged[at], NONE)


@functools.lru_cache(maxsize=2)
def read_ranks(path: str) -> Ranks:
    return Ranks(path)


def encode_pieces(data: np.ndarray, lengths: np.ndarray, ranks: Ranks) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all pieces in order, and where each piece's tokens begin.

    ``data`` holds the pieces' bytes one after another.

    Of a piece's pairs, the one with the lowest rank is merged first, and of equal ranks the
    leftmost. So each step takes one position in a piece at most and leaves the others to a
    later step, since a merge may form a pair that goes first.
    """
    token = ranks.of_byte[data]
    piece = np.repeat(np.arange(len(lengths)), lengths)
    n = len(token)
    # The entry n stands for "no neighbour"; its pair ranks are never looked at.
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    last = np.cumsum(lengths)[lengths > 0] - 1
    after[last] = n
    before[last[:-1] + 1] = before[:1] = n
    token = np.append(token, np.int32(0))
    rank = np.full(n + 1, NONE)
    inner = np.flatnonzero(after[:n] < n)
    rank[inner] = ranks.merge(token[inner], token[inner + 1])
    alive = np.ones(n, bool)

    waiting: dict[int, list[np.ndarray]] = {}
    heap: list[int] = []

    def index(positions: np.ndarray) -> None:
        positions = positions[rank[positions] < NONE]
        if not len(positions):
            return
        positions = positions[np.argsort(rank[positions], kind="stable")]
        found = rank[positions]
        cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
        starts = [0, *cuts.tolist(), len(found)]
        for r, a, b in zip(found[starts[:-1]].tolist(), starts, starts[1:]):
            if r not in waiting:
                waiting[r] = []
                heapq.heappush(heap, r)
            waiting[r].append(positions[a:b])

    index(inner)
    while heap:
        r = heapq.heappop(heap)
        lists = waiting.pop(r)
        at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
        at = at[rank[at] == r]
        if len(at) > 1:
            first = np.ones(len(at), bool)
            first[1:] = piece[at[1:]] != piece[at[:-1]]
            later, at = at[~first], at[first]
        else:
            later = at[:0]
        if not len(at):
            continue
        gone = after[at]
        token[at] = r
        alive[gone] = False
        rank[gone] = NONE
        after[at] = following = after[gone]
        has = following < n
        before[following[has]] = at[has]
        rank[at] = NONE
        rank[at[has]] = ranks.merge(token[at[has]], token[following[has]])
        previous = before[at]
        has = previous < n
        previous, own = previous[has], at[has]
        rank[previous] = ranks.merge(token[previous], token[own])
        index(np.concatenate([at, previous, later]))
    counts = np.bincount(piece[alive], minlength=len(lengths))
    return token[:n][alive], np.concatenate([[0], np.cumsum(counts)])


@functools.lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Of each code point: 0 for white space, 1 letters, 2 numbers, 3 all else."""
    kinds = np.full(0x110000, 3, np.uint8)
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((0, r"\s+"), (1, r"\p{L}+"), (2, r"\p{N}+")):
        for run in regex.finditer(pattern, characters):
            a, b = ord(run[0][0]), ord(run[0][-1])
            kinds[a:b + 1] = kind
    return kinds


def split_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the pieces of the texts begin.

    This is the split of PATTERN for whole arrays. Letters, numbers and other characters
    form runs, and a run takes one space before it along. Of white space before a run, the
    last character stands alone unless it is that space; the rest is one piece. An apostrophe
    that begins a piece takes one of the endings s, t, re, ve, m, ll and d with it.
    """
    at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    code = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    n = len(code)
    kind = np.append(_kinds()[code], np.uint8(255))
    code = np.append(code, np.zeros(3, np.uint32))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge = edge[at]
    change = edge.copy()
    change[0] = True
    change[1:] |= kind[1:] != kind[:-1]
    begins = change.copy()
    # The last white space before a run begins a piece, and a space takes the run with it.
    last = np.flatnonzero((kind[:n] == 0) & change[1:] & ~edge[1:])
    begins[last] = True
    begins[last[code[last] == 32] + 1] = False
    quote = np.flatnonzero((code[:n] == 39) & begins[:n] & change[1:] & ~edge[1:])
    quote = quote[kind[quote + 1] == 1]
    one, two = code[quote + 1], np.where(edge[np.minimum(quote + 2, n)], 0, code[quote + 2])
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(quote), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    begins[quote[short | long] + 1] = False
    begins[quote[short] + 2] = True
    begins[quote[long] + 3] = True
    return at[np.flatnonzero(begins[:n])]


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of ``values`` that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def _encode_texts(texts: pa.Array, ranks: Ranks) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of the texts, and how many each text has.

    Equal pieces are found by their 64-bit hashes, and each distinct piece is encoded once.
    """
    found, data, lengths, per_text = [], [], [], []
    for part in in_chunks(iter([pa.record_batch([texts], names=["text"])]), "text"):
        words = find_words(part.column("text"))
        starts = split_pieces(words.data, words.offsets) if len(words.data) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(words.data))[:len(starts)]
        hashes, first, number = np.unique(words.hashes(starts, ends), return_index=True, return_inverse=True)
        found.append((hashes, number))
        lengths.append(ends[first] - starts[first])
        data.append(_gather(words.data, starts[first], lengths[-1]))
        per_text.append(np.diff(np.searchsorted(starts, words.offsets)))
    distinct, first, number = np.unique(np.concatenate([h for h, _ in found]), return_index=True, return_inverse=True)
    length = np.concatenate(lengths)
    ends = np.cumsum(length)
    pieces = _gather(np.concatenate(data), (ends - length)[first], length[first])
    tokens, starts = encode_pieces(pieces, length[first], ranks)
    bases = np.cumsum([0, *(len(h) for h, _ in found)])
    flat = np.concatenate([number[base + local] for base, (_, local) in zip(bases, found)])
    each = np.diff(starts)
    ends = np.concatenate([[0], np.cumsum(each[flat])])[np.concatenate([[0], np.cumsum(np.concatenate(per_text))])]
    return _gather(tokens, starts[flat], each[flat]), np.diff(ends)


def _with_column(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    """``batch`` without its column ``name``, if any, and with the new one at its end."""
    others = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*map(batch.column, others), column], names=[*others, name])


def encode_batches(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    """Adds ``ids``, the tokens of ``text``."""
    ranks = read_ranks(ranks_path)
    for batch in in_chunks(batches, "text", TOGETHER_BYTES):
        ids, counts = _encode_texts(batch.column("text"), ranks)
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        yield _with_column(batch, "ids", pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)))


def decode_batches(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    """Adds ``decoded``, the bytes of ``ids``."""
    ranks = read_ranks(ranks_path)
    for batch in (part for whole in batches for part in cut_rows(whole, pc.list_value_length(whole.column("ids")), TOGETHER_TOKENS)):
        ids = batch.column("ids")
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        lengths = ranks.lengths[flat]
        data = _gather(ranks.bytes, ranks.ends[flat] - lengths, lengths)
        counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
        yield _with_column(batch, "decoded", texts.cast(pa.binary()))


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with a column ``ids array<int>``: the tokens of ``text``.

    Null and empty texts have no tokens. Special tokens have no meaning in a text. A column
    of ``docs`` that is already named ``ids`` is replaced.
    """
    schema = docs.drop("ids").withColumn("ids", F.lit(None).cast("array<int>")).schema
    return docs.mapInArrow(lambda batches: encode_batches(batches, ranks_path), schema)


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``tokens`` with a column ``decoded binary``: the bytes of ``ids``."""
    schema = tokens.drop("decoded").withColumn("decoded", F.lit(None).cast("binary")).schema
    return tokens.mapInArrow(lambda batches: decode_batches(batches, ranks_path), schema)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of each text's ids, as decimal numbers
    joined by commas, and of the bytes that the ids decode to. One pass encodes and decodes."""
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coded = (batch.select(["doc_id", "ids"]) for batch in encode_batches(batches, ranks_path))
        return decode_batches(coded, ranks_path)

    coded = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(both, "doc_id long, ids array<int>, decoded binary")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests_job(spark: SparkSession, tables: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of all documents' tokens. The rank file is looked for in the folder that the
    environment variable TOKENIZER_DIR names, unless a path is given."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return token_digests(spark.read.parquet(f"{tables}/documents.parquet"), path)
