"""Spans of texts that look like secrets: by known forms, and by tests of randomness.

Known forms are passwords and the like that a text assigns, access key ids, and long hex
strings. Other long strings go through a battery of tests against what ordinary words of the
same length would show, in the alphabet that the string seems to be encoded in:

- a chi-squared statistic of how evenly it uses the alphabet, which words do not;
- the number of runs, where a capital with the small letters after it is one run and so are
  capitals or digits in a row. Names joined by case, hyphens or slashes have few, each a word;
- the serial correlation of vowels, which alternate with consonants in words of most languages.

The three give a joint p-value. Strings whose characters themselves correlate strongly are
counted or repeated patterns and are ruled out. What counts as a find is decided for all texts together:
within each range of lengths, false finds are held to ``FALSE_SHARE`` of all finds (Benjamini
and Hochberg), so a corpus with many long strings needs stronger evidence.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.lineage import stored

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
LEAST_ASSIGNED, LEAST_ACCESS = 12, 18
KINDS = ("assign", "access", "hex", "random")

FALSE_SHARE = 0.01
#: Lengths from which a new range begins.
LENGTH_RANGES = (20, 24, 32, 40, 64, 128)
#: Steps of log10 p in which p-values are counted.
STEP = 0.25

#: Alphabets by size, smallest first; a string is taken to use the first that it fits.
ENCODINGS = ((10, re.compile(r"[0-9]+")), (16, re.compile(r"[0-9a-f]+|[0-9A-F]+")), (32, re.compile(r"[A-Z2-7]+=*")),
             (62, re.compile(r"[A-Za-z0-9]+")), (64, re.compile(r"[A-Za-z0-9+/_=-]+")))
#: Shares of the letters in running English text, in falling order.
LETTER_SHARES = np.array([0.127, 0.091, 0.082, 0.075, 0.07, 0.067, 0.063, 0.061, 0.06, 0.043, 0.04, 0.028, 0.028,
                          0.024, 0.024, 0.022, 0.02, 0.02, 0.019, 0.015, 0.01, 0.008, 0.002, 0.0015, 0.001, 0.0007])
#: Words within a name, with the share of its letters and digits at which a new one begins.
RUN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
RUN_RATE = 0.2
#: The usual serial correlation of vowels within words.
VOWELS, VOWEL_CORRELATION = frozenset("aeiouyAEIOUY"), -0.35


def _below(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2))


def randomness(text: str) -> float:
    """The chance, as log10, that an ordinary string of this length looks as random."""
    codes = np.frombuffer(text.rstrip("=").encode(), np.uint8).astype(float)
    n = len(codes)
    size = next(size for size, form in ENCODINGS if form.fullmatch(text))
    # A name's capitals are the same letters, so case doesn't make its use of them more even.
    counts = np.unique(np.frombuffer(text.rstrip("=").lower().encode(), np.uint8), return_counts=True)[1]
    uneven = (counts**2).sum() * size / n - n
    q = LETTER_SHARES / LETTER_SHARES.sum()
    second, third = (q**2).sum(), (q**3).sum()
    usual = size * (1 - second) + n * size * second - n
    spread = size * math.sqrt(4 * n * (third - second**2) + 2 * second**2)
    even = _below((uneven - usual) / max(spread, 1e-9))

    runs = RUN.findall(text)
    letters = sum(map(len, runs))
    expected, deviation = letters * RUN_RATE, math.sqrt(max(letters, 1) * RUN_RATE * (1 - RUN_RATE))
    mixed = _below((expected - len(runs)) / deviation)

    # Pairs of neighbours count only within a run, where words would alternate. Beside small
    # letters, runs of capitals are abbreviations.
    words = [run for run in runs if run.isalpha() and (run[-1].islower() or text.isupper())]
    vowels = [np.array([c in VOWELS for c in word], float) for word in words]
    share = np.concatenate(vowels).mean() if vowels else 0.0
    pairs = sum(len(v) - 1 for v in vowels)
    together = sum(((v[1:] - share) * (v[:-1] - share)).sum() for v in vowels) / max(share * (1 - share), 1e-9)
    unlike = _below((VOWEL_CORRELATION * pairs - together) / math.sqrt(pairs)) if pairs and 0 < share < 1 else 0.5

    away = codes - codes.mean()
    serial = (away[1:] * away[:-1]).sum() / max((away**2).sum(), 1e-9)
    if abs(serial) * math.sqrt(n) > 4:
        return 0.0
    half = -sum(math.log(max(p, 1e-300)) for p in (even, mixed, unlike))
    return (-half + math.log1p(half + half**2 / 2)) / math.log(10)


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of the strings in known forms, kinds by their place in KINDS."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


SPANS = "array<struct<start: int, kind: int, end: int>>"
TESTED = "array<struct<start: int, kind: int, end: int, range: int, level: int>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    tested = pa.struct([*span, ("range", pa.int32()), ("level", pa.int32())])
    for batch in batches:
        known, others = [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            spans = known_forms(text)
            rest = []
            for m in LONG.finditer(text):
                a, b = m.span()
                if not any(s < b and a < e for s, _, e in spans):
                    level = int(-randomness(m[0]) / STEP)
                    rest.append((a, 3, b, int(np.searchsorted(LENGTH_RANGES, b - a, side="right")), level))
            known.append([dict(zip(("start", "kind", "end"), s)) for s in spans])
            others.append([dict(zip(("start", "kind", "end", "range", "level"), s)) for s in rest])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(known, pa.list_(span)), pa.array(others, pa.list_(tested))],
                                         names=["doc_id", "known", "others"])


def _least_levels(scanned: DataFrame) -> dict[int, int]:
    """For each range of lengths, the level from which strings count as finds. The driver gets
    a count for each range and level, a few hundred rows at most."""
    rows = scanned.select(F.explode("others").alias("o")).groupBy("o.range", "o.level").count().collect()
    least = {}
    for range_ in {r["range"] for r in rows}:
        levels = sorted(((r["level"], r["count"]) for r in rows if r["range"] == range_), reverse=True)
        tests, finds = sum(n for _, n in levels), 0
        for level, n in levels:
            finds += n
            if 10 ** (-level * STEP) <= FALSE_SHARE * finds / tests:
                least[range_] = level
    return least


def find_secrets(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``; other columns are ignored) with ``known``
    and ``found``: arrays of (start, kind, end) in characters, end exclusive, by start and
    kind. ``found`` holds the known forms and the random strings. Null texts have none."""
    scanned = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                     .mapInArrow(_scan, f"doc_id long, known {SPANS}, others {TESTED}"))
    passed = " or ".join(f"(o.range = {r} and o.level >= {level})" for r, level in sorted(_least_levels(scanned).items())) or "false"
    random = F.expr(f"transform(filter(others, o -> {passed}), o -> struct(o.start, o.kind, o.end))")
    return scanned.select("doc_id", F.array_sort("known").alias("known"),
                          F.array_sort(F.concat("known", random.cast(SPANS))).alias("found"))


def _written(spans: str):
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets_job(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of known forms in all documents, a digest of their spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    counts = [F.expr(f"size(filter(known, s -> s.kind = {k}))").cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(_written("known"), 256).alias("base_sha256"), _written("found").alias("spans"))
