"""Fill-in-the-middle texts: a model learns to write the middle from what stands around it.

A text is cut into units, a word with the white space before it, and at two places into
prefix, middle and suffix. These are put in another order behind marks. Cuts and form follow
from a hash of the document's id, so a rerun gives the same texts.

The cutting is one chain of Arrow compute functions over a batch: texts are split into lists
of units, the lists flattened with the row that each unit came from, units numbered within
their row and filtered by the part they belong to. Each part's lists are built again and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.words import in_chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"
#: A word with the white space before it. White space at a text's end is a unit of its own.
UNIT = r"([\t-\r ]*[^\t-\r ]+)"
#: A byte that no UTF-8 text holds.
CUT = b"\xff"

RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def cut_units(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The units of all ``texts`` in a row, and the number of the text that each is from."""
    marked = pc.replace_substring_regex(texts, pattern=UNIT, replacement=b"\\1" + CUT)
    lists = pc.split_pattern(marked, pattern=CUT)
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    there = pc.greater(pc.binary_length(units), 0)
    return pc.filter(units, there), pc.filter(parents, there)


def join_units(units: pa.Array, parents: pa.Array, rows: int) -> pa.Array:
    """``units`` put together again for each of ``rows`` texts; none give an empty text."""
    starts = np.searchsorted(parents.to_numpy(), np.arange(rows + 1)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts), units), b"")


def rearranged(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The texts of ``batch`` in their forms; ``h1`` to ``h4`` are each row's hash numbers."""
    rows = batch.num_rows
    texts = pc.fill_null(batch["text"].cast(pa.binary()), b"")
    units, parents = cut_units(texts)
    first = np.searchsorted(parents.to_numpy(), np.arange(rows + 1))
    n = pa.array(np.diff(first))
    h1, h2, h3, h4 = (batch[f"h{i}"].to_numpy() for i in range(1, 5))
    one, other = h1 % (n.to_numpy() + 1), h2 % (n.to_numpy() + 1)

    ordinal = pc.subtract(pa.array(np.arange(len(units))), pc.take(pa.array(first), parents))
    in_prefix = pc.less(ordinal, pc.take(pa.array(np.minimum(one, other)), parents))
    in_suffix = pc.greater_equal(ordinal, pc.take(pa.array(np.maximum(one, other)), parents))
    prefix, middle, suffix = (
        join_units(pc.filter(units, part), pc.filter(parents, part), rows)
        for part in (in_prefix, pc.invert(pc.or_(in_prefix, in_suffix)), in_suffix))

    plain = pc.or_(pc.or_(pc.equal(n, 0), pc.match_substring_regex(texts, pattern=ANY_MARK)), pa.array(h3 % 100 >= 50))
    suffix_first = pa.array(h4 % 100 < 80)
    p, s, m = (pa.scalar(mark.encode()) for mark in (PREFIX, SUFFIX, MIDDLE))
    output = pc.if_else(suffix_first, pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, b""),
                        pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, b""))

    def characters(part: pa.Array) -> pa.Array:
        return pc.if_else(plain, None, pc.utf8_length(part.cast(pa.string())).cast(pa.int64()))

    return pa.record_batch({
        "doc_id": batch["doc_id"], "n": n,
        "form": pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
        "prefix_chars": characters(prefix), "middle_chars": characters(middle),
        "output": pc.if_else(plain, texts, output).cast(pa.string())})


def fill_in_middle(docs: DataFrame, seed: str = "42") -> DataFrame:
    """A row for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Half of the texts stay ``plain``, their lengths null. So do empty and null texts, and those
    that hold one of the marks. Of the others, four in five are ``spm`` (suffix, prefix,
    middle) and one is ``psm`` (prefix, suffix, middle). Texts are taken whole, however long.
    Repeated rows give equal results, and a null ``doc_id`` counts as empty text in the hash.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *numbers)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(rearranged, in_chunks(batches, "text"))

    return rows.mapInArrow(each, RESULT)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    first, second, middle = (F.get(F.split(output, ANY_MARK, -1), i) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(output))


def fill_in_middle_job(spark: SparkSession, tables: str) -> DataFrame:
    """The form of every document, with digests of its output and of the text read back from it."""
    made = fill_in_middle(spark.read.parquet(f"{tables}/documents.parquet"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
