"""Exact duplicates of texts, with a Bloom filter that spares most rows the shuffle.

Two texts are equal if they are identical after A-Z are lower-cased. The first pass over the
texts builds a Bloom filter of the hashes that occur more than once; it sends around a short
mark for each hash. The second pass asks the filter: rows with a hash that it lacks are
unique and pass straight through, and only the others are shuffled and compared.

Only SQL functions are used. The filter's size is bounded (see ``membership``). A filter
that is too small for the data lets more rows through to the comparison and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.lineage import stored
from panelhouse.llm.membership import build_filter, maybe_in

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is; null becomes empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _coarse(text: Column) -> Column:
    """A key that equal texts share, and that is cheap to make."""
    return F.lower(F.coalesce(text.cast("string"), F.lit("")))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """A row for each row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id``, ``keep_id`` (the largest ``doc_id`` with this text), ``group_size``,
    ``kept`` and ``text_sha256`` of the lower-cased text.

    Null texts count as empty. Of rows that repeat both the text and the ``doc_id`` of the
    row that stays, one is kept. A null ``doc_id`` is smaller than any other.
    """
    repeated = build_filter(docs, _coarse(docs["text"]), repeated=True)
    marked = stored(maybe_in(docs.select("doc_id", "text"), _coarse(F.col("text")), repeated, "maybe")
                    .select("doc_id", F.sha2(lower_ascii(F.col("text")), 256).alias("text_sha256"), "maybe"))
    unique = marked.where("not maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    compared = marked.where("maybe").drop("maybe")
    # Stored groups can be joined with the rows of a large group in several tasks.
    groups = stored(compared.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    # Numbers rows that repeat text and doc_id; a group of copies is spread by its ids.
    same = F.expr("row_number() over (partition by text_sha256, doc_id order by doc_id)")
    copies = compared.withColumn("nth", same).join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"), "text_sha256")
    return unique.unionByName(copies)


def exact_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of equal texts in the whole table of documents."""
    return exact_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one whole row for each text, that of the largest ``doc_id``.

    Rows that the filter lacks pass straight through. Copies are reduced to one row within
    each task before they are shuffled.
    """
    repeated = build_filter(docs, _coarse(docs["text"]), repeated=True)
    marked = maybe_in(docs, _coarse(F.col("text")), repeated, "_maybe")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    largest = (marked.where("_maybe").groupBy(F.sha2(lower_ascii(F.col("text")), 256).alias("_sha"))
               .agg(F.max_by(row, F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("_row")).select("_row.*"))
    return marked.where("not _maybe").drop("_maybe").unionByName(largest)
