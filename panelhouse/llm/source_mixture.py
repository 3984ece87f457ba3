"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in shuffled order, twice over, since a document may enter
the mix two times. A queued document finishes when its source has sent all its words up to
and including that document at a speed equal to the source's weight. Documents enter the mix
by finish time until the word budget is spent. So sources share the budget by weight, and
what an exhausted source leaves goes to the others by weight.

The order within a source comes from a hash of ``doc_id``, and reruns agree. Running sums are
taken within slices of that order, with each slice's start added from a table of slice
totals, so a large source is spread over many tasks. The same is done for the global order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelhouse.llm.lineage import stored

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET_SHARE = 1.5
MOST_REPEATS = 2
#: Documents in a slice of the queue order, on average.
SLICE_ROWS = 50_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def _running_sum(rows: DataFrame, value: str, group: list[str], slice_: str, order: list[str], name: str) -> DataFrame:
    """Adds the sum of ``value`` over rows of ``group`` up to each row, by slice and order.
    The rows of a slice come before those of the next, and ties count in any order."""
    within = Window.partitionBy(*group, slice_).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*group, slice_).agg(F.sum(value).alias("_total"))
              .withColumn("_start", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total"))
    summed = rows.withColumn("_within", F.sum(value).over(within))
    return (summed.join(starts, [*group, slice_]).withColumn(name, F.col("_within") + F.col("_start"))
            .drop("_within", "_start"))


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_share: float, most: int) -> DataFrame:
    """``source_key``, ``source_size``, ``weight`` and ``target`` for each source.

    Sources take ``weights`` in turn, by code point, null last. Filling all sources at a speed
    equal to their weight, each stops at ``most`` times its size. Sources are taken in the
    order in which they stop; the first that doesn't stop gives the common level.
    """
    by_name = Window.orderBy(F.col("source_key").isNull(), "source_key")
    by_stop = Window.orderBy("stops", F.col("source_key").isNull(), "source_key")
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    stopping = (sizes.withColumn("number", F.row_number().over(by_name) - 1).withColumn("weight", weight)
                .withColumn("most", F.col("source_size") * most).withColumn("stops", F.col("most") / F.col("weight"))
                .withColumn("budget", F.sum("source_size").over(everything) * budget_share)
                .withColumn("stopped", F.coalesce(F.sum("most").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                .withColumn("open", F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing)))
                .withColumn("level", (F.col("budget") - F.col("stopped")) / F.col("open")))
    first = F.min(F.when(F.col("level") <= F.col("stops"), F.struct("stops", -F.col("level")))).over(everything)
    level = -first["col2"]
    target = F.least(F.coalesce(F.col("weight") * level, F.col("most")), F.col("most")).cast("double")
    return stopping.withColumn("target", target).select("source_key", "source_size", "weight", "target")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                most: int = MOST_REPEATS) -> DataFrame:
    """Each document (``doc_id``, ``text``, ``source``; other columns are ignored) with
    ``size`` in words, its source's ``source_size`` and ``target``, ``times`` (how often the
    mix holds the document) and ``taken`` (``times`` sizes).

    Null and empty texts have size 0 and are never taken. Documents without a source form
    a source of their own. A source ends within one document of its target.
    """
    sized = stored(docs.select("doc_id", F.col("source").alias("source_key"), word_count(F.col("text")).alias("size")))
    targets = stored(source_targets(sized.groupBy("source_key").agg(F.sum("size").alias("source_size")),
                                    weights, budget_share, most))
    slices = sized.count() // SLICE_ROWS + 1
    place = F.xxhash64("doc_id", "size").alias("place")
    # Keys of the same table's groups are compared as a text that is never null.
    key = F.coalesce(F.concat(F.lit("="), F.col("source_key").cast("string")), F.lit("")).alias("key")
    queue = sized.select("doc_id", "size", key, place).withColumn("slice", F.pmod(F.shiftright("place", 20), F.lit(slices)))
    queue = _running_sum(queue, "size", ["key"], "slice", ["place", "doc_id"], "sent")
    known = targets.select(key, "source_size", "weight", "target")
    queue = stored(queue.join(known, "key").select("doc_id", "size", "place", "source_size", "weight", "target", "sent"))

    turns = F.explode(F.expr(f"sequence(0, {most - 1})"))
    copies = queue.where("size > 0").select("*", turns.alias("turn")).withColumn(
        "finish", (F.col("sent") + F.col("turn") * F.col("source_size")) / F.col("weight"))
    ordered = stored(copies.select("doc_id", "place", "turn", "size", "finish")
                     .repartitionByRange("finish", "place", "turn").withColumn("part", F.spark_partition_id()))
    ordered = _running_sum(ordered, "size", [], "part", ["finish", "place", "turn"], "mixed")
    budget = targets.agg((F.sum("source_size") * budget_share).alias("budget"))
    taken = (ordered.join(F.broadcast(budget), F.col("mixed") <= F.col("budget"))
             .groupBy("doc_id", "place").agg(F.count("*").alias("times_all")))
    # Rows that repeat doc_id and size share what was taken of them.
    same = Window.partitionBy("doc_id", "place")
    nth = F.row_number().over(same.orderBy("sent"))
    result = queue.withColumn("rows", F.count("*").over(same)).withColumn("nth", nth)
    ties = result["doc_id"].eqNullSafe(taken["doc_id"]) & (result["place"] == taken["place"])
    share = F.floor((F.col("times_all") + F.col("rows") - F.col("nth")) / F.col("rows"))
    return (result.join(taken, ties, "left").withColumn("times", F.coalesce(share, F.lit(0)).cast("long"))
            .select(result["doc_id"], "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "times"))


def mix_sources_job(spark: SparkSession, tables: str) -> DataFrame:
    """The mix of all documents."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix takes, as often as it takes them."""
    times = mix_sources(docs).where("times > 0").groupBy("doc_id").agg(F.max("times").alias("_times"))
    picked = docs.join(times.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return picked.withColumn("_turn", F.explode(F.expr("sequence(1L, _times)"))).drop("_turn", "_times", "_id")
