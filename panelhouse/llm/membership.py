"""A blocked Bloom filter as a small table, built and read with SQL functions only.

The filter has ``words`` 64-bit words. A key sets up to three bits of the one word that its
hash chooses. The table has a row for each word in use, so its size is bounded by ``words``
whatever the number of keys, which is what allows it to be broadcast. More keys only mean
more false positives: callers check the rows that the filter lets through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2^20 words take about 40 MB of an executor's memory when all are in use.
WORDS = 1 << 20


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(1)), F.lit(words))


def _mask(key: Column) -> Column:
    bits = F.xxhash64(key, F.lit(2))
    one = F.lit(1).cast("long")

    def bit(shift: int) -> Column:
        return F.call_function("shiftleft", one, F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(63)).cast("int"))

    return bit(0).bitwiseOR(bit(6)).bitwiseOR(bit(12))


def build_filter(keys: DataFrame, key: Column, repeated: bool = False, words: int = WORDS) -> DataFrame:
    """The filter of ``key`` over ``keys``; with ``repeated``, of keys that occur in at
    least two rows (and perhaps a few others)."""
    marks = keys.select(_word(key, words).alias("_word"), _mask(key).alias("_mask")).groupBy("_word", "_mask")
    marks = marks.count().where("count > 1") if repeated else marks.agg(F.lit(1))
    return marks.groupBy("_word").agg(F.bit_or("_mask").alias("_bits"))


def maybe_in(rows: DataFrame, key: Column, found: DataFrame, name: str, words: int = WORDS) -> DataFrame:
    """``rows`` with a boolean column ``name``: false means that the filter lacks ``key``."""
    probe = rows.withColumn("_at", _word(key, words)).withColumn("_need", _mask(key))
    hit = F.col("_bits").isNotNull() & (F.col("_bits").bitwiseAND(F.col("_need")) == F.col("_need"))
    return (probe.join(F.broadcast(found), probe["_at"] == found["_word"], "left")
            .withColumn(name, F.coalesce(hit, F.lit(False))).drop("_at", "_need", "_word", "_bits"))
