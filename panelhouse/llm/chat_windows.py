"""Conversations as training windows of limited length.

A conversation's turns are laid end to end and cut into stripes of equal length by running sums
of their tokens. The turns within a stripe are the targets of one window, and a turn that
crosses a stripe's end has a window of its own. Each window repeats the system turn and the last
turns before it, as far as ``history`` tokens and the budget go. Only the assistant's turns
count for the loss, each in the one window where it is a target.

A turn is written as ``<s>role``, a line break, its text and ``</s>``. Inside roles and texts
``<`` and the escape character are escaped, so nothing that a turn says can look like a mark.
Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET, HISTORY = 512, 96
WORD = r"[^\x20\x09-\x0D]+"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\e")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\e"), F.lit("\\"))


def chat_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """The windows of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; other columns are
    ignored): ``conv_id``, ``window`` from 1, ``formatted``, ``repeated`` (turns at its start
    that are no targets) and ``loss`` (start, from 1, and length of the text under the loss).

    The opening system turn is in every window. Tokens are words and a turn's two marks. A
    window holds at most ``budget`` tokens, all repeated turns included. Only a turn that is too
    long for that beside the system turn exceeds it, and its window repeats nothing else.
    Null roles and texts count as empty. Turns with equal numbers are ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.withColumn("seq", F.row_number().over(order))
    opening = (F.col("seq") == 1) & (F.col("role") == "system")
    tokens = F.regexp_count("text", F.lit(WORD)) + 2
    whole = Window.partitionBy("conv_id")
    rows = rows.withColumn("opening", opening).withColumn("tokens", tokens)
    rows = rows.withColumn("room", budget - F.coalesce(F.max(F.when(F.col("opening"), F.col("tokens"))).over(whole), F.lit(0)))
    rows = rows.withColumn("tokens", F.when(F.col("opening"), 0).otherwise(F.col("tokens")))
    rows = rows.withColumn("upto", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("since", F.col("upto") - F.col("tokens"))
    # A long system turn leaves less room, which history gives up first.
    stripe = F.greatest(F.col("room") - history, F.floor(F.col("room") / 2), F.lit(1))
    first, final = F.floor(F.col("since") / stripe), F.floor((F.col("upto") - 1) / stripe)
    rows = rows.withColumn("part", 2 * first + (final > first).cast("int"))
    # The system turn is a target beside the turn that follows it.
    rows = rows.withColumn("part", F.when(F.col("opening"), F.coalesce(F.lead("part").over(order), F.lit(0))).otherwise(F.col("part")))
    rows = rows.withColumn("window", F.dense_rank().over(whole.orderBy("part")))
    rows = rows.withColumn("last", F.max("window").over(whole))

    # The windows that may hold a turn: its own, and later ones that begin within its reach.
    reach = F.max("window").over(whole.orderBy("since").rangeBetween(0, history))
    until = F.when(F.col("opening"), F.col("last")).otherwise(reach)
    text = escape(F.col("text"))
    head = F.concat(F.lit("<s>"), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    rows = rows.withColumn("until", until)
    placed = rows.select("conv_id", "seq", "role", "opening", "since", "upto", "room", F.col("window").alias("own"), head.alias("head"),
                         text.alias("body"), F.explode(F.sequence("window", "until")).alias("window"))
    placed = placed.withColumn("target", F.col("own") == F.col("window"))
    closes = F.max(F.when(F.col("target"), F.col("upto"))).over(Window.partitionBy("conv_id", "window"))
    placed = placed.withColumn("closes", closes).where(F.col("target") | F.col("opening") | (F.col("closes") - F.col("since") <= F.col("room")))
    placed = placed.withColumn("piece", F.concat("head", "body", F.lit("</s>")))
    before = Window.partitionBy("conv_id", "window").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("piece")).over(before), F.lit(0)) + F.char_length("head") + 1
    placed = placed.withColumn("start", start)
    span = F.struct(F.col("start").cast("int").alias("start"), F.char_length("body").alias("length"))
    grouped = placed.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("seq", "piece"))).alias("pieces"),
        F.sum((~F.col("target")).cast("int")).alias("repeated"),
        F.array_sort(F.collect_list(F.when(F.col("target") & (F.col("role") == "assistant"), span))).alias("loss"))
    return grouped.select("conv_id", "window", F.array_join("pieces.piece", "").alias("formatted"), "repeated", "loss")


def read_windows(windows: DataFrame) -> DataFrame:
    """What ``chat_windows`` wrote, as far as it can be read from ``formatted``: for each
    ``conv_id`` and ``window`` the target ``turns`` (role and text), and ``learned``, the texts
    under the loss."""
    parts = F.split("formatted", "</s>")
    parts = F.slice(parts, F.col("repeated") + 1, F.size(parts) - 1 - F.col("repeated"))

    def turn(part: Column) -> Column:
        # A turn's mark takes three characters.
        cut = F.locate("\n", part)
        role = F.replace(part.substr(F.lit(4), cut - 4), F.lit("\\n"), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(part.substr(cut + 1, F.char_length(part))).alias("text"))

    learned = F.transform("loss", lambda s: unescape(F.col("formatted").substr(s["start"], s["length"])))
    return windows.select("conv_id", "window", F.transform(parts, turn).alias("turns"), learned.alias("learned"),
                          F.char_length("formatted").alias("chars"))


def window_digests(turns: DataFrame) -> DataFrame:
    """For each conversation, what its windows give when read back: ``n_turns``, SHA-256
    digests of all turns and of all text under the loss, ``loss_chars`` and
    ``formatted_chars``."""
    read = read_windows(chat_windows(turns))
    ordered = F.array_sort(F.collect_list(F.struct("window", "turns", "learned")))
    whole = read.groupBy("conv_id").agg(ordered.alias("windows"), F.sum("chars").cast("long").alias("formatted_chars"))
    said = F.flatten("windows.turns")
    lines = F.transform(said, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.flatten("windows.learned"), "")
    return whole.select("conv_id", F.size(said).cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
