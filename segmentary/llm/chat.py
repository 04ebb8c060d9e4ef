"""Chat formatting in windows of a token budget.

A conversation is cut into spans of whole turns by the prefix sums of its
turns' tokens. Every window repeats the system turn and the last turns of the
span before it, as far as a history budget goes, and then holds its own span.
Only assistant texts of the own span are under the loss mask, so each one is
trained on exactly once.

A turn reads ``<|role|>text<|end|>`` and a line feed. Texts and roles may hold
these control strings: a backslash starts an escape, and ``<|`` and ``|>`` never
appear inside an escaped text, so formatting is reversible.

Everything runs inside Spark's own expressions. Turns meet only in the prefix
sums, which Spark sorts and spills, and in windows bounded by the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 1024
HISTORY = 128
END = "<|end|>\n"

# Backslash first when escaping and last when reading back.
ESCAPES = (("\\", "\\b"), ("<|", "\\l|"), ("|>", "\\p>"))
UNESCAPES = (("\\l", "<"), ("\\p", "|"), ("\\b", "\\"))


def _replace(text: Column, pairs: tuple) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape(text: Column) -> Column:
    return _replace(text, ESCAPES)


def unescape(text: Column) -> Column:
    return _replace(text, UNESCAPES)


def token_count(text: Column) -> Column:
    """Words and punctuation marks: a stand-in for a tokenizer's count."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"))


def chat_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as training windows.

    Returns conv_id, window (from 0), text, n_context (turns at the front that
    an earlier window holds already) and loss, an array of (start, length) in
    code points. A NULL role or text counts as empty, a NULL turn comes first,
    repeated rows stay repeated, and other columns are ignored. A turn longer
    than the budget gets a window of its own and stays whole.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("tokens", token_count(F.col("text")).cast("bigint"))
        .withColumn("at", F.row_number().over(in_order))
        .withColumn("system", (F.col("at") == 1) & (F.col("role") == "system"))
        .withColumn("opening", F.first(F.when(F.col("system"), F.struct("role", "text", "tokens"))).over(before))
        .withColumn("end", F.sum(F.when(F.col("system"), 0).otherwise(F.col("tokens"))).over(before))
    )
    # A turn that crosses a multiple of the room stands alone, so that no span exceeds it.
    room = F.greatest(F.lit(budget - history) - F.coalesce(F.col("opening.tokens"), F.lit(0)), F.lit(1))
    first = F.floor((F.col("end") - F.col("tokens")) / room)
    last = F.floor(F.greatest(F.col("end") - 1, F.col("end") - F.col("tokens")) / room)
    spans = (
        rows.withColumn("cut", F.when(F.col("system"), F.lit(0)).otherwise(2 * first + F.when(last > first, 1).otherwise(0)))
        .withColumn("new", F.when(F.col("cut") != F.lag("cut", 1, 0).over(in_order), 1).otherwise(0))
        .withColumn("window", F.sum("new").over(before))
        .withColumn("span_end", F.max("end").over(Window.partitionBy("conv_id", "window")))
        .withColumn("last_window", F.max("window").over(Window.partitionBy("conv_id")))
    )
    repeats = (~F.col("system") & (F.col("span_end") - F.col("end") + F.col("tokens") <= history)
               & (F.col("window") < F.col("last_window")))
    uses = spans.select(
        "conv_id", "opening", "at", "role", "text", "system",
        F.explode(F.when(repeats, F.array("window", F.col("window") + 1)).otherwise(F.array("window"))).alias("use"),
        "window")
    piece = F.struct(
        "at", (F.col("use") > F.col("window")).alias("context"),
        F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>")).alias("head"),
        escape(F.col("text")).alias("text"), (F.col("role") == "assistant").alias("trained"))
    grouped = uses.groupBy("conv_id", F.col("use").alias("window")).agg(
        F.first("opening", ignorenulls=True).alias("opening"),
        F.array_sort(F.collect_list(F.when(~F.col("system"), piece))).alias("turns"))
    opening = F.when(F.col("opening").isNull(), F.slice("turns", 1, 0)).otherwise(F.array(F.struct(
        F.lit(0).alias("at"), (F.col("window") > 0).alias("context"),
        F.concat(F.lit("<|"), escape(F.col("opening.role")), F.lit("|>")).alias("head"),
        escape(F.col("opening.text")).alias("text"), F.lit(False).alias("trained"))))
    placed = grouped.withColumn("turns", F.concat(opening, "turns")).withColumn("marks", F.aggregate(
        "turns",
        F.struct(F.lit(1).cast("bigint").alias("at"),
                 F.array().cast("array<struct<start:bigint,length:bigint>>").alias("loss")),
        lambda a, x: F.struct(
            (a["at"] + F.length(x["head"]) + F.length(x["text"]) + len(END)).alias("at"),
            F.when(x["trained"] & ~x["context"], F.array_append(a["loss"], F.struct(
                (a["at"] + F.length(x["head"])).alias("start"), F.length(x["text"]).cast("bigint").alias("length"))))
            .otherwise(a["loss"]).alias("loss"))))
    return placed.select(
        "conv_id", "window",
        F.array_join(F.transform("turns", lambda x: F.concat(x["head"], x["text"], F.lit(END))), "").alias("text"),
        F.size(F.filter("turns", lambda x: x["context"])).alias("n_context"),
        F.col("marks.loss").alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: per window the new turns (role, text) and the texts under the loss mask."""
    parts = F.split("text", r"<\|end\|>\n")
    turns = F.transform(
        F.slice(parts, F.col("n_context") + 1, F.size(parts) - 1 - F.col("n_context")),
        lambda x: F.struct(
            unescape(F.substr(x, F.lit(3), F.position(F.lit("|>"), x) - 3)).alias("role"),
            unescape(F.substr(x, F.position(F.lit("|>"), x) + 2)).alias("text")))
    loss = F.transform("loss", lambda s: unescape(F.substr(F.col("text"), s["start"], s["length"])))
    return windows.select("conv_id", "window", F.length("text").alias("formatted_chars"),
                          turns.alias("turns"), loss.alias("trained"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, read the windows back and digest what each conversation holds."""
    read = read_windows(chat_windows(turns))
    whole = read.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("window", "turns", "trained"))).alias("all"),
        F.sum("formatted_chars").alias("formatted_chars"))
    turns_read = F.flatten(F.col("all.turns"))
    trained = F.array_join(F.flatten(F.col("all.trained")), "")
    lines = F.array_join(F.transform(turns_read, lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id", F.size(turns_read).cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length(trained).cast("bigint").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("bigint").alias("formatted_chars"),
        F.size("all").cast("bigint").alias("n_windows"))
