"""Write conversations in a training format, and read them back.

    <|im_start|>user
    first text<|im_next|>second text of the same speaker<|im_end|>

Neighbouring turns of one role share a block. Texts may hold the format's own marks, or those of other
common formats: such a string gets a backslash after its first character (one more if it has some), which
takes away its meaning and is undone on reading. Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
_AFTER = r"\|im_start\|>|\|im_next\|>|\|im_end\|>|/?s>|/?INST\]|/?SYS>>"


def escape(text: Column) -> Column:
    """Take the meaning from control strings."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_AFTER})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_AFTER})", "$1$2")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted and loss_spans.

    `turns` has conv_id, turn, role and text. Rows are ordered by turn, ties by role and text; repeated rows
    stay. Null roles and texts count as empty, line breaks in a role as blanks. `loss_spans` holds
    (start, length) in code points, start from 1, of the assistant's texts as they stand in `formatted`.
    Turns without conv_id form a conversation of their own.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn",
            escape(F.translate(F.coalesce("role", F.lit("")), "\n", " ")).alias("role"),
            escape(F.coalesce("text", F.lit(""))).alias("text"),
        ).alias("t"),
    )
    sorted_turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    # What stands before each text: the mark between texts of one role, or the end of a block and a new start.
    led = sorted_turns.withColumn(
        "turns",
        F.transform(
            "turns",
            lambda t, i: F.struct(
                t["role"].alias("role"),
                t["text"].alias("text"),
                F.when((i > 0) & (F.get("turns", i - 1)["role"] == t["role"]), F.lit(NEXT))
                .otherwise(F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(START), t["role"], F.lit("\n")))
                .alias("lead"),
            ),
        ),
    )
    formatted = F.concat(F.array_join(F.transform("turns", lambda t: F.concat(t["lead"], t["text"])), ""), F.lit(END))
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(1).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + F.length(t["lead"]) + F.length(t["text"])).alias("at"),
            F.when(
                t["role"] == "assistant",
                F.concat(done["spans"], F.array(F.struct((done["at"] + F.length(t["lead"])).alias("start"), F.length(t["text"]).alias("length")))),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return led.select("conv_id", formatted.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")
    return F.flatten(
        F.transform(
            blocks,
            lambda b: F.transform(
                F.split(F.substring(b, F.length(F.substring_index(b, "\n", 1)) + 2, F.length(b)), r"<\|im_next\|>"),
                lambda t: F.struct(
                    unescape(F.substring(F.substring_index(b, "\n", 1), len(START) + 1, F.length(b))).alias("role"), unescape(t).alias("text")
                ),
            ),
        )
    )


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format `turns` and describe each conversation by what can be read back from the result.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break per turn), loss_chars and
    loss_sha256 (the text under the loss mask) and formatted_chars.
    """
    done = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "loss", loss_text(F.col("formatted"), F.col("loss_spans"))
    )
    line = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(line, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
