"""Conversations as training text, one example for every reply.

Each assistant turn becomes an example of its own: all turns before it are the
context, and only the reply is trained on. A turn is written as
``<s>role<m>text</s>``. A control string inside a role or text gets a ``^`` after
its ``<``, which :func:`unescaped` takes out again, so texts may hold anything.

Turns that no reply follows still appear, in a last example without a target.
Null texts and roles are empty. Turns of one number are ordered by role and
text; repeated rows stay. Rows without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verba.llm.expressions import let

START, MIDDLE, END = "<s>", "<m>", "</s>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\^*(?:/s|s|m)>)", r"<^$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\^(\^*(?:/s|s|m)>)", r"<$1")


def training_examples(turns: DataFrame) -> DataFrame:
    """One row per example: ``conv_id, example, text, loss_start, loss_chars, last``.

    ``text`` is the context with the reply; the loss mask covers ``loss_chars``
    characters from ``loss_start`` (from 0). ``last`` marks the example that holds
    the whole conversation.
    """
    blank = F.lit("")
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")
                )
            )
        ).alias("turns")
    )
    written = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(START), escaped(t["role"]), F.lit(MIDDLE)).alias("head"),
            escaped(t["text"]).alias("body"),
            (t["role"] == "assistant").alias("reply"),
        ),
    )
    replies = F.filter(
        F.sequence(F.lit(1), F.size("written")),
        lambda i: F.get("written", i - 1)["reply"] | (i == F.size("written")),
    )
    target = F.get("written", F.col("upto") - 1)
    context = F.array_join(
        F.transform(
            F.slice("written", F.lit(1), F.col("upto") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END))
        ),
        "",
    )
    return (
        conversations.select("conv_id", written.alias("written"))
        .select("conv_id", "written", F.posexplode(replies).alias("example", "upto"))
        .select("conv_id", "example", target.alias("t"), context.alias("context"), (F.col("upto") == F.size("written")).alias("last"))
        .select(
            "conv_id",
            "example",
            F.concat("context", "t.head", "t.body", F.lit(END)).alias("text"),
            F.length(F.concat("context", "t.head")).alias("loss_start"),
            F.when(F.col("t.reply"), F.length("t.body")).otherwise(0).alias("loss_chars"),
            "last",
        )
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    turns = F.filter(F.split(text, END), lambda t: t != "")
    return F.transform(
        turns,
        lambda t: let(
            F.split(F.substring(t, len(START) + 1, F.length(t)), MIDDLE),
            lambda parts: F.struct(unescaped(F.get(parts, F.lit(0))).alias("role"), unescaped(F.get(parts, F.lit(1))).alias("text")),
        ),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, its turns and its trained text as read from the examples."""
    reply = unescaped(F.expr("substring(text, loss_start + 1, loss_chars)"))
    found = examples.groupBy("conv_id").agg(
        F.max(F.when(F.col("last"), F.col("text"))).alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", reply.alias("reply")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    turns = read_turns(F.col("whole"))
    trained = F.array_join(F.transform("replies", lambda r: r["reply"]), "")
    return found.select(
        "conv_id", turns.alias("turns"), trained.alias("trained"), "formatted_chars"
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256
        ).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"),
    )
