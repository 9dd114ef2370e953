"""Training examples from conversations, one for every assistant turn.

Prefix-target expansion: each assistant turn becomes an example of its own,
with all preceding turns as context and only that reply trainable. Everything
here is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Control strings of common chat templates: <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>> and all that start with <|.
CONTROL = r"(/?s>|/?INST\]|</?SYS>>|\|)"


def escape(text: Column) -> Column:
    """Break every control string by a backslash after its first character.

    Where backslashes already stand there, one more is added, so
    :func:`unescape` restores any text.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", r"$1$2$3")


def expand_replies(turns: DataFrame) -> DataFrame:
    """One example per assistant turn of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, example (the place of its last turn, from 1), text,
    loss_start and loss_chars: the part of ``text``, in characters from 0,
    that is trained on. Context and reply together are ``text``. Turns after
    the last reply come in a closing example with nothing to train on, so that
    a conversation can always be restored.

    Null roles and texts count as empty. Turns are taken in the order of turn,
    role and text, nulls first; repeated rows are repeated turns. Rows without
    a conv_id form one conversation. Other columns are ignored.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        ).alias("row"),
    )
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    talks = talks.select(
        "conv_id",
        F.transform("rows", lambda r: r["role"] == "assistant").alias("replies"),
        F.transform(
            "rows", lambda r: F.concat(F.lit(TURN_START), escape(r["role"]), F.lit(ROLE_END), escape(r["text"]), F.lit(TURN_END))
        ).alias("shown"),
    )
    places = F.filter(
        F.sequence(F.lit(1), F.size("shown")),
        lambda k: F.element_at("replies", k) | (k == F.size("shown")),
    )
    examples = talks.select("conv_id", "replies", "shown", F.explode(places).alias("example"))
    reply_start = len(TURN_START) + len("assistant") + len(ROLE_END)
    target = F.element_at("shown", F.col("example"))
    loss = F.when(
        F.element_at("replies", F.col("example")), F.length(target) - F.lit(reply_start + len(TURN_END))
    ).otherwise(0)
    return examples.select(
        "conv_id", "example", F.array_join(F.slice("shown", 1, F.col("example")), "").alias("text"), loss.alias("loss_chars")
    ).select(
        "conv_id",
        "example",
        "text",
        (F.length("text") - len(TURN_END) - F.col("loss_chars")).alias("loss_start"),
        "loss_chars",
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text: an array of role and text, as they were before formatting."""
    pieces = F.filter(F.split(text, TURN_END.replace("|", r"\|"), -1), lambda p: p != "")
    body = lambda p: F.substring_index(p, TURN_START, -1)
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescape(F.substring_index(body(p), ROLE_END, 1)).alias("role"),
            unescape(F.substring_index(body(p), ROLE_END, -1)).alias("text"),
        ),
    )


def read_conversations(examples: DataFrame) -> DataFrame:
    """Each conversation restored from its examples: conv_id, turns, trained_text, formatted_chars.

    ``trained_text`` is all text under the loss mask, in order.
    """
    loss = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")))
    talks = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"),
        F.sort_array(F.collect_list(F.struct("example", loss.alias("loss")))).alias("losses"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    return talks.select(
        "conv_id",
        read_turns(F.col("longest")).alias("turns"),
        F.array_join(F.transform("losses", lambda x: x["loss"]), "").alias("trained_text"),
        "formatted_chars",
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the formatted examples hold of each conversation, as lengths and SHA-256 digests."""
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(examples).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("trained_text").cast("long").alias("loss_chars"),
        F.sha2("trained_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
