r"""Conversations as prefix-target training examples, with built-in functions only.

A turn is written ``<|im_start|>role``, a line feed, ``text<|im_end|>`` and another line feed. Inside
roles and texts, ``<|`` becomes ``<\|`` and ``<\`` becomes ``<\\``, so no content can pass for a marker.
A line feed in a role becomes ``<\n``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.session import shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    return _replace(_replace(text, "<\\", "<\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    return _replace(text, "<\\", "<")


def expand_replies(
    turns: DataFrame,
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
    examples_per_task: int = 32,
) -> DataFrame:
    """One example per reply in the rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example has ``conv_id``, ``n_turns``, the ``formatted`` text of all turns up to its reply, and
    ``loss_start`` and ``loss_end``: the code points, from 0 and without the end, of that reply's text
    alone. ``is_last`` says that it holds the whole conversation. With ``keep_unanswered``, turns after
    the last reply close one more example with an empty mask.

    Rows are ordered by ``turn``, nulls last, then by role and text. Repeated rows are separate turns.
    Null roles and texts count as empty, long texts are kept whole, and rows without a ``conv_id`` are
    one conversation. Other columns are ignored, and no rows give no rows.

    A conversation is gathered into one row, which is as large as its own last example. All its
    examples together grow with the square of its length, so those of a long one are spread over tasks.
    """
    short, long = expand_replies_by_length(
        turns, reply_role, keep_unanswered, examples_per_task
    )
    return short.unionByName(long)


def expand_replies_by_length(
    turns: DataFrame,
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
    examples_per_task: int = 32,
) -> tuple[DataFrame, DataFrame]:
    """The rows of ``expand_replies`` in two parts: for the conversations that one task expands, and for the others.

    The first part is still partitioned by ``conv_id``, so grouping it by conversation moves no text.
    """
    conversations = _aggregate_conversations(turns, reply_role, keep_unanswered)
    tasks = shuffle_partitions(turns.sparkSession)
    shares = F.least(F.ceil(F.size("targets") / examples_per_task), F.lit(tasks))
    spread = (
        conversations.filter(shares > 1)
        .select(
            "*",
            shares.alias("shares"),
            F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"),
        )
        .repartition(tasks)
        .selectExpr(
            "conv_id",
            "written",
            "filter(targets, (target, place) -> place % shares = share) AS targets",
        )
    )
    return _build_examples(conversations.filter(shares <= 1)), _build_examples(spread)


def _build_examples(conversations: DataFrame) -> DataFrame:
    return (
        conversations.select("conv_id", "written", F.inline("targets"))
        .withColumn(
            "formatted", F.array_join(F.slice("written", 1, F.col("n_turns")), "")
        )
        .withColumn("loss_end", F.length("formatted") - len(TURN_END))
        .selectExpr(
            *(
                "conv_id",
                "n_turns",
                "formatted",
                "loss_end - loss_chars AS loss_start",
                "loss_end",
            ),
            "n_turns = size(written) AS is_last",
        )
    )


def _aggregate_conversations(
    turns: DataFrame, reply_role: str, keep_unanswered: bool
) -> DataFrame:
    """Per conversation its ``written`` turns, and as ``targets`` where each example ends and what it trains on."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    in_order = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn").alias("last"), "turn", role, text))
    )

    def written(turn: Column) -> Column:
        name = _replace(escape(turn["role"]), "\n", "<\\n")
        return F.concat(
            F.lit(TURN_START), name, F.lit("\n"), escape(turn["text"]), F.lit(TURN_END)
        )

    def target(turn: Column, place: Column) -> Column:
        is_reply = turn["role"] == reply_role
        loss_chars = F.when(is_reply, F.length(escape(turn["text"]))).otherwise(0)
        closes = is_reply | (F.lit(keep_unanswered) & (place + 1 == F.size("turns")))
        return F.when(
            closes,
            F.struct((place + 1).alias("n_turns"), loss_chars.alias("loss_chars")),
        )

    return (
        turns.groupBy("conv_id")
        .agg(in_order.alias("turns"))
        .select(
            "conv_id",
            F.transform("turns", written).alias("written"),
            F.array_compact(F.transform("turns", target)).alias("targets"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of an example, as they were before formatting."""

    def turn(written: Column) -> Column:
        name = F.substring_index(written, "\n", 1)
        role = _replace(F.substr(name, F.lit(len(TURN_START) + 1)), "<\\n", "\n")
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substr(written, F.length(name) + 2)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), turn
    )


def extract_target_text() -> Column:
    """The text under an example's loss mask, as it was before formatting."""
    return unescape(F.expr("substr(formatted, loss_start + 1, loss_end - loss_start)"))


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
