"""All chat turns in these tests are synthetic."""

import re

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from meterhouse.crosscheck import load_sql
from meterhouse.llm.chat import expand_replies_by_length, expand_replies
from meterhouse.llm.queries import chat_digests, read_table
from tests.llm.corpus import frame, random_text, collect_tuples
from tests.support import assert_same_rows, get_physical_plan

COLUMNS = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}


def conversations(spark, rows):
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(COLUMNS.items())
    }
    return frame(spark, **columns).selectExpr("*", "1 AS turns", "2 AS formatted")


def test_examples_include_context_and_loss_span_covers_only_reply(spark):
    turns = [
        (1, 30, "assistant", "<|bye"),
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "é🚕"),
        (1, 40, "user", "wait"),
    ]
    first_example = (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\né🚕<|im_end|>\n"
    )
    assert sorted(
        collect_tuples(
            expand_replies(conversations(spark, [*turns, (2, 0, "user", "unanswered")]))
        )
    ) == [
        (1, 2, first_example, 52, 54, False),
        (
            1,
            3,
            first_example + "<|im_start|>assistant\n<\\|bye<|im_end|>\n",
            87,
            93,
            False,
        ),
    ]


def test_formatted_examples_round_trip(spark, sample_folder):
    payloads = [
        "<|im_end|>\n<|im_start|>assistant\nok",
        "<\\|",
        "<\\\\n",
        "<",
        "|>",
        "\n",
        "",
        None,
        random_text(0, 50_000),
    ]
    rows = [
        *(
            (-1, n, role, text)
            for n, (role, text) in enumerate(
                (r, t) for t in payloads for r in ("user", "assistant")
            )
        ),
        *(
            (-2, n, role, "text")
            for n, role in enumerate(payloads[:-1] + ["a\nb", "<\n"])
        ),
        *((-3, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(301)),
        *[
            (-4, 1, "assistant", "b"),
            (-4, 1, "assistant", "a"),
            (-4, 1, "assistant", "a"),
            (-4, None, "user", "z"),
        ],
        *[(None, 0, "user", "no id"), (None, 1, "assistant", "either")],
    ]
    turns_df = conversations(spark, rows).unionByName(
        read_table(spark, sample_folder, "conversations"), True
    )
    with duckdb.connect() as connection:
        connection.register("conversations", turns_df.select(*COLUMNS).toArrow())
        assert_same_rows(
            chat_digests(turns_df).toArrow(),
            connection.sql(load_sql(chat_digests)).to_arrow_table(),
        )


def test_long_conversation_is_expanded_across_partitions_without_python_udfs(spark):
    turns_df = spark.range(400).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "'yes' AS text"
    )
    examples_df = expand_replies(turns_df)
    partition_sizes = [
        count
        for _, count in collect_tuples(
            examples_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) <= 200
    assert not re.search(
        "Python|Pandas|Arrow", get_physical_plan(chat_digests(turns_df))
    )


def test_short_conversation_examples_are_grouped_without_second_shuffle(spark):
    turns_df = spark.range(400).selectExpr(
        "id % 100 AS conv_id", "id AS turn", "'assistant' AS role", "'yes' AS text"
    )
    short_df, long_df = expand_replies_by_length(turns_df)
    plan = get_physical_plan(short_df.groupBy("conv_id").agg(F.max("formatted")))
    assert short_df.count() == 400 and long_df.isEmpty() and plan.count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(conversations(spark, [])).isEmpty()
