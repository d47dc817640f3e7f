"""Pipeline tests on a synthetic corpus, with "zorp" as a placeholder for a toxic word."""

from collections import Counter

import pytest

import corpus_pipeline
from meterhouse.llm.byte_bpe import decode_tokens
from meterhouse.llm.queries import load_corpus_tokenizer, read_table
from meterhouse.llm.steps import materialize
from tests.llm.corpus import documents, random_text, collect_tuples

PASSAGE = random_text(999, 60)


def write_corpus(spark, folder, rows):
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", "int(contains(text, 'zorp')) AS toxic").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input DataFrame followed by the output of each stage."""
    rows = [
        (n, random_text(n, 80) + " zorp" * (n >= 60), "ab"[n % 2]) for n in range(90)
    ]
    rows += [
        (100, random_text(100, 3000), "a"),
        (101, random_text(100, 3000) + " more", "b"),
        (102, random_text(1, 80), "a"),
        rows[2],
    ]
    rows += [
        (110, f"{random_text(110, 80)}:{PASSAGE}", "a"),
        (111, f"{PASSAGE};{random_text(111, 80)}", None),
    ]
    rows += [(120, None, "a"), (121, "", "a"), (None, random_text(122, 80), "b")]
    folder = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    dfs = [read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], folder)))
    return dfs


def test_all_stages_except_last_preserve_schema(outputs):
    assert all(docs.dtypes == outputs[0].dtypes for docs in outputs[:-1])


def test_each_filter_removes_only_targeted_content(outputs):
    raw, non_toxic, deduplicated, stripped = (
        Counter(collect_tuples(docs, "doc_id", "text")) for docs in outputs[:4]
    )
    assert sorted(doc_id for doc_id, _ in raw - non_toxic) == list(range(60, 90))
    assert sorted(doc_id for doc_id, _ in non_toxic - deduplicated) == [
        2,
        101,
        102,
        121,
    ]
    assert sorted(stripped - deduplicated) == [
        (110, f"{random_text(110, 80)}:"),
        (111, f";{random_text(111, 80)}"),
    ]
    assert stripped.total() == deduplicated.total()


def test_tokens_decode_to_mixed_corpus(outputs):
    stripped, mixed = (
        Counter(collect_tuples(docs, "doc_id", "text")) for docs in outputs[3:5]
    )
    assert mixed.keys() <= stripped.keys() and max(mixed.values()) == 3
    assert (
        Counter(
            collect_tuples(
                decode_tokens(outputs[5], load_corpus_tokenizer()),
                "doc_id",
                "decoded_text",
            )
        )
        == mixed
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
