import base64
import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from meterhouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_tokens,
    encode_texts,
    load_tokenizer,
)
from meterhouse.llm.queries import RANK_FILE, token_digests
from tests.llm.corpus import documents, frame, random_text, collect_tuples
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"], RANK_FILE)


@pytest.fixture(scope="module")
def tokenizer(rank_file):
    return load_tokenizer(rank_file)


@pytest.fixture(scope="module")
def other_library(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_ids_and_offsets_match_full_text_encoding_and_round_trip(
    spark, tokenizer, other_library
):
    rng = random.Random(0)
    fragments = [
        *"    \n\n\t\r\x0b\x1c\x85\u00a0\u3000\0aZé日🚕1٣!'",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    texts = [None, "", " ", random_text(0, 50_000), "x" * 5000, "same", "same"]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    encoded_df = encode_texts(
        documents(spark, [(None, text) for text in texts]),
        tokenizer,
        ["text", "token_ids"],
    )

    rows = decode_tokens(
        encoded_df.selectExpr("*", "token_ids AS ids"), tokenizer
    ).collect()

    assert len(rows) == len(texts)
    for row in rows:
        text = row.text or ""
        assert row.ids == other_library.encode_ordinary(text), repr(text)
        assert (
            list(zip(row.token_starts, row.token_ends))
            == tokenizer.encode(text).offsets
        ), repr(text)
        assert (row.decoded_text, bytes(row.decoded_bytes)) == (text, text.encode())


def test_partial_characters_and_unknown_ids_decode_to_replacement_character(
    spark, tokenizer, other_library
):
    emoji_ids = other_library.encode_ordinary("🚕")
    ids = pa.array(
        [emoji_ids[:-1], [64, None, -1, 10**6], [], None], pa.list_(pa.int32())
    )
    decoded = (
        decode_tokens(frame(spark, n=pa.array(range(4)), token_ids=ids), tokenizer)
        .orderBy("n")
        .collect()
    )
    assert [row.decoded_text for row in decoded] == [
        "\ufffd",
        "a\ufffd\ufffd\ufffd",
        "",
        "",
    ]
    assert bytes(decoded[0].decoded_bytes) == other_library.decode_bytes(emoji_ids[:-1])


def test_invalid_utf8_is_encoded_as_replacement_character(
    spark, tokenizer, other_library
):
    # Deliberately corrupted UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert encode_texts(
        docs_df, tokenizer
    ).first().token_ids == other_library.encode_ordinary("a\ufffdb")


def test_token_digests_match_reference_without_shuffle(
    spark, sample_folder, other_library
):
    def compute_digests(doc):
        ids = other_library.encode_ordinary(doc["text"])
        hashes = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        return doc["doc_id"], len(ids), *hashes, len(doc["text"])

    report_df = token_digests(spark, sample_folder)
    docs = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    assert sorted(collect_tuples(report_df)) == sorted(map(compute_digests, docs))
    assert "Exchange" not in get_physical_plan(report_df)


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single bytes"):
        load_tokenizer(tmp_path / "ranks")


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert decode_tokens(
        encode_texts(documents(spark, []), tokenizer), tokenizer
    ).isEmpty()
