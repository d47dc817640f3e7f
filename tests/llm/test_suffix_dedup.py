import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import suffix_sort
from meterhouse.llm.batches import flatten_bytes
from meterhouse.llm.queries import repeated_passages
from meterhouse.llm.steps import row_key, to_utf8_bytes
from meterhouse.llm.suffix_buckets import find_runs
from meterhouse.llm.suffix_dedup import remove_repeats, strip_repeats
from meterhouse.llm.suffix_sieve import pack_runs, prefilter_runs
from meterhouse.llm.suffix_sort import repeated_windows, suffix_array
from tests.llm.corpus import documents, random_text, collect_tuples

SMALL_ALPHABET_BYTES = st.text("\0ab", max_size=120).map(str.encode)


def reference_dedup(texts, length):
    """Yield each text's duplicate spans and remaining bytes by counting all substrings of ``length`` bytes."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


@settings(deadline=None)
@given(st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=3), st.integers(1, 300))
def test_suffix_array_is_sorted(parts, depth):
    data = b"".join(parts * 3) + b"a"
    order = suffix_array(np.frombuffer(data, np.uint8), depth).tolist()
    prefixes = [data[start : start + depth].ljust(depth, b"\0") for start in order]
    assert sorted(order) == list(range(len(data))) and prefixes == sorted(prefixes)


@settings(deadline=None)
@given(st.lists(SMALL_ALPHABET_BYTES, max_size=5), st.integers(1, 20))
def test_every_window_is_in_one_run_and_equal_windows_share_a_bucket(texts, length):
    batch = pa.record_batch(
        {"row_key": pa.array(range(len(texts))), "bytes": pa.array(texts, pa.binary())}
    )
    positions, buckets = [], {}
    for run in (run for runs in find_runs(length, batch) for run in runs.to_pylist()):
        for start in range(
            run["start"], run["start"] + run["size"] + run["echo"] - length + 1
        ):
            positions.append((run["row_key"], start))
            assert (
                buckets.setdefault(
                    texts[run["row_key"]][start : start + length], run["bucket"]
                )
                == run["bucket"]
            )
    assert positions == [
        (key, start)
        for key, text in enumerate(texts)
        for start in range(len(text) - length + 1)
    ]


@pytest.mark.parametrize(
    "length, bucket_pieces", [(200, 1000), (23, 8)], ids=["roomy", "crowded"]
)
def test_removal_matches_brute_force(spark, length, bucket_pieces):
    passage = random_text(0, 60)
    ascii_text = "".join(random_text(1, 99).replace("é", "").split())
    rows = [
        *(
            (
                100 + n,
                f"{random_text(100 + n, 20)} {passage} {random_text(200 + n, 20)}",
            )
            for n in range(30)
        ),
        *((200 + n, random_text(2, 50)) for n in range(20)),
        (1, f"<{ascii_text[:length]}>"),
        (2, f"[{ascii_text[:length]}]"),
        (3, f"<{ascii_text[-length + 1 :]}>"),
        (4, f"[{ascii_text[-length + 1 :]}]"),
        (5, "a" * (length + 1)),
        (6, f"{'ab€ ' * 200}{random_text(3, 50)}{'ab€ ' * 5}"),
        (
            7,
            f"{random_text(4, 25_000)} {random_text(5, 60)} {random_text(6, 9)} {random_text(5, 60)}",
        ),
        *[
            (8, None),
            (9, ""),
            (10, random_text(7, 50)),
            (10, random_text(7, 50)),
            (10, random_text(8, 50)),
            (None, f"é{passage}"),
        ],
    ]
    expected = (
        (doc_id, *result)
        for (doc_id, _), result in zip(
            rows, reference_dedup([text for _, text in rows], length)
        )
    )

    actual = collect_tuples(
        remove_repeats(documents(spark, rows), length, bucket_pieces),
        "doc_id",
        "spans",
        "kept_bytes",
    )

    assert Counter(
        (doc_id, tuple(spans), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in actual
    ) == Counter(expected)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(SMALL_ALPHABET_BYTES, st.integers(1, 2)), min_size=1, max_size=5
    ),
    st.integers(1, 20),
)
def test_repeated_windows_match_brute_force(chunks, length):
    texts = [text.ljust(length, b"a") for text, _ in chunks]
    copy_counts = np.array([count for _, count in chunks])
    windows_per_text = [
        [text[start : start + length] for start in range(len(text))] for text in texts
    ]
    counts = Counter(
        window
        for windows, count in zip(windows_per_text, copy_counts.tolist())
        for window in windows * count
    )
    expected = [
        len(window) == length and counts[window] > 1
        for windows in windows_per_text
        for window in windows
    ]
    assert (
        repeated_windows(*flatten_bytes(pa.array(texts)), copy_counts, length).tolist()
        == expected
    )


def test_suffix_sort_skips_chunks_without_shared_windows(monkeypatch):
    passage, sort_inputs = random_text(0, 50), []
    overlapping_chunks = [f"<{passage}>", f"[{passage}]"]
    chunks = [
        *overlapping_chunks,
        *(
            f"{random_text(n, 20)}{n}{passage[:80]}{n}{random_text(50 + n, 20)}"
            for n in range(1, 10)
        ),
    ]

    def suffix_array_spy(data, depth):
        sort_inputs.append(data.tobytes())
        return suffix_array(data, depth)

    monkeypatch.setattr(suffix_sort, "suffix_array", suffix_array_spy)
    repeated = repeated_windows(
        *flatten_bytes(pa.array(chunks)), np.ones(len(chunks)), 200
    )

    assert sort_inputs == ["".join(overlapping_chunks).encode()]
    assert repeated.sum() == 2 * (len(passage.encode()) - 199)


def test_prefilter_drops_unique_runs_and_merges_duplicate_runs_within_batch(spark):
    passage = random_text(0, 300)
    rows = [
        *((n, passage) for n in range(50)),
        *((n, random_text(n, 300)) for n in range(50, 100)),
    ]
    texts = documents(spark, rows, partitions=1).select(
        row_key("text"), to_utf8_bytes("text").alias("bytes")
    )

    runs = prefilter_runs(texts, 200).collect()

    duplicate_spans = [
        (run.row_key.doc_id, run.start, run.size + run.echo)
        for run in runs
        if run.is_copied
    ]
    assert sorted(duplicate_spans) == [(n, 0, len(passage.encode())) for n in range(50)]
    assert len(runs) <= len(duplicate_spans) + 1


def test_boilerplate_line_does_not_skew_shards():
    texts = [f"{n:04}{random_text(0, 33)}{n:04}".encode() for n in range(2000)]
    (packed,) = pack_runs(
        200, 20, pa.record_batch({"row_key": pa.array(range(2000)), "bytes": texts})
    )
    sizes = packed["bucket"].value_lengths().to_numpy()
    assert sizes.sum() >= 2000 and sizes.max() < 1.2 * sizes.sum() / 20


def test_strip_repeats_preserves_valid_utf8_and_unaffected_rows(spark):
    """é and è share their first UTF-8 byte, so the duplicate span ends mid-character."""
    passage = random_text(0, 50)
    rows = [
        (1, f"one:{passage}é1"),
        (2, f"two;{passage}è2"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "clean"),
    ]
    docs = documents(spark, rows).selectExpr("*", "-1L AS n_chars")

    stripped_df = strip_repeats(docs)

    assert stripped_df.dtypes == docs.dtypes
    assert sorted(
        collect_tuples(stripped_df, "doc_id", "text", "n_chars", "spans")
    ) == [
        (1, "one:1", 5, "extra"),
        (2, "two;2", 5, "extra"),
        (4, None, -1, "extra"),
        (5, "", -1, "extra"),
        (6, "clean", -1, "extra"),
    ]


def test_report_matches_brute_force_on_sample_data(spark, sample_folder):
    docs = pq.read_table(f"{sample_folder}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            docs["doc_id"], docs["text"], reference_dedup(docs["text"], 200)
        )
    ]
    assert sorted(collect_tuples(repeated_passages(spark, sample_folder))) == sorted(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
