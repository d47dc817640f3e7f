"""Byte-level BPE with the tokenizers library: encode text to ids and offsets, and decode ids to bytes and text.

The library merges characters, so each byte is mapped to one printable character. A token may contain
only part of a UTF-8 character: its offsets then cover that whole character, and decoding concatenates
the bytes of all tokens before converting them to text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from meterhouse.llm.batches import (
    sizes_to_offsets,
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
    chunk_slices,
    text_chunk_slices,
)
from meterhouse.llm.steps import map_batches, sanitize_text

# Pre-tokenization pattern: English contractions, words, numbers, symbols and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_COLUMNS = ("token_ids", "token_starts", "token_ends")
_MAX_CHUNK_BYTES = 1 << 20
_MAX_CHUNK_TOKENS = 1 << 18
_WORDS_PER_CHUNK = 64
_MAX_CACHE_BYTES = 1 << 22


def bytes_to_unicode() -> str:
    """Map each byte to a character: itself if visible in Latin-1, otherwise the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


def load_tokenizer(rank_file: str | Path) -> Tokenizer:
    """Load a tokenizer from a local file with one Base64 token and its rank per line. No special tokens are added.

    Any two tokens that concatenate to a third form a merge rule, prioritised by the merged token's rank.
    """
    byte_to_char = bytes_to_unicode()
    lines = (line.split() for line in Path(rank_file).read_bytes().splitlines() if line)
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
        for token, rank in lines
    }
    if not ranks.keys() >= set(byte_to_char):
        raise ValueError(
            f"{rank_file} lacks tokens for single bytes, so it cannot encode every text"
        )
    merges = [
        (token[:split_index], token[split_index:])
        for token in sorted(ranks, key=ranks.get)
        for split_index in range(1, len(token))
        if token[:split_index] in ranks and token[split_index:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to bytes by inverting ``bytes_to_unicode``.

    Unused ids and one extra trailing entry map to the bytes of U+FFFD.
    """
    char_to_byte = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
    bytes_by_id = {
        token_id: token.translate(char_to_byte).encode("latin-1")
        for token, token_id in tokenizer.get_vocab().items()
    }
    return pa.array(
        [
            bytes_by_id.get(token_id, "\ufffd".encode())
            for token_id in range(max(bytes_by_id) + 2)
        ],
        pa.binary(),
    )


def encode_texts(
    docs_df: DataFrame, tokenizer: Tokenizer, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize ``text`` and return ``keep_columns`` plus ``token_ids``, ``token_starts`` and ``token_ends``.

    Offsets are zero-based code point positions with exclusive ends. Null and empty texts have no tokens,
    long texts are not truncated, and invalid UTF-8 is treated as U+FFFD. Rows are encoded independently,
    without deduplication or a shuffle. Other columns are dropped. Empty input produces empty output.
    """
    input_df = docs_df.select(
        *(name for name in keep_columns if name not in _ENCODED_COLUMNS),
        sanitize_text("text").alias("token_ids"),
    )
    token_fields = [
        StructField(name, ArrayType(IntegerType())) for name in _ENCODED_COLUMNS
    ]
    vocabulary = docs_df.sparkSession.sparkContext.broadcast(
        (tokenizer, token_bytes(tokenizer))
    )
    return input_df.mapInArrow(
        partial(_encode, vocabulary),
        StructType(input_df.schema.fields[:-1] + token_fields),
    )


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``token_ids`` with ``decoded_bytes`` and ``decoded_text``, overwriting those columns if they exist.

    A null list is treated as empty. Null and unknown ids decode to U+FFFD. If the ids begin or end
    in the middle of a character, the bytes are exact and the text contains U+FFFD.
    """
    passthrough_columns = [
        f"`{name}`"
        for name in df.drop("token_ids", "decoded_bytes", "decoded_text").columns
    ]
    df = df.select(*passthrough_columns, "token_ids")
    schema = StructType(
        [*df.schema.fields[:-1], StructField("decoded_bytes", BinaryType())]
    )
    decoded_df = map_batches(df, partial(_decode, token_bytes(tokenizer)), schema)
    return decoded_df.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )


def _encode(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder(*vocabulary.value)
    for batch in batches:
        for chunk in text_chunk_slices(batch.columns[-1], _MAX_CHUNK_BYTES):
            *passthrough_columns, texts = batch[chunk].columns
            yield pa.record_batch(
                [*passthrough_columns, *encoder.encode(texts)],
                [*batch.schema.names[:-1], *_ENCODED_COLUMNS],
            )


class _Encoder:
    """Per-task text encoder. Caches token ids by word, until the cache is full, to avoid repeated tokenization."""

    def __init__(self, tokenizer: Tokenizer, spellings: pa.Array) -> None:
        vocab_bytes, offsets = flatten_bytes(spellings)
        is_char_start = vocab_bytes & 0xC0 != 0x80
        self._tokenizer = tokenizer
        self._sizes = np.diff(offsets)
        self._characters_begun = np.diff(
            sizes_to_offsets(is_char_start)[offsets]
        ).astype(np.int32)
        self._characters_touched = self._characters_begun + ~is_char_start[offsets[:-1]]
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return the token ids and their start and end offsets for each text."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _find_word_offsets(data, text_offsets)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids, word_token_offsets = flatten_lists(
            self._look_up(words.dictionary).take(words.indices)
        )
        text_token_offsets = word_token_offsets[
            np.searchsorted(word_offsets, text_offsets)
        ]

        char_offsets = sizes_to_offsets(self._characters_begun[ids]).astype(np.int32)
        ends = char_offsets[1:] - np.repeat(
            char_offsets[text_token_offsets[:-1]], np.diff(text_token_offsets)
        )
        return [
            unflatten_lists(values, text_token_offsets)
            for values in (ids, ends - self._characters_touched[ids], ends)
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct ``words``, tokenizing only cache misses."""
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._ids, self._tokenize(uncached_words)])
        if self._words.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        ids = []
        for chunk in batched(
            words.cast(pa.string()).to_numpy(zero_copy_only=False), _WORDS_PER_CHUNK
        ):
            ids += self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            ).ids
        ids = np.array(ids, np.int32)
        return unflatten_lists(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._sizes[ids]), flatten_bytes(words)[1]
            ),
        )


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets at which the texts can be split without changing their tokenization.

    A space next to a visible ASCII character always starts a match of ``SPLIT_PATTERN``.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    # Don't split at a text's last byte: the byte after it belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _decode(spellings: pa.Array, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    unknown_id = len(spellings) - 1
    token_counts = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
    for chunk in chunk_slices(token_counts, _MAX_CHUNK_TOKENS):
        ids = (
            pc.list_flatten(batch["token_ids"][chunk]).fill_null(unknown_id).to_numpy()
        )
        data, offsets = flatten_bytes(
            spellings.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        decoded = unflatten_bytes(data, offsets[sizes_to_offsets(token_counts[chunk])])
        yield batch[chunk].drop_columns("token_ids").append_column(
            "decoded_bytes", decoded
        )
