"""Extract the main text of web pages with a recurrent block labeller.

A page is split into leaf blocks (``html_blocks``), and each is encoded as a vector of its tag path and
hashed words (``html_features``). A bidirectional LSTM (``bilstm``) reads the whole sequence and classifies
each block as article content or boilerplate. It is trained on the corpus itself (``html_lessons``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.batches import sizes_to_offsets, text_chunk_slices
from meterhouse.llm.bilstm import BiLstm, fit_bilstm
from meterhouse.llm.html_blocks import Page
from meterhouse.llm.html_features import extract_block_features
from meterhouse.llm.html_lessons import SyntheticPageGenerator, self_labelled
from meterhouse.llm.steps import bounded_sample, sanitize_text

_MAX_CHUNK_BYTES = 1 << 20


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = 400,
    max_page_bytes: int = 200_000,
    layouts: int = 2000,
) -> BiLstm:
    """Train on a deterministic sample of at most ``max_pages`` rows of ``html`` and ``layouts`` synthetic pages built from it.

    Pages over ``max_page_bytes`` are excluded to bound memory use. Empty input trains on synthetic pages alone.
    """
    eligible_pages = pages.select("html").filter(
        F.octet_length("html") <= max_page_bytes
    )
    sample = bounded_sample(eligible_pages, "html", max_pages).select(
        sanitize_text("html")
    )
    return train_labeller([html for (html,) in sample.collect()], layouts)


def train_labeller(sample: Sequence[str], layouts: int) -> BiLstm:
    parsed_pages = [Page(html) for html in sample]
    generator = SyntheticPageGenerator(
        [
            block.text
            for page in parsed_pages
            for block in page.blocks
            if block.link_share < 0.5
        ]
    )
    examples = [
        *filter(None, map(self_labelled, parsed_pages)),
        *(generator.lesson() for _ in range(layouts)),
    ]
    pages, labels = zip(*examples)
    return fit_bilstm(
        extract_block_features(pages), _block_offsets(pages), np.concatenate(labels)
    )


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add or replace ``text`` with the ``html`` blocks labelled as content, in document order, separated by blank lines.

    A null or empty page, or one without an article, produces an empty string. Pages are never truncated,
    and malformed markup is parsed on a best-effort basis. Rows, including duplicates, are processed
    independently with no shuffle. Empty input produces empty output.
    """

    @F.arrow_udf("string")
    def main_text(htmls: pa.Array) -> pa.Array:
        chunks = (
            htmls[chunk_slice].to_pylist()
            for chunk_slice in text_chunk_slices(htmls, _MAX_CHUNK_BYTES)
        )
        return pa.array(
            [text.encode() for chunk in chunks for text in main_texts(chunk, labeller)],
            pa.string(),
        )

    return pages.withColumn("text", main_text(sanitize_text("html")))


def main_texts(htmls: Sequence[str], labeller: BiLstm) -> Iterator[str]:
    pages = [Page(html) for html in htmls]
    offsets = _block_offsets(pages)
    is_content = labeller.log_odds(extract_block_features(pages), offsets) > 0
    for page, content_mask in zip(pages, np.split(is_content, offsets[1:-1])):
        yield "\n\n".join(block.text for block in compress(page.blocks, content_mask))


def _block_offsets(pages: Sequence[Page]) -> np.ndarray:
    return sizes_to_offsets([len(page.blocks) for page in pages])
