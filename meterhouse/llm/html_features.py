"""Feature vectors for page blocks: tag path, hashed words and a few numeric features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from meterhouse.llm.html_blocks import BLOCK_TAGS, Element, Page
from meterhouse.llm.terms import tokenize

# Common keywords in class, id and role attributes, grouped by the page region they indicate.
REGION_KEYWORDS = {
    "article": "article post entry story blog".split(),
    "content": "content main text body".split(),
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar links skip".split(),
    "header": "header masthead topbar banner logo hdr".split(),
    "footer": "footer foot contentinfo copyright legal colophon ftr".split(),
    "sidebar": "sidebar side aside widget complementary related recommended popular trending rail".split(),
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay dialog disclaimer paywall".split(),
    "advert": "ad ads adv advert advertisement advertising sponsor sponsored promo promotion".split(),
    "form": "form newsletter subscribe signup login search".split(),
    "sharing": "share sharing social tags".split(),
    "comments": "comment comments reply replies respond responses discussion disqus".split(),
}
TAG_TO_REGION = {
    "article": "article",
    "main": "content",
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
}
MAIN_REGIONS = frozenset({"article", "content"})

# Every page has these two tags, explicitly or implicitly, so they carry no signal about a block.
_ROOT_TAGS = frozenset({"html", "body"})
_PATH_TAGS = BLOCK_TAGS - _ROOT_TAGS
_KEYWORD_TO_REGION = {
    keyword: region
    for region, keywords in REGION_KEYWORDS.items()
    for keyword in keywords
}
_PATH_FEATURE_INDEX = {
    feature: index
    for index, feature in enumerate(
        [*(f"<{tag}>" for tag in sorted(_PATH_TAGS)), *REGION_KEYWORDS]
    )
}
_NUM_PATH_FEATURES = len(_PATH_FEATURE_INDEX)
_PATH_BYTES = (3 * _NUM_PATH_FEATURES + 7) // 8
_WORD_HASH_BITS = 6
_NUM_NUMERIC_FEATURES = 5

FEATURE_DIM = 8 * _PATH_BYTES + (1 << _WORD_HASH_BITS) + _NUM_NUMERIC_FEATURES


def infer_regions(element: Element) -> set[str]:
    """Infer page regions from an element's tag and names. Names on root tags describe the whole page, so are ignored."""
    regions = {
        _KEYWORD_TO_REGION.get(name)
        for name in element.names
        if element.tag not in _ROOT_TAGS
    }
    return (regions | {TAG_TO_REGION.get(element.tag)}) - {None}


def extract_block_features(pages: Sequence[Page]) -> np.ndarray:
    """Return one row of ``FEATURE_DIM`` features for each block of the pages, in order."""
    blocks = [block for page in pages for block in page.blocks]
    paths = np.frombuffer(
        b"".join(path for page in pages for path in _encode_tag_paths(page)), np.uint8
    )

    tokens = tokenize(pa.array([block.text for block in blocks], pa.large_string()))
    bucket_indices = tokens.text << _WORD_HASH_BITS | (
        tokens.hashes >> 64 - _WORD_HASH_BITS
    ).view(np.int64)
    bucket_counts = (
        np.bincount(bucket_indices, minlength=len(blocks) << _WORD_HASH_BITS)
        .reshape(-1, 1 << _WORD_HASH_BITS)
        .astype(np.float32)
    )
    token_counts = bucket_counts.sum(axis=1, keepdims=True)

    numeric_features = [
        (block.link_share, block.text[-1] in ".!?", "©" in block.text)
        for block in blocks
    ]
    return np.hstack(
        [
            np.unpackbits(paths).reshape(-1, 8 * _PATH_BYTES),
            bucket_counts / (token_counts + 2),
            np.reshape(numeric_features, (-1, 3)),
            np.minimum(np.log1p(token_counts) / 5, 1),
            token_counts < 5,
        ],
        dtype=np.float32,
    )


def _encode_tag_paths(page: Page) -> list[bytes]:
    """Encode each block's tag path as three bitsets of tags and regions.

    They cover its own block element, the path from the innermost element that looks like main content,
    and the path above that. This distinguishes a sidebar in an article from an article beside a sidebar.
    """
    paths = [(0, 0, 0)]
    for element in page.elements[1:]:
        block_bits, inner_bits, outer_bits = paths[element.parent]
        regions = (
            infer_regions(element)
            if element.names or element.tag in TAG_TO_REGION
            else ()
        )
        bits = sum(1 << _PATH_FEATURE_INDEX[region] for region in regions)
        if element.tag in _PATH_TAGS:
            block_bits = bits = bits | 1 << _PATH_FEATURE_INDEX[f"<{element.tag}>"]
        if regions and regions <= MAIN_REGIONS:
            inner_bits, outer_bits = 0, inner_bits | outer_bits
        paths.append((block_bits | bits, inner_bits | bits, outer_bits))
    bitsets = (paths[block.element] for block in page.blocks)
    return [
        (
            block_bits
            | inner_bits << _NUM_PATH_FEATURES
            | outer_bits << 2 * _NUM_PATH_FEATURES
        ).to_bytes(_PATH_BYTES)
        for block_bits, inner_bits, outer_bits in bitsets
    ]
