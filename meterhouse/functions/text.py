"""Case- and accent-insensitive string comparison for matching names."""

from __future__ import annotations


def collate_ci_ai(text: str) -> str:
    """Apply a case- and accent-insensitive collation. It also treats all kinds of space character as equal."""
    return f"collate({text}, 'UNICODE_CI_AI')"


def spacing(text: str) -> str:
    """Extract the whitespace and invisible characters, which ``collate_ci_ai`` may not distinguish.

    Each run of other characters is replaced with a dot.
    """
    return rf"regexp_replace({text}, r'[^\p{{Z}}\p{{Cc}}\p{{Cf}}]+', '.')"


def contains_ci_ai(text: str, substring: str) -> str:
    """Build a predicate that checks whether ``text`` contains ``substring``, ignoring case and accents."""
    return f"contains({collate_ci_ai(text)}, {substring})"
