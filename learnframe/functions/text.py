"""Expressions for tokenizing free text and splitting comma-separated lists."""

from __future__ import annotations

from learnframe.functions.sql import let, literal

# A term is a maximal run of Unicode letters and decimal digits.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def terms(text: str, lowercase: bool = True) -> str:
    """Tokenize text into an array of terms, preserving order and duplicates."""
    normalized = f"lower({text})" if lowercase else text
    return f"regexp_extract_all({normalized}, {literal(TERM_PATTERN)}, 0)"


def term_counts(text: str, lowercase: bool = True) -> str:
    """Return an array of each distinct ``term`` in the text with its term frequency ``tf``."""
    run_ends = """array_compact(transform(_terms,
        (_term, _i) -> if(_term <=> get(_terms, _i + 1), NULL, _i)))"""
    counts = """transform(_ends, (_end, _i) ->
        struct(_terms[_end] AS term, bigint(_end - coalesce(get(_ends, _i - 1), -1)) AS tf))"""
    return let(
        "_terms",
        f"sort_array({terms(text, lowercase)})",
        let("_ends", run_ends, counts),
    )


def split_comma_list(text: str) -> str:
    """Split a comma-separated list into trimmed entries, returning null for an empty string."""
    return (
        f"if({text} != '', transform(split({text}, ','), _entry -> trim(_entry)), NULL)"
    )


def fingerprint(text: str) -> str:
    """Return the SHA-256 hash of text of any length, for use as a compact join key."""
    return f"unhex(sha2({text}, 256))"
