"""Text column expressions: model text, lengths, words, terms and n-grams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of a "word" (the same set as Python's str.split()): tab through
# carriage return, U+001C-U+001F, U+0085 and every Unicode space separator, so a
# non-breaking space separates. A word is a maximal run of anything else.
WORD_PATTERN = r"[^\t-\r\x1c-\x1f\x85\p{Z}]+"

# A term is a maximal run of two or more letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Default stop words removed before n-grams are formed.
STOP_WORDS = ("a", "an", "and", "are", "as", "at", "by", "for", "in", "is", "it", "of",
              "on", "the", "to", "with")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def combine_text(headline: Column | str = "headline",
                 description: Column | str = "short_description") -> Column:
    """Headline, one space, description; no trimming, and null if either part is null."""
    return F.concat(_col(headline), F.lit(" "), _col(description))


def char_length(c: Column | str) -> Column:
    """Number of Unicode code points; null for null."""
    return F.char_length(_col(c))


def words(c: Column | str) -> Column:
    """White-space separated words in order; null for null."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0)


def word_count(c: Column | str) -> Column:
    """Number of white-space separated words; 0 for blank text, null for null."""
    return F.regexp_count(_col(c), F.lit(WORD_PATTERN))


def terms(c: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Lower-cased terms of two or more word characters, stop words removed.

    A null text gives an empty array.
    """
    found = F.regexp_extract_all(F.lower(_col(c)), F.lit(TERM_PATTERN), 0)
    found = F.coalesce(found, F.array().cast("array<string>"))
    stop = list(stop_words)
    if not stop:
        return found
    return F.filter(found, lambda t: ~t.isin(stop))


def ngrams(tokens: Column | str, n_min: int = 1, n_max: int = 3) -> Column:
    """All n-grams (n_min..n_max) of a token array, joined by one space, in order."""
    tok = _col(tokens)

    def gram_at(n: int):
        return lambda i: F.array_join(F.slice(tok, i, F.lit(n)), " ")

    parts = []
    for n in range(n_min, n_max + 1):
        if n == 1:
            parts.append(tok)
            continue
        grams = F.transform(F.sequence(F.lit(1), F.size(tok) - n + 1), gram_at(n))
        parts.append(F.when(F.size(tok) >= n, grams).otherwise(F.array().cast("array<string>")))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def argmax(scores: Column | str) -> Column:
    """Zero-based position of the largest score; the first wins a tie; null for null."""
    s = _col(scores)
    return (F.array_position(s, F.array_max(s)) - 1).cast("int")
