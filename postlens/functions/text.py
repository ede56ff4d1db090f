"""Text cleaning, tokenisation and hashtag extraction.

There are two normalisation modes. *Trend* mode preserves hashtags as they were typed.
*Sentiment* mode strips them from the text and extracts them in lower case. Both remove unwanted
characters instead of replacing them, so ``don't`` becomes ``dont``.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    concat,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

# Placeholder values for posts without hashtags, one per mode.
TREND_UNTAGGED = ""
SENTIMENT_UNTAGGED = "NONE"

# List characters explicitly: the JVM matches an enumerated character class with one table lookup,
# whereas a union of ranges such as [^a-z0-9 ] is over ten times slower when shared across threads.
_ALPHANUMERIC = string.ascii_lowercase + string.digits

# Patterns each mode removes, in order: retweet prefix, mentions, (hashtags,) URLs, symbols.
# (?U) ends a match at any Unicode whitespace. The trend patterns are equivalent to a single
# alternation, since mentions and URLs both extend to whitespace and symbols are removed last.
# They are applied separately because the JVM runs three simple patterns over twice as fast.
_HASHTAG_PATTERN = r"(?U)#\S*"
_TREND_NOISE_PATTERNS = (r"^rt |^@\S*| @\S*", r"http\S*", f"[^{_ALPHANUMERIC} #]")
_SENTIMENT_NOISE_PATTERNS = (
    r"^rt ",
    r"(?U)@\S*",
    _HASHTAG_PATTERN,
    r"(?U)http\S*",
    f"[^{_ALPHANUMERIC} ]",
)

_RAW_HASHTAG_PATTERN = r"#(?<![^ \r\n]#)[^ \r\n]*"
_TERM_PATTERN = r"[\p{L}\p{N}_]+"


def _lowercase_and_remove(text: Column | str, patterns: tuple[str, ...]) -> Column:
    cleaned = lower(text)
    for pattern in patterns:
        cleaned = regexp_replace(cleaned, pattern, "")
    return cleaned


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def trend_text(body: Column | str) -> Column:
    """Normalise text to lower-case letters, digits, spaces and ``#``, then trim it."""
    return trim(_lowercase_and_remove(body, _TREND_NOISE_PATTERNS))


def sentiment_text(body: Column | str) -> Column:
    """Remove hashtags and normalise to lower-case letters, digits and spaces, without trimming."""
    return _lowercase_and_remove(body, _SENTIMENT_NOISE_PATTERNS)


def split_tokens(clean_text: Column | str) -> Column:
    """Split on spaces into non-empty tokens, preserving order and duplicates."""
    return array_remove(split(clean_text, " "), "")


def typed_hashtags(body: Column | str) -> Column:
    """Extract tokens that start with ``#`` verbatim, delimited by spaces or line breaks."""
    return _extract_matches(body, _RAW_HASHTAG_PATTERN)


def found_hashtags(body: Column | str) -> Column:
    """Extract lower-cased hashtags from ``#`` to the next whitespace, even inside words or URLs."""
    return transform(_extract_matches(body, _HASHTAG_PATTERN), lambda tag: lower(tag))


def fill_empty_hashtags(hashtags: Column, placeholder: str) -> Column:
    """Return the hashtags, or ``[placeholder]`` if there are none."""
    return when(size(hashtags) > 0, hashtags).otherwise(array(lit(placeholder)))


def extract_terms(text: Column | str) -> Column:
    """Extract lower-cased terms (runs of Unicode letters, digits and ``_``) for topic matching."""
    return transform(_extract_matches(text, _TERM_PATTERN), lambda term: lower(term))


def extract_prose_terms(body: Column | str) -> Column:
    """Extract terms, excluding hashtags, mentions and URLs."""
    return extract_terms(regexp_replace(body, r"(?iU)[#@]\S*|https?://\S*", " "))


def extract_subject_terms(body: Column | str) -> Column:
    """Extract terms, including those in hashtags but excluding mentions and URLs."""
    return extract_terms(regexp_replace(body, r"(?iU)@\S*|https?://\S*", " "))


def explode_distinct(values: Column | str) -> Column:
    """Explode an array into one row per distinct element."""
    return explode(array_distinct(values))


def pair_with_next_word(words: Column | str) -> Column:
    """Pair each word ``w1`` with the next word ``w2``, which is null for the last word."""
    next_words = F.slice(words, 2, greatest(size(words), lit(0)))
    return zip_with(
        words, next_words, lambda a, b: struct(a.alias("w1"), b.alias("w2"))
    )


def build_bigrams(words: Column | str) -> Column:
    """Build an array of bigrams formatted as ``"w1 w2"``."""
    bigrams = transform(
        pair_with_next_word(words),
        lambda pair: concat(pair["w1"], lit(" "), pair["w2"]),
    )
    return array_compact(bigrams)
