"""Tokenization and search patterns for market questions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column | str) -> Column:
    """Tokenize lowercased text into maximal sequences of Unicode letters and digits, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def word_set(text: Column | str) -> Column:
    """Return the distinct words in the text, sorted so that equal sets produce equal arrays."""
    return F.sort_array(F.array_distinct(words(text)))


def build_search_pattern(search_text: Column) -> Column:
    """Build a wildcard pattern that matches the search text anywhere in a lowercased question.

    `%` matches any sequence of characters, `_` matches exactly one, and a backslash escapes
    any character that follows it.
    """
    return F.lower(F.concat(F.lit("%"), search_text, F.lit("%")))


def wildcard_to_regex(pattern: Column | str) -> Column:
    """Convert a wildcard pattern to an equivalent anchored regular expression.

    Spark's LIKE rejects escaped ordinary characters and backtracks over every `%`. Here each `%` opens
    an atomic group, so a malicious pattern cannot cause catastrophic backtracking on a long question.
    """
    escaped = F.regexp_replace(pattern, r"(?s)\\(.)|([^%_])", r"\\Q$1$2\\E")
    percent_replaced = F.regexp_replace(escaped, r"%(?!\\E)", ")(?>.*?")
    regex_body = F.regexp_replace(percent_replaced, r"_(?!\\E)", ".")
    return F.concat(F.lit(r"(?s)\A(?>"), regex_body, F.lit(r"\z)"))


def longest_literal(pattern: Column | str) -> Column:
    """Return the longest literal substring of a wildcard pattern, which every match must contain."""
    segments = F.regexp_extract_all(pattern, F.lit(r"(?s)(?:\\.|[^%_\\])*+"), 0)
    literals = F.transform(
        segments, lambda segment: F.regexp_replace(segment, r"(?s)\\(.)", "$1")
    )
    return F.array_max(
        F.transform(literals, lambda text: F.struct(F.length(text), text.alias("text")))
    )["text"]


def character_ngrams(text: Column | str, length: int) -> Column:
    """Return the distinct character n-grams of the given length. Length 0 yields a single empty string."""
    if length == 0:
        return F.array(F.lit(""))
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
    )
