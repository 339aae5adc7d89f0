"""Trimming and wildcard matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points that have the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace.

    Trimming by a character set is slow and few values need it, so the first and last bytes are
    checked before trimming.
    """
    whitespace_last_bytes = F.lit(bytes(char.encode()[-1] for char in WHITESPACE))
    may_end_with_whitespace = F.contains(
        whitespace_last_bytes, F.substring(text.cast("binary"), -1, 1)
    )
    is_trimmed = text.between("!", "~") & ~may_end_with_whitespace
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def is_full_match(text: Column, regex: str) -> Column:
    """Check whether the whole text matches ``regex``. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{regex})\z")


def matches_wildcards(text: Column, pattern: Column) -> Column:
    """Check whether the whole text matches a pattern where ``%`` is any string and ``_`` any character.

    Patterns are user input. Unlike with ``LIKE``, a backslash is a literal character, and each
    segment between two ``%`` is matched atomically at its first occurrence to prevent
    catastrophic backtracking.
    """
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    atomic_pattern = F.regexp_replace(
        F.translate(escaped, "_", "."), "%([^%]*)(?=%)", "(?>.*?$1)"
    )
    regex = F.concat(
        F.lit(r"(?s)\A"),
        F.replace(atomic_pattern, F.lit("%"), F.lit(".*")),
        F.lit(r"\z"),
    )
    is_substring_search = is_full_match(pattern, "%[^%_]*%")
    return F.when(
        is_substring_search, F.contains(text, F.translate(pattern, "%", ""))
    ).otherwise(F.rlike(text, regex))
