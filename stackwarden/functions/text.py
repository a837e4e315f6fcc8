"""Column expressions for matching, splitting and normalizing text.

All patterns use DOTALL mode, so `.` also matches line breaks. Use `\\z` to anchor at the end of
the string, because Java's `$` also matches before a trailing line break.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    rlike,
    sort_array,
    trim,
    when,
)


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether `pattern` matches anywhere in the text."""
    return rlike(text, lit(f"(?s){pattern}"))


def prevent_backtracking(pattern: str) -> str:
    """Rewrite `A.*B` to match in linear time, where A is a literal or an alternation of literals.

    If B follows any A, it also follows the first, so an atomic group can safely skip later retries.
    """
    prefix, wildcard, suffix = pattern.partition(".*")
    return f"^(?>.*?{prefix}).*{suffix}" if wildcard else pattern


def regexp_extract_or_null(text: Column | str, pattern: str) -> Column:
    """Extract group 1 of the first match. Unlike `regexp_extract`, no match gives null, not ''."""
    return get(regexp_extract_all(text, lit(f"(?s){pattern}"), 1), 0)


def split_fields(line: Column | str) -> Column:
    """Split a line on spaces and tabs into an array of non-empty fields."""
    return regexp_extract_all(line, lit(r"[^ \t]+"), 0)


def is_not_blank(text: Column | str) -> Column:
    """Return whether the text contains a non-space character, or null for null input."""
    return trim(text) != ""


def trim_and_lower(text: Column | str) -> Column:
    """Trim and lowercase the text to normalize user-entered identifiers for comparison."""
    return lower(trim(text))


def parse_unsigned_bigint(text: Column) -> Column:
    """Parse ASCII digits as a bigint, returning null for any other input or on overflow."""
    return when(matches(text, r"^[0-9]+\z"), text.try_cast("bigint"))


def join_sorted(values: Column | str, separator: str) -> Column:
    """Concatenate an array's non-null elements in code point order; return '' if there are none."""
    return concat_ws(separator, sort_array(values))
