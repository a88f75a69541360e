"""String expressions for tokenization, prefix labels, composite keys and message payloads."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    endswith,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    substring,
    try_validate_utf8,
    when,
)

# Word tokenization patterns. Java's \w is unsuitable for UNICODE_WORD: it is ASCII-only by
# default, and in Unicode mode it also matches combining marks.
UNICODE_WORD = r"[\p{L}\p{N}_']+"
ASCII_WORD = r"[A-Za-z']+"

PrefixRules = Sequence[tuple[str, str]]


def words(text: Column | str, pattern: str = UNICODE_WORD) -> Column:
    """Tokenize text into words, preserving order and case."""
    return regexp_extract_all(text, lit(pattern), 0)


def prefix_label(text: Column | str, rules: PrefixRules) -> Column:
    """Return the label of the first `(prefix, label)` rule matching the lowercased text, or null."""
    lowercased = lower(text)
    return coalesce(
        *(when(lowercased.startswith(prefix), label) for prefix, label in rules)
    )


def composite_key(first: Column | str, second: Column | str) -> Column:
    """Concatenate two columns with an underscore, or return null if either is null."""
    return concat(first, lit("_"), second)


def key_value_line(key_col: str, value_col: str) -> Column:
    """Format two columns as `key: value`."""
    return concat(key_col, lit(": "), col(value_col).cast("string"))


def message_text(payload: Column) -> Column:
    """Decode a UTF-8 payload and strip one trailing LF or CRLF. Invalid UTF-8 returns null."""
    newline_length = sum(
        endswith(payload, lit(eol)).cast("int") for eol in (b"\n", b"\r\n")
    )
    content = substring(payload, 1, octet_length(payload) - newline_length)
    return try_validate_utf8(content.cast("string"))


def message_payload(text: Column) -> Column:
    """Encode text as UTF-8 bytes."""
    return text.cast("binary")
