"""Column expressions for splitting a CSV line into fields.

`from_csv` cannot distinguish a missing field from an empty one and needs the field count in
advance, but the jobs must report lines with too few fields and handle a different header per file.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

_QUOTED_FIELD = r'"((?:[^"]++|"")*+)"?'
_FIELD_AFTER_COMMA = rf",((?:{_QUOTED_FIELD})?[^,]*+)"


def _unquote_field(field: Column) -> Column:
    unquoted = replace(
        regexp_extract(field, rf"\A{_QUOTED_FIELD}", 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, rf"\A{_QUOTED_FIELD}", "")
    return when(field.startswith('"'), concat(unquoted, suffix)).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, without trimming or treating backslashes as escapes.

    A field that starts with a double quote extends to its closing quote or the end of the line.
    It may contain commas, and quotes inside it are escaped by doubling.
    """
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(line, ",")
    )


def find_header_index(header_fields: Column, name: str) -> Column:
    """Return the zero-based index of the last trimmed header field equal to `name`, or null."""
    matches = transform(
        header_fields, lambda field, index: when(trim(field) == name, index)
    )
    return array_max(matches)
