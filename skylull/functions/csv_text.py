"""Column expressions for parsing and formatting CSV text.

Spark's CSV reader applies a single header to the entire scan. These expressions support
directories in which each file may have a different header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_FIRST_LINE = rf"\A{BYTE_ORDER_MARK}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"


def split_lines(content: Column) -> Column:
    """Split file content into non-empty lines, stripping the byte-order mark and line endings."""
    return array_remove(split(_normalize_text(content), "\n"), "")


def first_line(content: Column) -> Column:
    """Return the first line that ``split_lines`` would produce, or null if there is none."""
    return nullif(regexp_extract(content, _FIRST_LINE, 1), lit(""))


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes use a plain split."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def parse_header(line: Column) -> Column:
    """Parse a header line into an array of column names."""
    return transform(split_fields(line), unquote)


def get_field(fields: Column, position: Column) -> Column:
    """Return the value at a 1-based position, or null if it is empty, missing or at position 0."""
    return nullif(unquote(get(fields, position.cast("int") - 1)), lit(""))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def quote(value: Column, separator: str = ",") -> Column:
    """Format a value as a CSV field, quoting it if needed. Null becomes an empty string."""
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    needs_quotes = value.rlike(f'["\\r\\n{separator}]')
    return when(needs_quotes, quoted).otherwise(coalesce(value, lit("")))


def _normalize_text(text: Column) -> Column:
    without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return replace(without_bom, lit("\r\n"), lit("\n"))
