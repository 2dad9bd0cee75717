"""Column expressions for file paths and URIs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)


def file_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def folder_name(path: Column | str) -> Column:
    """Return the name of a file's parent directory."""
    return substring_index(substring_index(path, "/", -2), "/", 1)


def is_csv_file(path: Column | str) -> Column:
    """Check whether a path is a CSV file, excluding marker files, notes and partial copies."""
    name = file_name(path)
    return name.endswith(".csv") & ~name.startswith("_SUCCESS")


def decode_uri(text: Column) -> Column:
    """Percent-decode a URI component. Unlike query string decoding, this preserves '+'."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def plain_path(uri: Column | str) -> Column:
    """Convert a file URI to a decoded path, stripping the scheme and host."""
    return decode_uri(regexp_replace(uri, r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""))
