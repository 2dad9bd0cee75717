"""Column expressions for parsing airport codes and delivery file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    regexp_extract,
    substring,
    try_to_timestamp,
)

ROUTE = ("origin", "destination")

# Regex patterns that capture the date range in a delivery's file name.
TRACKED_FILE_TAG = r"flightlist_(\d{8}_\d{8})"
FILED_FILE_TAG = r"Flights_(\d{4}_\d{2})"


def extract_region(airport: Column | str) -> Column:
    """Return the two-letter ICAO prefix of an airport code."""
    return substring(airport, 1, 2)


def is_route() -> Column:
    """Check that a flight's origin and destination are non-null and different."""
    return col("origin") != col("destination")


def extract_file_tag(path: Column | str, pattern: str) -> Column:
    """Extract the date tag from a delivery's file name, or '' if there is no match."""
    return regexp_extract(path, pattern, 1)


def parse_delivery_start(path: Column | str) -> Column:
    """Parse the start date from a tracked delivery's file name; null if missing or invalid.

    A flight that started before this date is a late-arriving record.
    """
    start_date = substring(extract_file_tag(path, TRACKED_FILE_TAG), 1, 8)
    return try_to_timestamp(nullif(start_date, lit("")), lit("yyyyMMdd"))
