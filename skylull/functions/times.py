"""Timestamp parsing for the feeds and whole-second arithmetic. Columns are passed by name."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, month, year

DAY_SECONDS = 86_400

# Date and time formats used by the two feeds and the lockdown calendar.
TRACKED_TIME_SHAPE = (
    r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?(?:[+-]\d\d:\d\d)?\z"
)
FILED_TIME_FORMAT = "dd-MM-yyyy HH:mm:ss"
CALENDAR_DATE_FORMAT = "dd/MM/yyyy"


def parse_tracked_time(col_name: str) -> Column:
    """Parse a tracking timestamp with optional fractional seconds and offset; null if invalid."""
    # A cast alone would also accept partial values such as "2020". Sessions run in UTC, so the
    # common +00:00 offset is stripped to avoid an expensive time zone lookup in the cast.
    return expr(
        f"""CASE WHEN `{col_name}` RLIKE r'{TRACKED_TIME_SHAPE}'
            THEN try_cast(substring_index(`{col_name}`, '+00:00', 1) AS timestamp) END"""
    )


def parse_filed_time(col_name: str) -> Column:
    """Parse a flight plan timestamp; null if invalid or if the year has more than four digits."""
    return expr(f"""CASE WHEN octet_length(`{col_name}`) = {len(FILED_TIME_FORMAT)}
            THEN try_to_timestamp(`{col_name}`, '{FILED_TIME_FORMAT}') END""")


def midnight(day: date) -> Column:
    """Return a timestamp literal for the start of ``day`` in UTC."""
    return lit(datetime.combine(day, time.min, timezone.utc))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col`` minus ``start_col``, after truncating both to whole seconds."""
    return expr(f"unix_seconds(`{end_col}`) - unix_seconds(`{start_col}`)")


def year_and_month(time_col: str) -> list[Column]:
    """Extract ``year`` and ``month`` columns for grouping."""
    return [year(time_col).alias("year"), month(time_col).alias("month")]


def months_since(start: date, time_col: str) -> Column:
    """Count calendar months from ``start`` to ``time_col``, ignoring the day of the month."""
    return (year(time_col) - start.year) * 12 + month(time_col) - start.month
