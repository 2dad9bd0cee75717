"""Parse raw feed rows into typed flights, with consistent column names across both feeds."""

from pyspark.sql import DataFrame

from skylull.functions.times import (
    parse_filed_time,
    parse_tracked_time,
    seconds_between,
)

FILED_TIME_COLUMNS = {
    "filed_off_block_time": "filed_departure",
    "filed_arrival_time": "filed_arrival",
    "actual_off_block_time": "actual_departure",
    "actual_arrival_time": "actual_arrival",
}
FILED_COLUMN_RENAMES = {
    "adep": "origin",
    "adep_latitude": "origin_latitude",
    "adep_longitude": "origin_longitude",
    "ades": "destination",
    "ades_latitude": "destination_latitude",
    "ades_longitude": "destination_longitude",
    "ac_type": "typecode",
    "ac_registration": "registration",
}


def parse_tracked(raw_df: DataFrame) -> DataFrame:
    """Parse ``firstseen`` and ``lastseen`` (null if invalid) and add ``duration`` in seconds."""
    timestamps = {name: parse_tracked_time(name) for name in ("firstseen", "lastseen")}
    return raw_df.withColumns(timestamps).withColumn(
        "duration", seconds_between("firstseen", "lastseen")
    )


def parse_filed(raw_df: DataFrame) -> DataFrame:
    """Parse the four timestamps (null if invalid) and add the filed duration and both delays.

    The added columns are in signed seconds: an early flight has a negative delay.
    """
    return (
        raw_df.withColumns(
            {name: parse_filed_time(name) for name in FILED_TIME_COLUMNS}
        )
        .withColumnsRenamed(FILED_COLUMN_RENAMES | FILED_TIME_COLUMNS)
        .withColumns(
            {
                "filed_duration": seconds_between("filed_departure", "filed_arrival"),
                "delay_departure": seconds_between(
                    "filed_departure", "actual_departure"
                ),
                "delay_arrival": seconds_between("filed_arrival", "actual_arrival"),
            }
        )
    )
