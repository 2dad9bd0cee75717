"""DuckDB SQL for the expected final results of the streaming jobs."""

from skylull.queries import traffic_sql
from skylull.queries.shared_sql import CURRENT_FILED, DELAY_MEANS, FILED, TRACKED

STREAM_CLEAN_TRACKED = traffic_sql.CLEAN_TRACKED_FLIGHTS

STREAM_ROUTE_MONTH_COUNTS = f"""WITH {TRACKED}
SELECT origin, destination, year, month, count(*) AS flights,
    avg(duration) FILTER (duration < 64800) AS avg_time_difference
FROM tracked WHERE origin IS NOT NULL AND destination IS NOT NULL AND firstseen IS NOT NULL
GROUP BY ALL"""

STREAM_WEEKLY_DEPARTURES = f"""WITH {TRACKED}, spread AS (
    SELECT origin, passengers, (day - unnest(range(7))::INT)::TIMESTAMP AS window_start
    FROM tracked LEFT JOIN aircraft_types ON typecode = code
    WHERE origin IS NOT NULL AND firstseen IS NOT NULL
)
SELECT origin, window_start, window_start + INTERVAL 7 DAY AS window_end, count(*) AS flights,
    sum(coalesce(passengers, 0))::BIGINT AS seats
FROM spread GROUP BY ALL"""

STREAM_AIRCRAFT_DUTIES = f"""WITH {TRACKED}, gaps AS (
    SELECT *, date_diff(
        'second', lag(firstseen) OVER (PARTITION BY icao24 ORDER BY firstseen), firstseen) AS gap
    FROM tracked WHERE icao24 IS NOT NULL AND firstseen IS NOT NULL
), numbered AS (
    SELECT *, sum(if(gap > 21600, 1, 0)) OVER (PARTITION BY icao24 ORDER BY firstseen) AS duty
    FROM gaps
)
SELECT icao24, min(firstseen) AS first_departure, max(firstseen) AS last_departure,
    count(*) AS flights,
    sum(if(duration > 0 AND duration < 64800, duration, 0))::BIGINT AS airborne_seconds
FROM numbered GROUP BY icao24, duty"""

STREAM_AIRCRAFT_LAST_SEEN = f"""WITH {TRACKED}
SELECT icao24, count(*) AS flights, min(firstseen) AS first_departure,
    max(firstseen) AS last_departure,
    last(destination ORDER BY firstseen, destination) FILTER (destination IS NOT NULL)
        AS last_airport
FROM tracked WHERE icao24 IS NOT NULL AND firstseen IS NOT NULL GROUP BY icao24"""

STREAM_DELAY_MEANS = f"""WITH {CURRENT_FILED}
SELECT origin, is_during_covid, year, count(*) AS flights, {DELAY_MEANS}
FROM current_filed GROUP BY ALL"""

STREAM_FEED_PAIRS = f"""WITH {FILED}, {TRACKED}
SELECT DISTINCT flight_id, actual_departure, firstseen,
    date_diff('second', actual_departure, firstseen) AS gap_seconds
FROM filed JOIN tracked ON ac_registration = registration WHERE abs(gap_seconds) <= 1800"""
