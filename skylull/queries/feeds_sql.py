"""DuckDB SQL for the feed quality, maintenance and reconciliation queries."""

from skylull.queries.shared_sql import (
    CURRENT_FILED,
    FILED,
    IN_SCOPE,
    IS_LATE,
    LOCKDOWNS,
    TRACKED,
)

_BOTH_FEEDS = """both_feeds AS (
    SELECT 'tracked' AS feed, origin, destination, typecode FROM tracked_flights
    UNION ALL SELECT 'filed', adep, ades, ac_type FROM filed_flights
)"""

SCOPE_REJECTION_COUNTS = f"""WITH {_BOTH_FEEDS}, outcomes AS (
    SELECT feed, CASE
        WHEN origin IS NULL OR destination IS NULL OR typecode IS NULL THEN 'missing_code'
        WHEN NOT starts_with(origin, 'EH') THEN 'foreign_origin'
        WHEN origin IN ('EHVK', 'EHDB', 'EHDP', 'EHGR', 'EHDS', 'EHND', 'EHMZ', 'EHDR', 'EHHV',
            'EHLW', 'EHWO', 'EHOW') THEN 'excluded_origin'
        WHEN left(destination, 2) NOT IN (SELECT icao FROM icao_regions) THEN 'unlisted_region'
        WHEN origin = destination THEN 'round_trip'
        WHEN code IS NULL THEN 'unknown_type'
        WHEN passengers IS NULL OR passengers < 20 THEN 'too_few_seats'
        ELSE 'kept' END AS outcome, count(*) AS row_count
    FROM both_feeds LEFT JOIN aircraft_types ON typecode = code GROUP BY 1, 2
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY feed) AS share FROM outcomes"""

TRACKED_QUALITY_BY_FILE = f"""WITH {TRACKED}, distinct_rows AS (
    SELECT source_path, count(*) AS n FROM (SELECT DISTINCT * FROM tracked_flights) GROUP BY ALL
)
SELECT source_path, count(*) AS row_count, count(*) - any_value(n) AS repeated_rows,
    count(*) FILTER (origin IS NULL OR destination IS NULL) AS missing_airport,
    count(*) FILTER (typecode IS NULL) AS missing_type,
    count(*) FILTER (firstseen IS NULL OR lastseen IS NULL) AS bad_time,
    count(*) FILTER (duration <= 0) AS non_positive_duration,
    count(*) FILTER (duration >= 64800) AS over_cap,
    count(*) FILTER ({IS_LATE}) AS late_rows
FROM tracked JOIN distinct_rows USING (source_path) GROUP BY source_path"""

UNKNOWN_AIRCRAFT_TYPES = f"""WITH {_BOTH_FEEDS}
SELECT typecode,
    CASE WHEN listed.code IS NOT NULL THEN 'no_seats' WHEN meant.code IS NOT NULL THEN 'misspelled'
        ELSE 'unlisted' END AS problem,
    CASE WHEN listed.code IS NULL THEN meant.code END AS suggested_code,
    count(*) FILTER (feed = 'tracked') AS tracked_rows,
    count(*) FILTER (feed = 'filed') AS filed_rows
FROM both_feeds
LEFT JOIN aircraft_types listed ON typecode = listed.code
LEFT JOIN aircraft_types meant ON meant.code = translate(
    trim(typecode, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE typecode IS NOT NULL AND listed.passengers IS NULL GROUP BY ALL"""

QUARANTINE_FILED_FLIGHTS = f"""WITH {FILED}, checked AS (
    SELECT *,
        list_count([filed_off_block_time, filed_arrival_time, actual_off_block_time,
            actual_arrival_time]) AS given,
        list_count([filed_departure, filed_arrival, actual_departure, actual_arrival]) AS readable
    FROM filed
)
SELECT flight_id, source_path, concat_ws(',',
    CASE WHEN adep IS NULL OR ades IS NULL OR ac_type IS NULL THEN 'missing_code' END,
    CASE WHEN NOT regexp_full_match(adep, '[A-Z]{{4}}') OR NOT regexp_full_match(ades, '[A-Z]{{4}}')
        THEN 'malformed_airport' END,
    CASE WHEN given < 4 THEN 'missing_time' END,
    CASE WHEN readable < given THEN 'unreadable_time' END,
    CASE WHEN filed_arrival <= filed_departure THEN 'filed_order' END,
    CASE WHEN actual_arrival <= actual_departure THEN 'actual_order' END) AS reasons
FROM checked WHERE reasons <> ''"""

DEDUPE_TRACKED_FLIGHTS = """
SELECT callsign, icao24, registration, typecode, origin, destination, firstseen, lastseen,
    min(source_path) AS first_source_path, count(*) AS copies
FROM tracked_flights GROUP BY ALL"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER deliveries THEN '{name}' END"
    for name in (
        "adep",
        "ades",
        "ac_type",
        "filed_off_block_time",
        "filed_arrival_time",
        "actual_off_block_time",
        "actual_arrival_time",
    )
)

FILED_CORRECTION_HISTORY = f"""
SELECT flight_id, (row_number() OVER deliveries)::INT AS version, source_path,
    lead(source_path) OVER deliveries AS superseded_by,
    CASE WHEN version > 1 THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed
FROM (SELECT DISTINCT * FROM filed_flights)
WINDOW deliveries AS (PARTITION BY flight_id ORDER BY source_path)"""

UPSERT_FILED_FLIGHTS = f"""WITH {CURRENT_FILED}
SELECT flight_id, origin, destination, typecode, filed_departure, filed_arrival, actual_departure,
    actual_arrival, source_path
FROM current_filed"""

INCREMENTAL_CLEAN_LOAD = f"""WITH {LOCKDOWNS}, {TRACKED}, kept AS (
    SELECT source_path, count(*) AS n, min(firstseen) AS earliest, max(firstseen) AS latest
    FROM tracked LEFT JOIN lockdowns ON firstseen BETWEEN starts AND ends
    WHERE {IN_SCOPE} GROUP BY ALL
)
SELECT source_path, count(*) AS rows_read, coalesce(n, 0) AS rows_stored, earliest, latest
FROM tracked_flights LEFT JOIN kept USING (source_path) GROUP BY ALL"""

MERGE_LATE_ROWS_INTO_COUNTS = f"""WITH {TRACKED}
SELECT origin, destination, year, month, count(*) AS flights,
    count(*) FILTER ({IS_LATE}) AS late_flights,
    CASE late_flights WHEN 0 THEN 'unchanged' WHEN flights THEN 'inserted' ELSE 'updated' END
        AS action
FROM tracked WHERE origin IS NOT NULL AND destination IS NOT NULL AND firstseen IS NOT NULL
GROUP BY origin, destination, year, month"""

AIRPORT_DIRECTORY = """WITH mentions AS (
    SELECT adep AS airport, adep_latitude AS latitude, adep_longitude AS longitude, true AS departs
    FROM filed_flights
    UNION ALL SELECT ades, ades_latitude, ades_longitude, false FROM filed_flights
), positions AS (
    SELECT airport, latitude, longitude FROM mentions
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY airport, latitude, longitude
    QUALIFY row_number() OVER (PARTITION BY airport ORDER BY count(*) DESC, latitude, longitude) = 1
)
SELECT airport, country, positions.latitude, positions.longitude,
    count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals
FROM mentions LEFT JOIN positions USING (airport) LEFT JOIN icao_regions ON left(airport, 2) = icao
WHERE airport IS NOT NULL GROUP BY ALL"""

MATCH_TRACKED_TO_FILED = f"""WITH {CURRENT_FILED}, {TRACKED}
SELECT flight_id, firstseen, date_diff('second', actual_departure, firstseen) AS gap_seconds,
    duration AS tracked_duration
FROM current_filed LEFT JOIN tracked ON ac_registration = registration
    AND abs(date_diff('second', actual_departure, firstseen)) <= 1800
QUALIFY row_number() OVER (
    PARTITION BY flight_id ORDER BY abs(gap_seconds), firstseen, lastseen NULLS LAST) = 1"""

FEED_COVERAGE_BY_ROUTE = f"""WITH {CURRENT_FILED}, {TRACKED}, heard AS (
    SELECT origin, destination, year, count(DISTINCT (icao24, firstseen)) AS heard
    FROM tracked GROUP BY ALL
), planned AS (
    SELECT origin, destination, year, count(*) AS planned FROM current_filed GROUP BY ALL
)
SELECT origin, destination, year, coalesce(heard, 0) AS tracked_count,
    coalesce(planned, 0) AS filed_count,
    CASE WHEN planned IS NULL THEN 'tracked_only' WHEN heard IS NULL THEN 'filed_only'
        ELSE 'both' END AS coverage,
    filed_count / heard AS filed_per_tracked
FROM heard FULL JOIN planned USING (origin, destination, year)
WHERE origin IS NOT NULL AND destination IS NOT NULL AND year IS NOT NULL"""

FILL_MISSING_AIRPORTS = f"""WITH {TRACKED}, flights AS (
    SELECT icao24, firstseen, min(origin) AS given_origin, min(destination) AS given_destination
    FROM tracked WHERE icao24 IS NOT NULL AND firstseen IS NOT NULL GROUP BY ALL
), completed AS (
    SELECT *,
        coalesce(given_origin,
            CASE WHEN date_diff('second', lag(firstseen) OVER aircraft, firstseen) <= 86400
                THEN lag(given_destination) OVER aircraft END) AS origin,
        coalesce(given_destination,
            CASE WHEN date_diff('second', firstseen, lead(firstseen) OVER aircraft) <= 86400
                THEN lead(given_origin) OVER aircraft END) AS destination
    FROM flights WINDOW aircraft AS (PARTITION BY icao24 ORDER BY firstseen)
)
SELECT icao24, firstseen, origin, destination,
    origin IS DISTINCT FROM given_origin AS origin_filled,
    destination IS DISTINCT FROM given_destination AS destination_filled
FROM completed WHERE given_origin IS NULL OR given_destination IS NULL"""


def _mode_sql(column: str) -> str:
    return f"""(SELECT {column} FROM numbered n
            WHERE n.icao24 = t.icao24 AND n.track = t.track AND {column} IS NOT NULL
            GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1) AS {column}"""


UNIFIED_FLIGHT_REGISTER = f"""WITH {TRACKED}, {CURRENT_FILED}, sightings AS (
    SELECT icao24, registration, origin, destination,
        date_trunc('second', firstseen) AS firstseen, date_trunc('second', lastseen) AS lastseen
    FROM tracked WHERE icao24 IS NOT NULL AND duration BETWEEN 1 AND 64799
), marked AS (
    SELECT *, max(lastseen) OVER (PARTITION BY icao24 ORDER BY firstseen
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > firstseen AS continues
    FROM sightings
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY icao24 ORDER BY firstseen) AS track
    FROM marked
), tracks AS (
    SELECT *, {", ".join(map(_mode_sql, ("registration", "origin", "destination")))}
    FROM (
        SELECT icao24, track, min(firstseen) AS firstseen, max(lastseen) AS lastseen,
            count(*) AS sightings
        FROM numbered GROUP BY icao24, track) t
), pairs AS (
    SELECT icao24, track, flight_id, abs(date_diff('second', firstseen, actual_departure)) AS gap
    FROM tracks JOIN current_filed ON registration = ac_registration WHERE gap <= 1800
    QUALIFY row_number() OVER (PARTITION BY icao24, track ORDER BY gap, flight_id) = 1
        AND row_number() OVER (PARTITION BY flight_id ORDER BY gap, firstseen, icao24) = 1
)
SELECT icao24, firstseen, flight_id, lastseen, sightings,
    coalesce(adep, tracks.origin) AS origin, coalesce(ades, tracks.destination) AS destination
FROM tracks LEFT JOIN pairs USING (icao24, track) FULL JOIN current_filed USING (flight_id)"""
