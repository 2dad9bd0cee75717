"""DuckDB SQL equivalents of the delay queries."""

from skylull.queries.shared_sql import (
    CURRENT_FILED,
    DELAY_MEANS,
    FILED,
    IN_SCOPE,
    LOCKDOWNS,
)

_WITH_CLEAN = f"WITH {FILED}, clean AS (FROM filed WHERE {IN_SCOPE})"
_DURATION_MEANS = """avg(filed_duration) AS avg_filed_duration,
    avg(filed_duration + delay_departure + delay_arrival) AS avg_actual_duration"""

CLEAN_FILED_FLIGHTS = rf"""{_WITH_CLEAN}
SELECT origin, destination, filed_duration AS filed_time_difference, typecode, actual_departure,
    regexp_extract(source_path, 'Flights_(\d{{4}}_\d{{2}})', 1) AS filename, is_during_covid,
    delay_departure, delay_arrival
FROM clean"""

DELAY_BY_ORIGIN = f"""{_WITH_CLEAN}
SELECT origin, is_during_covid, year, {DELAY_MEANS} FROM clean GROUP BY ALL"""

DELAY_BY_DESTINATION = f"""{_WITH_CLEAN}
SELECT destination, is_during_covid, year, {DELAY_MEANS} FROM clean GROUP BY ALL"""

DELAY_BY_ROUTE = f"""{_WITH_CLEAN}
SELECT origin, destination, is_during_covid, year, {DELAY_MEANS}, {_DURATION_MEANS}
FROM clean GROUP BY ALL"""

DELAY_BY_AIRCRAFT = f"""{_WITH_CLEAN}
SELECT typecode, is_during_covid, year, {DELAY_MEANS}, {_DURATION_MEANS} FROM clean GROUP BY ALL"""

DELAY_REPORT_SET = f"""
SELECT report, is_during_covid, year, origin, destination, typecode, avg_delay_departure,
    avg_delay_destination, avg_total_delay, avg_filed_duration, avg_actual_duration
FROM (
    SELECT 'departure' AS report, * FROM ({DELAY_BY_ORIGIN})
    UNION ALL BY NAME SELECT 'destination' AS report, * FROM ({DELAY_BY_DESTINATION})
    UNION ALL BY NAME SELECT 'routes' AS report, * FROM ({DELAY_BY_ROUTE})
    UNION ALL BY NAME SELECT 'aircraft' AS report, * FROM ({DELAY_BY_AIRCRAFT}))"""

DELAY_STUDY_RUN = f"""
SELECT 'clean' AS result_set, count(*) AS row_count FROM ({CLEAN_FILED_FLIGHTS})
UNION ALL
SELECT name, count(report)
FROM unnest(['departurecovid', 'departurenocovid', 'destinationcovid', 'destinationnocovid',
    'routescovid', 'routesnocovid', 'aircraftcovid', 'aircraftnocovid']) folders(name)
LEFT JOIN ({DELAY_REPORT_SET}) ON name = report || if(is_during_covid, 'covid', 'nocovid')
GROUP BY name"""

ELAPSED_DURATION_BY_ROUTE = f"""{_WITH_CLEAN}
SELECT origin, destination, is_during_covid, year, count(*) AS flights,
    avg(filed_duration) AS avg_filed_duration,
    avg(date_diff('second', actual_departure, actual_arrival)) AS avg_elapsed_duration,
    avg(filed_duration + delay_departure + delay_arrival) AS avg_actual_duration
FROM clean WHERE delay_departure IS NOT NULL AND delay_arrival IS NOT NULL GROUP BY ALL"""

DELAY_BY_LOCKDOWN = f"""{_WITH_CLEAN}, {LOCKDOWNS}
SELECT origin, coalesce(lockdown_name, '') AS lockdown_name, count(*) AS flights, {DELAY_MEANS}
FROM clean LEFT JOIN lockdowns ON actual_departure BETWEEN starts AND ends GROUP BY ALL"""

MONTHLY_DELAY_VS_BASELINE = f"""{_WITH_CLEAN}, recent AS (
    SELECT origin, year, month, count(*) AS flights, avg(delay_arrival) AS avg_delay
    FROM clean WHERE year >= 2020 AND delay_arrival IS NOT NULL GROUP BY ALL
), baseline AS (
    SELECT origin, month, avg(delay_arrival) AS baseline_delay
    FROM clean WHERE year < 2020 GROUP BY ALL
)
SELECT *, avg_delay - baseline_delay AS delay_change
FROM recent LEFT JOIN baseline USING (origin, month)"""

DELAY_CHANGE_BY_CAUSE = f"""{_WITH_CLEAN}, flights AS (
    SELECT origin, phase, delay_arrival,
        avg(delay_arrival) FILTER (phase = 'during') OVER (PARTITION BY origin, destination)
            AS later
    FROM clean
)
SELECT origin, avg(delay_arrival) FILTER (phase = 'before') AS delay_before,
    avg(delay_arrival) FILTER (phase = 'during') AS delay_during,
    coalesce(avg(later - delay_arrival) FILTER (phase = 'before'), 0) AS same_route_change,
    delay_during - delay_before - same_route_change AS route_mix_change
FROM flights GROUP BY origin HAVING delay_before IS NOT NULL AND delay_during IS NOT NULL"""

OPERATOR_PUNCTUALITY = f"""WITH {CURRENT_FILED}, operators AS (
    SELECT ac_operator, year, count(*) AS flights,
        count(*) FILTER (delay_arrival <= 900) AS on_time,
        on_time / flights AS on_time_share, median(delay_arrival::DOUBLE) AS median_delay
    FROM current_filed
    WHERE ac_operator IS NOT NULL AND year IS NOT NULL AND delay_arrival IS NOT NULL
    GROUP BY ac_operator, year
)
SELECT *, rank() OVER (PARTITION BY year ORDER BY on_time_share DESC)::INT AS year_rank
FROM operators"""

DELAY_HISTOGRAM = f"""WITH {FILED}, delays AS (
    SELECT phase, 'departure' AS kind, delay_departure AS delay FROM filed
    UNION ALL SELECT phase, 'arrival', delay_arrival FROM filed
), buckets AS (
    SELECT phase, kind, (floor(delay / 300) * 300)::BIGINT AS bucket_start, count(*) AS flights
    FROM delays WHERE phase IS NOT NULL AND delay IS NOT NULL GROUP BY ALL
)
SELECT *, sum(flights) OVER (PARTITION BY phase, kind ORDER BY bucket_start)
    / sum(flights) OVER (PARTITION BY phase, kind) AS cumulative_share
FROM buckets"""

DELAY_BY_WEEKDAY_HOUR = f"""WITH {FILED}
SELECT origin, is_during_covid, isodow(filed_departure)::INT AS weekday,
    hour(filed_departure)::INT AS hour, count(*) AS flights,
    avg(delay_departure) AS avg_delay_departure,
    count(*) FILTER (delay_departure > 900) AS late_flights
FROM filed WHERE origin IS NOT NULL AND delay_departure IS NOT NULL GROUP BY ALL"""

DELAY_BY_CONGESTION = f"""WITH {CURRENT_FILED}, crowded AS (
    SELECT own.flight_id, own.origin, own.delay_departure, count(*) - 1 AS nearby_departures
    FROM current_filed own JOIN current_filed other ON own.origin = other.origin
        AND abs(date_diff('second', own.filed_departure, other.filed_departure)) <= 1800
    GROUP BY ALL
)
SELECT origin, nearby_departures, count(*) AS flights, avg(delay_departure) AS avg_delay_departure
FROM crowded GROUP BY ALL"""
