"""The traffic queries in DuckDB SQL."""

from skylull.queries.shared_sql import IN_SCOPE, LOCKDOWNS, TRACKED, in_covid

_ORIGINS = "['EHAM', 'EHEH', 'EHRD']"
_DESTINATIONS = (
    "['LFPG', 'EGLL', 'EIDW', 'EKCH', 'EDDM', 'LEBL', 'EDDF', 'LEMD', 'LIRF', 'ESSA']"
)

_WITH_CLEAN = f"""WITH {LOCKDOWNS}, {TRACKED}, clean AS (
    SELECT tracked.*, coalesce(lockdown_name, '') AS lockdown_name,
        coalesce(lockdown_name, '') <> '' AS in_lockdown
    FROM tracked LEFT JOIN lockdowns ON firstseen BETWEEN starts AND ends
    WHERE {IN_SCOPE}
)"""

CLEAN_TRACKED_FLIGHTS = rf"""{_WITH_CLEAN}
SELECT origin, destination, duration AS time_difference, typecode, firstseen,
    regexp_extract(source_path, 'flightlist_(\d{{8}}_\d{{8}})', 1) AS filename,
    {in_covid("firstseen")} AS is_during_covid, lockdown_name
FROM clean"""

LOCKDOWN_LABEL_WHOLE_DAYS = f"""WITH {LOCKDOWNS}, {TRACKED}, labelled AS (
    SELECT origin, destination, typecode, firstseen, {in_covid("day")} AS is_during_covid,
        coalesce((
            SELECT lockdown_name FROM lockdowns WHERE day BETWEEN starts AND ends
            ORDER BY starts DESC, lockdown_name DESC LIMIT 1), '') AS lockdown_name
    FROM tracked WHERE {IN_SCOPE}
)
SELECT *, lockdown_name <> '' AS lockdown_period FROM labelled"""

ROUTE_FLIGHT_COUNTS = f"""{_WITH_CLEAN}
SELECT origin, destination, count(*) AS count FROM clean GROUP BY ALL"""

ORIGIN_MONTHLY_COUNTS = f"""{_WITH_CLEAN}
SELECT origin, destination, year, month, count(*) AS count
FROM clean WHERE origin IN {_ORIGINS} GROUP BY ALL"""

HUB_MONTHLY_AVG_DURATION = f"""{_WITH_CLEAN}
SELECT origin, destination, year, month, avg(duration) AS avg_time_difference
FROM clean WHERE origin = 'EHAM' AND destination IN {_DESTINATIONS} AND duration < 64800
GROUP BY ALL"""

MONTHLY_DURATION_EXTREMES = f"""{_WITH_CLEAN}
SELECT origin, destination, year, month, min(duration) AS min_duration,
    max(duration) AS max_duration
FROM clean GROUP BY ALL"""

DAILY_COUNT_EXTREMES = f"""{_WITH_CLEAN}
SELECT origin, destination, year, month, min(n) AS min_numflights, max(n) AS max_numflights
FROM (SELECT origin, destination, year, month, day, count(*) AS n FROM clean GROUP BY ALL)
GROUP BY ALL"""

MONTHLY_COUNT_EXTREMES = f"""{_WITH_CLEAN}, months AS (
    SELECT origin, destination, make_date(year, month, 1) AS month_start, count(*) AS n
    FROM clean WHERE firstseen IS NOT NULL GROUP BY ALL
)
SELECT origin, destination, min(n) AS min_numflights, max(n) AS max_numflights,
    first(month_start ORDER BY n, month_start) AS quietest_month,
    first(month_start ORDER BY n DESC, month_start) AS busiest_month
FROM months GROUP BY ALL"""

_WITH_MONTHLY_LOCKDOWN_COUNTS = f"""{_WITH_CLEAN}, sides AS (
    SELECT origin, destination, year, month, in_lockdown, count(*)::DOUBLE AS n
    FROM clean WHERE firstseen IS NOT NULL GROUP BY ALL
)"""

LOCKDOWN_TRAFFIC_BY_MONTH = f"""{_WITH_MONTHLY_LOCKDOWN_COUNTS}
SELECT origin, destination, year, month, inside.n AS avg_flights_per_month_lockdown,
    outside.n AS avg_flights_per_month_non_lockdown
FROM sides inside JOIN sides outside USING (origin, destination, year, month)
WHERE inside.in_lockdown AND NOT outside.in_lockdown"""

LOCKDOWN_TRAFFIC_BY_ROUTE = f"""{_WITH_MONTHLY_LOCKDOWN_COUNTS}, means AS (
    SELECT origin, destination, in_lockdown, avg(n) AS n FROM sides GROUP BY ALL
)
SELECT origin, destination, inside.n AS avg_flights_per_month_lockdown,
    outside.n AS avg_flights_per_month_non_lockdown
FROM means inside JOIN means outside USING (origin, destination)
WHERE inside.in_lockdown AND NOT outside.in_lockdown"""

LOCKDOWN_DURATION_COMPARISON = f"""{_WITH_CLEAN}, means AS (
    SELECT origin, destination, in_lockdown, avg(duration) AS duration FROM clean GROUP BY ALL
)
SELECT origin, destination, inside.duration AS avg_duration_lockdown,
    outside.duration AS avg_duration_non_lockdown
FROM means inside JOIN means outside USING (origin, destination)
WHERE inside.in_lockdown AND NOT outside.in_lockdown"""

ROUTE_DURATION_SERIES = f"""
SELECT concat_ws('_', 'avg_timedif', origin, destination) AS result_set, origin, destination,
    make_date(year, month, 1) AS date, avg_time_difference / 60 AS avg_minutes,
    row_number() OVER (PARTITION BY origin, destination ORDER BY year, month)::INT AS position
FROM ({HUB_MONTHLY_AVG_DURATION})"""

_REPORTS = {
    "route_flight_counts": ROUTE_FLIGHT_COUNTS,
    "origin_monthly_counts": ORIGIN_MONTHLY_COUNTS,
    "hub_monthly_avg_duration": HUB_MONTHLY_AVG_DURATION,
    "monthly_duration_extremes": MONTHLY_DURATION_EXTREMES,
    "daily_count_extremes": DAILY_COUNT_EXTREMES,
    "lockdown_traffic_by_month": LOCKDOWN_TRAFFIC_BY_MONTH,
    "lockdown_duration_comparison": LOCKDOWN_DURATION_COMPARISON,
}
_LONG_REPORTS = " UNION ALL BY NAME ".join(
    f"""SELECT '{name}' AS report, * FROM ({report}) UNPIVOT INCLUDE NULLS
        (value FOR measure IN (COLUMNS('^(count|avg_|min_|max_)')))"""
    for name, report in _REPORTS.items()
)

TRAFFIC_REPORT_SET = f"""
SELECT report, origin, destination, year, month, measure, value::DOUBLE AS value
FROM ({_LONG_REPORTS})"""

TRAFFIC_STUDY_RUN = f"""
SELECT 'clean' AS result_set, count(*) AS row_count FROM ({CLEAN_TRACKED_FLIGHTS})
UNION ALL SELECT 'flight_count', count(*) FROM ({ROUTE_FLIGHT_COUNTS})
UNION ALL SELECT 'flight_count_' || code, count(origin)
    FROM unnest({_ORIGINS}) codes(code) LEFT JOIN ({ORIGIN_MONTHLY_COUNTS}) ON origin = code
    GROUP BY code
UNION ALL SELECT 'avg_timedif_EHAM_' || code, count(destination)
    FROM unnest({_DESTINATIONS}) codes(code)
    LEFT JOIN ({HUB_MONTHLY_AVG_DURATION}) ON destination = code
    GROUP BY code
UNION ALL SELECT 'min_max_duration', count(*) FROM ({MONTHLY_DURATION_EXTREMES})
UNION ALL SELECT 'min_max_numflights', count(*) FROM ({DAILY_COUNT_EXTREMES})
UNION ALL SELECT 'avg_flights_per_month', count(*) FROM ({LOCKDOWN_TRAFFIC_BY_MONTH})
UNION ALL SELECT 'avg_duration', count(*) FROM ({LOCKDOWN_DURATION_COMPARISON})
UNION ALL SELECT 'series', count(*) FROM ({ROUTE_DURATION_SERIES})"""
