"""DuckDB SQL for the traffic decline and recovery queries."""

from skylull.queries.shared_sql import (
    CURRENT_FILED,
    IN_SCOPE,
    LOCKDOWNS,
    TRACKED,
    in_any_lockdown,
)

_WITH_IN_SCOPE = f"""WITH {LOCKDOWNS}, {TRACKED}, kept AS (
    FROM tracked JOIN icao_regions ON left(destination, 2) = icao
    JOIN aircraft_types ON typecode = code
    WHERE {IN_SCOPE} AND firstseen IS NOT NULL
)"""

DASHBOARD_TRAFFIC_CUBE = f"""{_WITH_IN_SCOPE}
SELECT origin, country, year, during_lockdown, count(*) AS flights,
    avg(duration) FILTER (duration < 64800) AS avg_duration
FROM (SELECT *, {in_any_lockdown("firstseen")} AS during_lockdown FROM kept)
GROUP BY CUBE (origin, country, year, during_lockdown) HAVING count(*) > 0"""

LOCKDOWN_DAILY_RATE_BY_COUNTRY = f"""{_WITH_IN_SCOPE}, days AS (
    SELECT day::DATE AS day, lockdown_name
    FROM generate_series(DATE '2019-01-01', DATE '2022-11-30', INTERVAL 1 DAY) study(day)
    LEFT JOIN lockdowns ON day >= starts AND day < ends
), dated AS (
    SELECT country, lockdown_name FROM kept JOIN days USING (day)
), counts AS (
    SELECT l.lockdown_name, c.country,
        (SELECT count(*) FROM dated WHERE country = c.country AND lockdown_name = l.lockdown_name)
            AS flights,
        (SELECT count(*) FROM days WHERE lockdown_name = l.lockdown_name) AS covered_days,
        (SELECT count(*) FROM dated WHERE country = c.country AND lockdown_name IS NULL) AS others,
        (SELECT count(*) FROM days WHERE lockdown_name IS NULL) AS normal_days
    FROM lockdowns l, (SELECT DISTINCT country FROM dated) c
)
SELECT lockdown_name, country, flights, flights / nullif(covered_days, 0) AS lockdown_per_day,
    others / nullif(normal_days, 0) AS normal_per_day,
    lockdown_per_day / nullif(normal_per_day, 0) AS ratio
FROM counts"""

LOCKDOWN_TRAFFIC_VS_BASE_YEAR = f"""{_WITH_IN_SCOPE}, covered AS (
    FROM (
        SELECT lockdown_name, unnest(range(starts, ends, INTERVAL 1 DAY))::DATE AS day
        FROM lockdowns)
    WHERE day BETWEEN DATE '2019-01-01' AND DATE '2022-11-30'
), inside AS (
    SELECT lockdown_name, country, count(*) AS n, avg(duration) FILTER (duration < 64800) AS mean
    FROM kept JOIN covered USING (day) GROUP BY ALL
), base AS (
    SELECT lockdown_name, country, count(*) AS n, avg(duration) FILTER (duration < 64800) AS mean
    FROM kept JOIN (SELECT DISTINCT lockdown_name, strftime(day, '2019-%m-%d') AS twin FROM covered)
        ON day::VARCHAR = twin
    GROUP BY ALL
)
SELECT lockdown_name, country, coalesce(inside.n, 0) AS flights, inside.mean AS avg_duration,
    coalesce(base.n, 0) AS base_flights, base.mean AS base_avg_duration,
    flights / base.n AS traffic_ratio
FROM inside FULL JOIN base USING (lockdown_name, country)"""

SEAT_CAPACITY_BY_COUNTRY = f"""{_WITH_IN_SCOPE}
SELECT country, year, month, count(*) AS flights, sum(passengers)::BIGINT AS seats,
    count(DISTINCT destination) AS destinations,
    seats / sum(seats) OVER (PARTITION BY year, month) AS seat_share
FROM kept GROUP BY country, year, month"""

TOP_DESTINATIONS_BY_PHASE = f"""{_WITH_IN_SCOPE}
SELECT origin, phase,
    row_number() OVER (PARTITION BY origin, phase ORDER BY count(*) DESC, destination)::INT
        AS position,
    destination, count(*) AS flights,
    flights / sum(flights) OVER (PARTITION BY origin, phase) AS share
FROM kept GROUP BY origin, phase, destination QUALIFY position <= 10"""

MARKET_SEGMENT_SHARES = f"""WITH {CURRENT_FILED}, months AS (
    SELECT coalesce(market_segment, 'unknown') AS market_segment, year, month, count(*) AS flights,
        count(*) FILTER (icao_flight_type = 'S') AS scheduled_flights
    FROM current_filed WHERE year IS NOT NULL GROUP BY ALL
)
SELECT now.*, now.flights / sum(now.flights) OVER (PARTITION BY now.year, now.month) AS share,
    now.flights / earlier.flights AS year_on_year
FROM months now LEFT JOIN months earlier ON now.market_segment = earlier.market_segment
    AND now.month = earlier.month AND now.year = earlier.year + 1"""

TRAFFIC_RECOVERY_INDEX = f"""WITH {TRACKED}, counts AS (
    SELECT origin, calendar_month::INT AS month,
        count(*) FILTER (year = 2019 AND tracked.month = calendar_month) AS flights_2019,
        count(*) FILTER (year = 2020 AND tracked.month = calendar_month) AS flights_2020,
        count(*) FILTER (year = 2021 AND tracked.month = calendar_month) AS flights_2021,
        CASE WHEN calendar_month < 12
            THEN count(*) FILTER (year = 2022 AND tracked.month = calendar_month) END
            AS flights_2022
    FROM tracked, generate_series(1, 12) months(calendar_month)
    WHERE origin IS NOT NULL AND year BETWEEN 2019 AND 2022 GROUP BY origin, calendar_month
)
SELECT *, 100 * flights_2020 / nullif(flights_2019, 0) AS index_2020,
    100 * flights_2021 / nullif(flights_2019, 0) AS index_2021,
    100 * flights_2022 / nullif(flights_2019, 0) AS index_2022
FROM counts"""

DAILY_TRAFFIC_TREND = f"""WITH {LOCKDOWNS}, {TRACKED}, days AS (
    SELECT origin, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM tracked WHERE origin IS NOT NULL GROUP BY origin
), counts AS (
    SELECT origin, day, count(firstseen) AS flights
    FROM days LEFT JOIN tracked USING (origin, day) GROUP BY ALL
)
SELECT *, avg(flights) OVER (PARTITION BY origin ORDER BY day ROWS 6 PRECEDING) AS avg_7_days,
    flights - lag(flights, 7) OVER (PARTITION BY origin ORDER BY day) AS week_change,
    EXISTS (FROM lockdowns WHERE day >= starts AND day < ends) AS lockdown_day
FROM counts"""

ROUTE_SURVIVAL = f"""WITH {TRACKED}
SELECT origin, destination, count(*) FILTER (phase = 'before') AS flights_before,
    count(*) FILTER (phase = 'during') AS flights_during,
    count(*) FILTER (phase = 'after') AS flights_after,
    CASE WHEN flights_before = 0 THEN if(flights_after > 0, 'new', 'temporary')
        WHEN flights_after = 0 THEN 'dropped'
        ELSE if(flights_during > 0, 'kept', 'resumed') END AS status
FROM tracked WHERE origin <> destination AND firstseen IS NOT NULL GROUP BY origin, destination"""

ROUTE_SERVICE_GAPS = f"""WITH {LOCKDOWNS}, {TRACKED}, breaks AS (
    SELECT origin, destination, day + 1 AS gap_start,
        lead(day) OVER (PARTITION BY origin, destination ORDER BY day) - 1 AS gap_end
    FROM tracked WHERE origin <> destination AND day IS NOT NULL QUALIFY gap_end >= gap_start
), longest AS (
    SELECT origin, destination, count(*) OVER (PARTITION BY origin, destination) AS gaps,
        gap_start, gap_end, (gap_end - gap_start + 1)::INT AS gap_days
    FROM breaks
    QUALIFY row_number() OVER (
        PARTITION BY origin, destination ORDER BY gap_days DESC, gap_start) = 1
), covered AS (
    SELECT DISTINCT unnest(range(starts, ends, INTERVAL 1 DAY))::DATE AS day FROM lockdowns
)
SELECT *, (SELECT count(*) FROM covered WHERE day BETWEEN gap_start AND gap_end)::INT
    AS lockdown_days
FROM longest"""

APPROX_BUSIEST_ROUTES = f"""WITH {TRACKED}
SELECT year, origin, destination, count(*) AS estimated_flights,
    (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS year_flights
FROM tracked WHERE origin <> destination AND year IS NOT NULL GROUP BY year, origin, destination
QUALIFY estimated_flights >= 0.0015::DOUBLE * year_flights"""
