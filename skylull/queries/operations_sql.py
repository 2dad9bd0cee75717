"""DuckDB SQL for the flight duration and aircraft utilisation queries."""

from skylull.queries.shared_sql import (
    CURRENT_FILED,
    FILED,
    LOCKDOWNS,
    TRACKED,
    in_any_lockdown,
)

_WITH_LEGS = f"""WITH {LOCKDOWNS}, {TRACKED}, legs AS (
    SELECT origin, destination, duration::DOUBLE AS duration,
        {in_any_lockdown("firstseen")} AS during_lockdown
    FROM tracked WHERE origin <> destination AND duration < 64800
)"""

LOCKDOWN_DURATION_QUARTILES = f"""{_WITH_LEGS}
SELECT origin, destination, during_lockdown, count(*) AS flights,
    quantile_cont(duration, 0.25) AS q1_duration, quantile_cont(duration, 0.5) AS median_duration,
    quantile_cont(duration, 0.75) AS q3_duration
FROM legs GROUP BY ALL"""

LOCKDOWN_DURATION_SIGNIFICANCE = f"""{_WITH_LEGS}, sides AS (
    SELECT origin, destination, during_lockdown, count(*) AS n, avg(duration) AS mean,
        var_samp(duration) / count(*) AS spread
    FROM legs GROUP BY ALL HAVING count(*) >= 2
)
SELECT origin, destination, a.n AS n_lockdown, b.n AS n_other, a.mean - b.mean AS mean_difference,
    sqrt(a.spread + b.spread) AS standard_error,
    mean_difference / nullif(standard_error, 0) AS t_statistic,
    (a.spread + b.spread) ** 2 / nullif(a.spread ** 2 / (a.n - 1) + b.spread ** 2 / (b.n - 1), 0)
        AS degrees_of_freedom
FROM sides a JOIN sides b USING (origin, destination)
WHERE a.during_lockdown AND NOT b.during_lockdown"""

DURATION_OUTLIERS = f"""WITH {TRACKED}, centred AS (
    SELECT origin, destination, icao24, firstseen, duration,
        median(duration::DOUBLE) OVER (PARTITION BY origin, destination) AS route_median
    FROM tracked WHERE origin <> destination AND duration IS NOT NULL
)
SELECT *, median(abs(duration - route_median)) OVER route AS route_deviation
FROM centred WINDOW route AS (PARTITION BY origin, destination)
QUALIFY count(*) OVER route >= 10 AND route_deviation > 0
    AND abs(duration - route_median) > 5 * route_deviation"""

ROUTE_DETOUR_BY_YEAR = f"""WITH {FILED}, measured AS MATERIALIZED (
    FROM filed
    WHERE origin <> destination AND year IS NOT NULL
        AND isfinite(actual_distance_nm) AND actual_distance_nm > 0
        AND abs(adep_latitude) <= 90 AND abs(ades_latitude) <= 90
        AND abs(adep_longitude) <= 180 AND abs(ades_longitude) <= 180
), distances AS (
    SELECT *, 2 * 3440.065 * asin(least(1, sqrt(
        sin(radians(ades_latitude - adep_latitude) / 2) ** 2
        + cos(radians(adep_latitude)) * cos(radians(ades_latitude))
            * sin(radians(ades_longitude - adep_longitude) / 2) ** 2))) AS direct
    FROM measured
)
SELECT origin, destination, year, count(*) AS flights, avg(direct) AS avg_direct_nm,
    avg(actual_distance_nm) AS avg_flown_nm, avg_flown_nm / avg_direct_nm AS detour_ratio
FROM distances WHERE direct >= 1 GROUP BY origin, destination, year"""

FLEET_MIX_BY_PHASE = f"""WITH {TRACKED}
SELECT phase, typecode, model, passengers, count(*) AS flights,
    flights / sum(flights) OVER (PARTITION BY phase) AS share, count(DISTINCT icao24) AS aircraft,
    count(DISTINCT (icao24, day)) FILTER (icao24 IS NOT NULL) AS aircraft_days
FROM tracked JOIN aircraft_types ON typecode = code
WHERE phase IS NOT NULL GROUP BY phase, typecode, model, passengers"""

_ROTATIONS = f"""{CURRENT_FILED}, rotations AS (
    SELECT *, lag(flight_id) OVER aircraft AS previous_id,
        lag(delay_arrival) OVER aircraft AS previous_delay,
        date_diff('second', lag(actual_arrival) OVER aircraft, actual_departure) AS ground
    FROM current_filed WHERE ac_registration IS NOT NULL AND actual_departure IS NOT NULL
    WINDOW aircraft AS (PARTITION BY ac_registration ORDER BY actual_departure, flight_id)
    QUALIFY origin = lag(destination) OVER aircraft
)"""

AIRCRAFT_TURNAROUNDS = f"""WITH {_ROTATIONS}
SELECT origin AS airport, phase, count(*) AS turnarounds, avg(ground) AS avg_ground_seconds,
    min(ground) AS min_ground_seconds
FROM rotations WHERE ground > 0 AND ground <= 86400 GROUP BY ALL"""

KNOCK_ON_DELAY_CHAINS = f"""WITH RECURSIVE {_ROTATIONS}, links AS (
    FROM rotations
    WHERE previous_delay > 900 AND delay_departure > 900 AND ground BETWEEN 0 AND 10800
), chains AS (
    SELECT flight_id, previous_id AS root_flight_id, 1 AS depth, delay_departure
    FROM links WHERE previous_id NOT IN (SELECT flight_id FROM links)
    UNION ALL
    SELECT links.flight_id, root_flight_id, depth + 1, links.delay_departure
    FROM chains JOIN links ON previous_id = chains.flight_id
)
FROM chains"""

AIRCRAFT_GROUNDINGS = f"""WITH {TRACKED}, days AS (
    SELECT icao24, day,
        first(destination ORDER BY firstseen DESC, destination NULLS LAST) AS parked_at
    FROM tracked WHERE icao24 IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
SELECT icao24, day AS last_active, lead(day) OVER (PARTITION BY icao24 ORDER BY day) AS returned,
    (coalesce(returned - 1, max(day) OVER ()) - day)::INT AS idle_days, parked_at
FROM days QUALIFY idle_days >= 90"""

DAILY_PEAK_AIRBORNE = f"""WITH {TRACKED}, flights AS (
    SELECT DISTINCT icao24, firstseen, lastseen FROM tracked WHERE duration > 0 AND duration < 64800
), changes AS (
    SELECT firstseen AS instant, 1 AS change FROM flights
    UNION ALL SELECT lastseen, -1 FROM flights
    UNION ALL SELECT lastseen::DATE::TIMESTAMP, 0 FROM flights
), levels AS (
    SELECT instant::DATE AS day, (sum(change) OVER (ORDER BY instant))::BIGINT AS peak_airborne,
        instant AS peak_time
    FROM changes
)
FROM levels WHERE peak_airborne > 0
QUALIFY row_number() OVER (PARTITION BY day ORDER BY peak_airborne DESC, peak_time) = 1"""
