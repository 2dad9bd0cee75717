"""DuckDB SQL for the flight network queries."""

from skylull.queries.shared_sql import CURRENT_FILED, LOCKDOWNS, TRACKED

LOCKDOWN_NETWORK_COMPONENTS = f"""WITH RECURSIVE {LOCKDOWNS}, {TRACKED}, routes AS (
    SELECT lockdown_name, origin, destination
    FROM tracked JOIN lockdowns ON firstseen BETWEEN starts AND ends WHERE origin <> destination
), links AS MATERIALIZED (
    SELECT DISTINCT lockdown_name, unnest([origin, destination]) AS airport,
        unnest([destination, origin]) AS neighbour
    FROM routes
), reach AS (
    SELECT lockdown_name, airport, airport AS reached FROM links
    UNION
    SELECT lockdown_name, neighbour, reached FROM reach JOIN links USING (lockdown_name, airport)
)
SELECT lockdown_name, airport, min(reached) AS component, count(*) AS component_size
FROM reach GROUP BY ALL"""

HUB_CONNECTION_COUNTS = f"""WITH {CURRENT_FILED}, kept AS (
    FROM current_filed WHERE origin <> destination AND filed_duration IS NOT NULL
), onward AS (
    SELECT inbound.flight_id, inbound.destination AS airport, inbound.filed_arrival,
        count(outbound.flight_id) AS n
    FROM kept inbound LEFT JOIN kept outbound ON outbound.origin = inbound.destination
        AND outbound.destination <> inbound.origin
        AND date_diff('second', inbound.filed_arrival, outbound.filed_departure)
            BETWEEN 2700 AND 10800
    GROUP BY ALL
)
SELECT airport, year(filed_arrival)::INT AS year, month(filed_arrival)::INT AS month,
    count(*) AS arrivals, sum(n)::BIGINT AS connections,
    count(*) FILTER (n > 0) AS connected_arrivals
FROM onward GROUP BY ALL"""
