"""Common table expressions shared by the DuckDB reference queries.

The reference SQL defines each query's expected result, favouring clarity over scalability. It
reads the input tables by name and returns timezone-naive UTC timestamps.
"""


def tracked_timestamp_sql(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?([+-]\d\d:\d\d)?"
    return rf"""CASE WHEN regexp_full_match({column}, '{pattern}') THEN
        try_cast(regexp_replace({column}, '[+-]\d\d:\d\d$', '') AS TIMESTAMP)
        - CASE {column}[-6]
            WHEN '+' THEN try_cast({column}[-5:] || ':00' AS INTERVAL)
            WHEN '-' THEN -try_cast({column}[-5:] || ':00' AS INTERVAL)
            ELSE INTERVAL 0 SECOND END
    END"""


def filed_timestamp_sql(column: str) -> str:
    pattern = r"\d\d-\d\d-\d{4} \d\d:\d\d:\d\d"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}')
        THEN try_strptime({column}, '%d-%m-%Y %H:%M:%S') END"""


def in_covid(ts_col: str) -> str:
    return f"coalesce({ts_col} BETWEEN TIMESTAMP '2020-01-17' AND TIMESTAMP '2022-05-30', false)"


def phase(ts_col: str) -> str:
    return f"""CASE WHEN {ts_col} < TIMESTAMP '2020-01-17' THEN 'before'
        WHEN {ts_col} <= TIMESTAMP '2022-05-30' THEN 'during'
        WHEN {ts_col} > TIMESTAMP '2022-05-30' THEN 'after' END"""


def in_any_lockdown(ts_col: str) -> str:
    return f"EXISTS (FROM lockdowns WHERE {ts_col} BETWEEN starts AND ends)"


IN_SCOPE = """starts_with(origin, 'EH')
    AND origin NOT IN ('EHVK', 'EHDB', 'EHDP', 'EHGR', 'EHDS', 'EHND', 'EHMZ', 'EHDR', 'EHHV',
        'EHLW', 'EHWO', 'EHOW')
    AND origin <> destination
    AND left(destination, 2) IN (SELECT icao FROM icao_regions)
    AND typecode IN (SELECT code FROM aircraft_types WHERE passengers >= 20)"""

IS_LATE = r"""coalesce(firstseen < try_strptime(
    regexp_extract(source_path, 'flightlist_(\d{8})_\d{8}', 1), '%Y%m%d'), false)"""

LOCKDOWNS = """lockdowns AS (
    SELECT lockdown_name, strptime(start_date, '%d/%m/%Y') AS starts,
        strptime(end_date, '%d/%m/%Y') AS ends
    FROM lockdown_periods
)"""

TRACKED = f"""tracked AS (
    SELECT *, date_diff('second', firstseen, lastseen) AS duration, firstseen::DATE AS day,
        year(firstseen)::INT AS year, month(firstseen)::INT AS month, {phase("firstseen")} AS phase
    FROM (
        SELECT * REPLACE (
            {tracked_timestamp_sql("firstseen")} AS firstseen, {tracked_timestamp_sql("lastseen")} AS lastseen)
        FROM tracked_flights)
)"""

FILED = f"""filed AS (
    SELECT *, date_diff('second', filed_departure, filed_arrival) AS filed_duration,
        date_diff('second', filed_departure, actual_departure) AS delay_departure,
        date_diff('second', filed_arrival, actual_arrival) AS delay_arrival,
        year(actual_departure)::INT AS year, month(actual_departure)::INT AS month,
        {in_covid("actual_departure")} AS is_during_covid, {phase("actual_departure")} AS phase
    FROM (
        SELECT *, adep AS origin, ades AS destination, ac_type AS typecode,
            {filed_timestamp_sql("filed_off_block_time")} AS filed_departure,
            {filed_timestamp_sql("filed_arrival_time")} AS filed_arrival,
            {filed_timestamp_sql("actual_off_block_time")} AS actual_departure,
            {filed_timestamp_sql("actual_arrival_time")} AS actual_arrival
        FROM filed_flights)
)"""

CURRENT_FILED = f"""{FILED}, current_filed AS (
    FROM filed QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY source_path DESC) = 1
)"""

DELAY_MEANS = """avg(delay_departure) AS avg_delay_departure,
    avg(delay_arrival) AS avg_delay_destination,
    avg(delay_departure + delay_arrival) AS avg_total_delay"""
