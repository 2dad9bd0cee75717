"""DuckDB SQL for the landing file queries."""

from skylull.queries.shared_sql import tracked_timestamp_sql

WITH_RECORDS = r"""WITH csv_files AS (
    SELECT file_path, list_filter(
        regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n'),
        lambda line: line <> '') AS lines
    FROM landing_files
    WHERE ends_with(file_path, '.csv')
        AND NOT starts_with(split_part(file_path, '/', -1), '_SUCCESS')
), lines AS (
    SELECT file_path, number, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM csv_files, unnest(lines) WITH ORDINALITY AS numbered(line, number)
), headers AS (
    SELECT file_path, fields AS header, list_transform(fields, lambda name: lower(name)) AS folded,
        list_has_all(folded, ['origin', 'destination', 'typecode', 'firstseen', 'lastseen'])
            AS loadable
    FROM lines WHERE number = 1
), records AS (
    FROM lines JOIN headers USING (file_path) WHERE number > 1
)"""


def _select_fields_by_name(header: str, *names: str) -> str:
    return ", ".join(
        f"fields[list_position({header}, '{name}')] AS {name}" for name in names
    )


_FLIGHT_COLUMNS = ("origin", "destination", "typecode", "firstseen", "lastseen")

LANDING_FILE_AUDIT = f"""{WITH_RECORDS}, counts AS (
    SELECT file_path, any_value(loadable) AS loadable,
        coalesce(any_value(len(header)), 0)::INT AS header_fields,
        count(*) FILTER (number > 1) AS data_lines,
        count(*) FILTER (len(fields) <> len(header)) AS malformed_lines
    FROM csv_files LEFT JOIN headers USING (file_path) LEFT JOIN lines USING (file_path)
    GROUP BY file_path
)
SELECT file_path, strlen(body) AS size_bytes,
    CASE WHEN header_fields IS NULL THEN 'ignored' WHEN header_fields = 0 THEN 'empty'
        WHEN NOT loadable THEN 'missing_columns' WHEN data_lines = 0 THEN 'no_rows'
        ELSE 'ok' END AS status,
    header_fields, data_lines, malformed_lines
FROM landing_files LEFT JOIN counts USING (file_path)"""

READ_TRACKED_BY_HEADER = rf"""{WITH_RECORDS}, flights AS (
    SELECT file_path, regexp_extract(file_path, 'flightlist_(\d{{8}}_\d{{8}})', 1) AS filename,
        {_select_fields_by_name("folded", *_FLIGHT_COLUMNS)}
    FROM records WHERE loadable AND len(fields) = len(header)
)
SELECT * REPLACE ({tracked_timestamp_sql("firstseen")} AS firstseen, {tracked_timestamp_sql("lastseen")} AS lastseen)
FROM flights"""

STACK_CSV_BY_POSITION = f"""{WITH_RECORDS}
SELECT fields[1] AS origin, fields[2] AS destination, fields[3] AS typecode,
    fields[4] AS firstseen, fields[5] AS lastseen
FROM records WHERE len(header) = 5"""

COMPACT_CSV_FOLDERS = f"""{WITH_RECORDS}
SELECT split_part(file_path, '/', -2) AS dataset,
    {_select_fields_by_name("header", "callsign", *_FLIGHT_COLUMNS, "remark")}
FROM records"""
