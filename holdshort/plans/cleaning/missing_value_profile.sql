WITH counts AS (
    SELECT count(*) AS total_rows, count(COLUMNS(* EXCLUDE (source, row_id, flight_date)))
    FROM dated_records
    WHERE source = 'flights'
)
SELECT column_name, total_rows - filled AS missing_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE filled)
