WITH lines AS (
    SELECT line_id AS row_id, file_name, string_split(line_text, ',') AS parts
    FROM flight_lines
    WHERE trim(line_text, ' ') <> '' AND NOT starts_with(line_text, 'Month,')
), judged AS (
    SELECT *,
           CASE WHEN len(parts) <> 9 THEN 'field_count'
                WHEN list_bool_and([
                         text = '' OR (regexp_full_match(text, '[+-]?[0-9]+')
                                       AND try_cast(text AS BIGINT) IS NOT NULL)
                         FOR text IN [trim(parts[4], ' '), trim(parts[8], ' ')]]) THEN 'ok'
                ELSE 'bad_number' END AS status,
           CASE WHEN status = 'ok' THEN [nullif(part, '') FOR part IN parts] END AS fields
    FROM lines
)
SELECT row_id, file_name, status,
       fields[1] AS month_of_year, fields[2] AS day_of_month, fields[3] AS day_of_week,
       try_cast(fields[4] AS BIGINT) AS dep_time,
       fields[5] AS unique_carrier, fields[6] AS origin, fields[7] AS dest,
       try_cast(fields[8] AS BIGINT) AS distance,
       CASE WHEN lower(trim(fields[9], ' ')) IN ('y', 'true') THEN true
            WHEN lower(trim(fields[9], ' ')) IN ('n', 'false') THEN false END AS dep_delayed_15min
FROM judged
