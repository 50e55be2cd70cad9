WITH faults AS (
    SELECT row_id,
           MAP {
               'bad_month': parsed.month_of_year IS NULL,
               'bad_day': parsed.day_of_month IS NULL,
               'bad_weekday': parsed.day_of_week IS NULL,
               'impossible_date': parsed.month_of_year IS NOT NULL
                   AND parsed.day_of_month IS NOT NULL AND flight_date IS NULL,
               'bad_time': parsed.dep_time IS NULL,
               'missing_code': unique_carrier IS NULL OR origin IS NULL OR dest IS NULL,
               'missing_distance': distance IS NULL,
               'missing_label': target IS NULL,
               'unbinned_distance': distance <= 0
           } AS fails
    FROM parse_flight_fields AS parsed JOIN flights USING (row_id)
), checks AS (
    SELECT unnest(['bad_month', 'bad_day', 'bad_weekday', 'impossible_date', 'bad_time',
                   'missing_code', 'missing_distance', 'missing_label', 'unbinned_distance'])
               AS check_name
), counted AS (
    SELECT check_name,
           (SELECT count(*) FROM faults WHERE fails[check_name]) AS failed_rows,
           (SELECT count(*) FROM faults) AS total_rows,
           (SELECT min(row_id) FROM faults WHERE fails[check_name]) AS first_row_id
    FROM checks
)
SELECT *, check_name IN ('bad_month', 'bad_day', 'bad_weekday') AND failed_rows > 0
              AS stops_strict_run
FROM counted
