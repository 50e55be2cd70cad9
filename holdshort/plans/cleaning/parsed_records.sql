WITH numbers AS (
    SELECT * EXCLUDE (month_of_year, day_of_month, day_of_week),
           try_cast(regexp_extract(
               replace(COLUMNS(['month_of_year', 'day_of_month', 'day_of_week']), 'c-', ''),
               '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS INTEGER)
    FROM raw_records
), clock AS (
    SELECT *,
           regexp_extract(
               CASE WHEN source = 'legacy' THEN dep_time::VARCHAR ELSE printf('%04d', dep_time) END,
               '^(2[0-3]|[01][0-9]|[0-9])([0-5][0-9]|[0-9])$', ['hours', 'minutes']) AS digits
    FROM numbers
)
SELECT source, row_id, month_of_year, day_of_month, day_of_week,
       try(make_date(2000, month_of_year, day_of_month)) AS flight_date,
       try_cast(digits.hours AS INTEGER) AS hour_of_day,
       make_timestamp(1900, 1, 1, hour_of_day, try_cast(digits.minutes AS INTEGER), 0) AS dep_time,
       unique_carrier, origin, dest, distance, dep_delayed_15min::INTEGER AS target
FROM clock
