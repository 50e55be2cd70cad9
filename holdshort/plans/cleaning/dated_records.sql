WITH days AS (
    SELECT DISTINCT source, flight_date FROM parsed_records WHERE flight_date IS NOT NULL
), gaps AS (
    SELECT *, flight_date - lag(flight_date) OVER (PARTITION BY source ORDER BY flight_date) AS gap
    FROM days
), years AS (
    SELECT source, flight_date,
           2000 + count(*) FILTER (gap > 180 AND source <> 'feed')
               OVER (PARTITION BY source ORDER BY flight_date) AS final_year
    FROM gaps
)
SELECT * EXCLUDE (final_year, day_of_week),
       make_date(final_year, month_of_year, day_of_month) AS continuous_date,
       isodow(continuous_date)::INTEGER AS recreated_day_of_week
FROM parsed_records JOIN years USING (source, flight_date)
