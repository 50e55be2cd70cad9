SELECT row_id,
       lag(target::DOUBLE, 1) OVER route AS previous_delay_rate_1,
       lag(target::DOUBLE, 7) OVER route AS previous_delay_rate_7,
       lag(target::DOUBLE, 30) OVER route AS previous_delay_rate_30
FROM clean_flights
WINDOW route AS (PARTITION BY origin, dest ORDER BY continuous_date, dep_time, row_id)
