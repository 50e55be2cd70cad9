SELECT row_id,
       avg(target) OVER (route ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
           AS moving_average_delay_7day,
       avg(target) OVER (route ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
           AS moving_average_delay_30day
FROM clean_flights
WINDOW route AS (PARTITION BY origin, dest ORDER BY continuous_date, dep_time, row_id)
