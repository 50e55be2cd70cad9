SELECT row_id,
       list_reduce(list(target::DOUBLE) OVER route, lambda level, x: 0.75 * level + 0.25 * x)
           AS exponential_moving_average_delay
FROM clean_flights
WINDOW route AS (PARTITION BY origin, dest
           ORDER BY continuous_date, dep_time, row_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
