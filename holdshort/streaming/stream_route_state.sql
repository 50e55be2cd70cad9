WITH aged AS (
    SELECT origin, dest, target::DOUBLE AS label,
           target - lag(target) OVER route AS step,
           count(*) OVER (route ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS age
    FROM stream_clean_flights
    WINDOW route AS (PARTITION BY origin, dest ORDER BY continuous_date, dep_time, row_id)
)
SELECT origin, dest,
       count(*) AS route_popularity,
       arg_min(label, age) AS previous_delay_rate_1,
       avg(label) FILTER (age <= 7) AS moving_average_delay_7day,
       avg(label) FILTER (age <= 30) AS moving_average_delay_30day,
       list_reduce(list(label ORDER BY age DESC), lambda level, x: 0.75 * level + 0.25 * x)
           AS exponential_moving_average_delay,
       avg(step) FILTER (age <= 7) AS delay_trend
FROM aged
GROUP BY origin, dest
