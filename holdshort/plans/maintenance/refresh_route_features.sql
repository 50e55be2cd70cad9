WITH steps AS (
    SELECT *, target - lag(target) OVER route AS step
    FROM clean_records
    WHERE source = 'corrected'
    WINDOW route AS (PARTITION BY origin, dest ORDER BY continuous_date, dep_time, row_id)
)
SELECT row_id, origin, dest, continuous_date,
       count(*) OVER earlier AS route_popularity,
       avg(target) OVER earlier AS route_delay_rate,
       avg(target) OVER last_7 AS moving_average_delay_7day,
       avg(target) OVER last_30 AS moving_average_delay_30day,
       list_reduce(list(target::DOUBLE) OVER earlier, lambda level, x: 0.75 * level + 0.25 * x)
           AS exponential_moving_average_delay,
       avg(step) OVER last_7 AS delay_trend
FROM steps
WINDOW route AS (PARTITION BY origin, dest ORDER BY continuous_date, dep_time, row_id),
       earlier AS (route ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       last_7 AS (route ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       last_30 AS (route ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
