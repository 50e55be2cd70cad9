WITH steps AS (
    SELECT *, target - lag(target) OVER route AS step
    FROM clean_flights
    WINDOW route AS (PARTITION BY origin, dest ORDER BY continuous_date, dep_time, row_id)
)
SELECT row_id, avg(step) OVER (route ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS delay_trend
FROM steps
WINDOW route AS (PARTITION BY origin, dest ORDER BY continuous_date, dep_time, row_id)
