SELECT row_id,
       count(*) OVER last_7 AS flights_7_days,
       count(*) OVER last_30 AS flights_30_days,
       avg(target) OVER last_7 AS delay_rate_7_days,
       avg(target) OVER last_30 AS delay_rate_30_days
FROM clean_flights
WINDOW last_7 AS (PARTITION BY origin, dest ORDER BY continuous_date
           RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING),
       last_30 AS (PARTITION BY origin, dest ORDER BY continuous_date
           RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
