SELECT row_id,
       count(*) OVER leaving AS origin_airport_busyness,
       count(*) OVER arriving AS dest_airport_busyness,
       avg(target) OVER leaving AS origin_airport_delay_rate,
       avg(target) OVER arriving AS dest_airport_delay_rate
FROM clean_flights
WINDOW leaving AS (PARTITION BY origin
           ORDER BY continuous_date, dep_time, row_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       arriving AS (PARTITION BY dest
           ORDER BY continuous_date, dep_time, row_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
