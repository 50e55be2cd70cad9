SELECT row_id, continuous_date,
       avg(target) OVER carrier AS carrier_delay_rate,
       avg(target) OVER station AS carrier_origin_delay_rate,
       count(*) OVER leaving AS origin_airport_busyness,
       avg(target) OVER leaving AS origin_airport_delay_rate,
       count(*) OVER arriving AS dest_airport_busyness,
       avg(target) OVER arriving AS dest_airport_delay_rate
FROM clean_records
WHERE source = 'extended'
WINDOW carrier AS (PARTITION BY unique_carrier
           ORDER BY continuous_date, dep_time, row_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       station AS (PARTITION BY unique_carrier, origin
           ORDER BY continuous_date, dep_time, row_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       leaving AS (PARTITION BY origin
           ORDER BY continuous_date, dep_time, row_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       arriving AS (PARTITION BY dest
           ORDER BY continuous_date, dep_time, row_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
