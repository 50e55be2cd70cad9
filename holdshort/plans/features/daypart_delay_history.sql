SELECT row_id,
       avg(target) OVER morning AS morning_delay_rate,
       avg(target) OVER evening AS evening_delay_rate,
       avg(target) OVER night AS night_delay_rate
FROM clean_flights JOIN time_and_distance_features USING (row_id)
WINDOW morning AS (PARTITION BY unique_carrier, is_morning_flight
           ORDER BY continuous_date, dep_time, row_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       evening AS (PARTITION BY unique_carrier, is_evening_flight
           ORDER BY continuous_date, dep_time, row_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       night AS (PARTITION BY unique_carrier, is_night_flight
           ORDER BY continuous_date, dep_time, row_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
