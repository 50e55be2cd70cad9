SELECT row_id,
       avg(target) OVER overall AS carrier_delay_rate,
       avg(target) OVER at_origin AS carrier_origin_delay_rate,
       avg(target) OVER on_route AS carrier_route_delay_rate,
       avg(target) OVER at_hour AS carrier_route_time_delay_rate
FROM clean_flights
WINDOW overall AS (PARTITION BY unique_carrier
           ORDER BY continuous_date, dep_time, row_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       at_origin AS (PARTITION BY unique_carrier, origin
           ORDER BY continuous_date, dep_time, row_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       on_route AS (PARTITION BY unique_carrier, origin, dest
           ORDER BY continuous_date, dep_time, row_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       at_hour AS (PARTITION BY unique_carrier, origin, dest, hour_of_day
           ORDER BY continuous_date, dep_time, row_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
