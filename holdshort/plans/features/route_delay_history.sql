SELECT row_id,
       count(*) OVER route AS route_popularity,
       avg(target) OVER route AS route_delay_rate,
       pow(route_delay_rate, 2) AS delay_rate_squared,
       pow(route_delay_rate, 3) AS delay_rate_cubed
FROM clean_flights
WINDOW route AS (PARTITION BY origin, dest
           ORDER BY continuous_date, dep_time, row_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
