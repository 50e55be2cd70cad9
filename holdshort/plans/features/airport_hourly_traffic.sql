SELECT row_id,
       count(*) OVER (PARTITION BY origin, hour_of_day) AS origin_airport_hourly_traffic,
       count(*) OVER (PARTITION BY dest, hour_of_day) AS dest_airport_hourly_traffic
FROM clean_flights
