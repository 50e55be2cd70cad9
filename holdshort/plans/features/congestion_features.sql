SELECT row_id,
       count(*) OVER (PARTITION BY origin, continuous_date, hour_of_day) - 1
           AS flights_departing_same_hour,
       count(*) OVER (PARTITION BY dest, continuous_date, hour_of_day) - 1
           AS flights_arriving_same_hour,
       count(*) OVER (PARTITION BY continuous_date) - 1 AS total_flights_for_day
FROM clean_flights
