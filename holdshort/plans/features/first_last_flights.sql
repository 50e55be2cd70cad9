SELECT row_id,
       hour_of_day = min(hour_of_day) OVER station AS is_first_flight,
       hour_of_day = max(hour_of_day) OVER station AS is_last_flight
FROM clean_flights
WINDOW station AS (PARTITION BY unique_carrier, origin, continuous_date)
