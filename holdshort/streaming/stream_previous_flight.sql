SELECT row_id,
       lag(target::DOUBLE) OVER carrier_day AS previous_flight_delay,
       hour_of_day = min(hour_of_day) OVER station AS is_first_flight,
       hour_of_day = max(hour_of_day) OVER station AS is_last_flight
FROM stream_clean_flights
WINDOW carrier_day AS (PARTITION BY unique_carrier, continuous_date ORDER BY dep_time, row_id),
       station AS (PARTITION BY unique_carrier, origin, continuous_date)
