SELECT row_id, lag(target::DOUBLE) OVER carrier_day AS previous_flight_delay
FROM clean_flights
WINDOW carrier_day AS (PARTITION BY unique_carrier, continuous_date ORDER BY dep_time, row_id)
