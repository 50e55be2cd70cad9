SELECT row_id,
       CASE WHEN flight_date IS NULL THEN 'bad_date'
            WHEN parsed.dep_time IS NULL THEN 'bad_time'
            WHEN unique_carrier IS NULL THEN 'missing_carrier'
            WHEN origin IS NULL THEN 'missing_origin'
            WHEN dest IS NULL THEN 'missing_dest'
            WHEN distance IS NULL THEN 'missing_distance'
            ELSE 'missing_label' END AS reason,
       flights.* EXCLUDE (row_id)
FROM flights
JOIN parse_flight_fields AS parsed USING (row_id)
ANTI JOIN clean_flights USING (row_id)
