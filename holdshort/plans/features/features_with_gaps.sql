-- The feature table before the zero fill, without the noise feature.
SELECT * EXCLUDE (bin_number)
FROM (
    SELECT row_id, target, unique_carrier, origin, dest, distance, hour_of_day, day_of_month
    FROM clean_flights
)
JOIN calendar_features USING (row_id)
JOIN time_and_distance_features USING (row_id)
JOIN category_crosses USING (row_id)
JOIN carrier_distance_bins USING (row_id)
JOIN carrier_delay_history USING (row_id)
JOIN airport_delay_history USING (row_id)
JOIN route_delay_history USING (row_id)
JOIN route_moving_averages USING (row_id)
JOIN route_exponential_average USING (row_id)
JOIN route_delay_trend USING (row_id)
JOIN route_lagged_delays USING (row_id)
JOIN daypart_delay_history USING (row_id)
JOIN carrier_previous_flight USING (row_id)
JOIN congestion_features USING (row_id)
JOIN route_competition USING (row_id)
JOIN first_last_flights USING (row_id)
JOIN airport_hourly_traffic USING (row_id)
JOIN size_flags USING (row_id)
