SELECT row_id,
       (hour_of_day BETWEEN 6 AND 9)::INTEGER AS is_morning_flight,
       (hour_of_day BETWEEN 18 AND 21)::INTEGER AS is_evening_flight,
       (hour_of_day NOT BETWEEN 6 AND 21)::INTEGER AS is_night_flight,
       CASE WHEN distance > 1000 THEN 'Long' WHEN distance > 500 THEN 'Medium'
            WHEN distance > 0 THEN 'Short' END AS distance_bins,
       try_cast(distance::HUGEINT * hour_of_day AS BIGINT) AS distance_times_time_of_day,
       try_cast(distance::HUGEINT * distance AS BIGINT) AS distance_squared,
       (hour_of_day * hour_of_day)::BIGINT AS hour_squared
FROM clean_flights
