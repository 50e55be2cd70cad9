-- One row for each clean flight and categorical feature.
WITH categories AS (
    SELECT row_id, continuous_date, dep_time, target, split_name, unique_carrier, origin, dest,
           season, distance_bins, category_crosses.* EXCLUDE (row_id), carrier_distance
    FROM clean_flights
    JOIN training_and_validation_sets USING (row_id, continuous_date, target)
    JOIN calendar_features USING (row_id, continuous_date)
    JOIN time_and_distance_features USING (row_id)
    JOIN category_crosses USING (row_id)
    JOIN carrier_distance_bins USING (row_id)
)
SELECT *
FROM categories UNPIVOT INCLUDE NULLS (
    feature_value FOR feature
    IN (COLUMNS(* EXCLUDE (row_id, continuous_date, dep_time, target, split_name)))
)
