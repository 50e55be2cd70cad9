-- One row for each clean flight and numeric feature, with gaps set to 0.
WITH numbers AS (
    SELECT row_id, target, split_name,
           ifnull(COLUMNS(* EXCLUDE (
               row_id, target, split_name, continuous_date, unique_carrier, origin, dest, season,
               distance_bins, carrier_day_of_week, origin_day_of_week, dest_day_of_week,
               carrier_month, origin_month, dest_month, carrier_distance))::DOUBLE, 0)
    FROM features_with_gaps
    JOIN training_and_validation_sets USING (row_id, continuous_date, target)
)
UNPIVOT numbers ON COLUMNS(* EXCLUDE (row_id, target, split_name)) INTO NAME feature VALUE number
