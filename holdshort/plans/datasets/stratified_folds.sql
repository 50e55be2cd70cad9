SELECT row_id, target,
       (ntile(2) OVER (PARTITION BY target ORDER BY continuous_date, dep_time, row_id) - 1)::INTEGER
           AS fold
FROM clean_flights JOIN training_and_validation_sets USING (row_id, continuous_date, target)
WHERE split_name = 'train'
