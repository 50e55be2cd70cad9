SELECT feature, feature_value,
       (row_number() OVER (PARTITION BY feature ORDER BY feature_value) - 1)::INTEGER
           AS category_code,
       count(*) FILTER (split_name = 'train') AS train_rows,
       count(*) FILTER (split_name = 'validation') AS validation_rows
FROM category_values
WHERE feature_value IS NOT NULL
GROUP BY feature, feature_value
