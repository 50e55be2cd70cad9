WITH rates AS (
    SELECT row_id, split_name, feature,
           CASE WHEN feature_value IS NULL THEN NULL
                WHEN split_name = 'train' THEN avg(target) OVER (
                    same_value ORDER BY continuous_date, dep_time, row_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                ELSE avg(target) FILTER (split_name = 'train') OVER same_value END AS rate
    FROM category_values
    WINDOW same_value AS (PARTITION BY feature, feature_value)
)
SELECT row_id, split_name,
       max(rate) FILTER (feature = 'unique_carrier') AS unique_carrier_encoded,
       max(rate) FILTER (feature = 'origin') AS origin_encoded,
       max(rate) FILTER (feature = 'dest') AS dest_encoded,
       max(rate) FILTER (feature = 'season') AS season_encoded,
       max(rate) FILTER (feature = 'distance_bins') AS distance_bins_encoded,
       max(rate) FILTER (feature = 'carrier_day_of_week') AS carrier_day_of_week_encoded,
       max(rate) FILTER (feature = 'origin_day_of_week') AS origin_day_of_week_encoded,
       max(rate) FILTER (feature = 'dest_day_of_week') AS dest_day_of_week_encoded,
       max(rate) FILTER (feature = 'carrier_month') AS carrier_month_encoded,
       max(rate) FILTER (feature = 'origin_month') AS origin_month_encoded,
       max(rate) FILTER (feature = 'dest_month') AS dest_month_encoded,
       max(rate) FILTER (feature = 'carrier_distance') AS carrier_distance_encoded
FROM rates
GROUP BY row_id, split_name
