WITH observations AS (
    SELECT feature, feature_value, NULL AS number, target
    FROM category_values
    WHERE feature IN ('unique_carrier', 'origin', 'dest', 'season', 'distance_bins',
                      'carrier_month')
    UNION ALL
    SELECT feature, number::VARCHAR, number, target
    FROM clean_flights
    UNPIVOT (number FOR feature IN (hour_of_day, month_of_year, recreated_day_of_week, distance))
)
SELECT feature, feature_value,
       row_number() OVER (PARTITION BY feature ORDER BY number, feature_value) AS value_rank,
       count(*) AS flight_count,
       avg(target) AS mean_target
FROM observations
WHERE feature_value IS NOT NULL
GROUP BY feature, feature_value, number
