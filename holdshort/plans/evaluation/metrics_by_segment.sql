WITH segments AS (
    SELECT model_id, usable_scores.target, score,
           unnest(['unique_carrier', 'origin', 'hour_of_day']) AS feature,
           unnest([unique_carrier, origin, hour_of_day::VARCHAR]) AS feature_value
    FROM usable_scores JOIN clean_flights USING (row_id)
)
SELECT model_id, feature, feature_value,
       count(*) AS scored_rows, avg(target) AS mean_target, avg(score) AS mean_score,
       count(*) FILTER (target = 0 AND score <= 0.5) AS tn,
       count(*) FILTER (target = 0 AND score > 0.5) AS fp,
       count(*) FILTER (target = 1 AND score <= 0.5) AS fn,
       count(*) FILTER (target = 1 AND score > 0.5) AS tp,
       fp / nullif(tn + fp, 0) AS fpr,
       fn / nullif(fn + tp, 0) AS fnr,
       ifnull(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM segments
GROUP BY model_id, feature, feature_value
