WITH sweep AS (
    SELECT model_id, threshold_pct,
           count(*) FILTER (target = 0 AND score <= threshold_pct / 100) AS tn,
           count(*) FILTER (target = 0 AND score > threshold_pct / 100) AS fp,
           count(*) FILTER (target = 1 AND score <= threshold_pct / 100) AS fn,
           count(*) FILTER (target = 1 AND score > threshold_pct / 100) AS tp,
           fp / nullif(tn + fp, 0) AS fpr,
           fn / nullif(fn + tp, 0) AS fnr,
           ifnull(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_pct FROM usable_scores)
    GROUP BY model_id, threshold_pct
)
SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
FROM sweep
