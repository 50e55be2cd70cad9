-- Each numeric feature judged as a score on each side, with the area from the sum of mid-ranks.
WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY split_name, feature ORDER BY number)
               + (count(*) OVER (PARTITION BY split_name, feature, number) - 1) / 2 AS mid_rank
    FROM numeric_values
)
SELECT split_name, feature,
       count(*) FILTER (target = 0 AND number <= 0.5) AS tn,
       count(*) FILTER (target = 0 AND number > 0.5) AS fp,
       count(*) FILTER (target = 1 AND number <= 0.5) AS fn,
       count(*) FILTER (target = 1 AND number > 0.5) AS tp,
       (avg(mid_rank) FILTER (target = 1) - (fn + tp + 1) / 2) / nullif(tn + fp, 0) AS roc_auc
FROM ranked
GROUP BY split_name, feature
