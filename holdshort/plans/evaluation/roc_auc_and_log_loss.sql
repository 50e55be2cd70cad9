WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY model_id ORDER BY score)
               + (count(*) OVER (PARTITION BY model_id, score) - 1) / 2 AS mid_rank
    FROM usable_scores
)
SELECT model_id,
       count(*) FILTER (target = 1) AS positives,
       count(*) FILTER (target = 0) AS negatives,
       (avg(mid_rank) FILTER (target = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc,
       avg(-ln(greatest(if(target = 1, score, 1 - score), 1e-15))) AS log_loss
FROM ranked
GROUP BY model_id
