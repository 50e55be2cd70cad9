WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY model_id, fold ORDER BY score)
               + (count(*) OVER (PARTITION BY model_id, fold, score) - 1) / 2 AS mid_rank
    FROM usable_scores
    WHERE fold IS NOT NULL
), folds AS (
    SELECT model_id, fold,
           (avg(mid_rank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0)
               AS auc
    FROM ranked
    GROUP BY model_id, fold
), means AS (
    SELECT model_id, learning_rate, tree_depth, count(fold)::INTEGER AS fold_count,
           CASE WHEN count(auc) = count(fold) THEN avg(auc) END AS mean_auc
    FROM model_trials LEFT JOIN folds USING (model_id)
    GROUP BY model_id, learning_rate, tree_depth
)
SELECT *,
       mean_auc IS NOT NULL AND row_number() OVER (
           ORDER BY round(mean_auc, 12) DESC, tree_depth, learning_rate, model_id) = 1 AS is_best
FROM means
