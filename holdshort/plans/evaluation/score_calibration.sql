SELECT model_id,
       (1 + len([1 FOR edge IN range(1, 10) IF score > edge / 10]))::INTEGER AS score_bin,
       count(*) AS scored_rows, avg(score) AS mean_score, avg(target) AS mean_target
FROM usable_scores
GROUP BY ALL
