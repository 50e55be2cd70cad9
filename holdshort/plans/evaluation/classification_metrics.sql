SELECT model_id, count(*) AS total,
       count(*) FILTER (target = 0 AND score <= 0.5) AS tn,
       count(*) FILTER (target = 0 AND score > 0.5) AS fp,
       count(*) FILTER (target = 1 AND score <= 0.5) AS fn,
       count(*) FILTER (target = 1 AND score > 0.5) AS tp,
       fp / nullif(tn + fp, 0) AS fpr,
       fn / nullif(fn + tp, 0) AS fnr,
       1 - (fpr + fnr) / 2 AS hard_label_auc,
       ifnull(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM usable_scores
GROUP BY model_id
