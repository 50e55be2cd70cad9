SELECT feature, tn, fp, fn, tp,
       fp / nullif(tn + fp, 0) AS fpr,
       fn / nullif(fn + tp, 0) AS fnr,
       1 - (fpr + fnr) / 2 AS hard_label_auc,
       ifnull(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       roc_auc
FROM features_as_scores
WHERE split_name = 'validation'
  AND feature IN ('carrier_delay_rate', 'origin_airport_delay_rate', 'route_delay_rate',
                  'carrier_route_time_delay_rate', 'moving_average_delay_7day')
