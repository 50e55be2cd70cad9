SELECT *
FROM flight_scores
WHERE model_id IS NOT NULL AND target IN (0, 1) AND NOT isnan(score) AND score BETWEEN 0 AND 1
