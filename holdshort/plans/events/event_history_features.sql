WITH numbers AS (
    SELECT event_id, user_id, ts, CASE WHEN isfinite(value) THEN value END AS value FROM events
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, value) AS place
    FROM numbers
    WHERE user_id IS NOT NULL
)
SELECT event_id, user_id, ts, value,
       count(value) OVER earlier AS prior_count,
       avg(value) OVER earlier AS prior_mean,
       avg(value) OVER (own ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
       lag(value) OVER own AS lag_1,
       list_reduce(list(value) FILTER (value IS NOT NULL) OVER earlier,
                   lambda level, x: 0.75 * level + 0.25 * x) AS exponential_mean
FROM placed
WINDOW own AS (PARTITION BY user_id ORDER BY place),
       earlier AS (own ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
UNION ALL BY NAME
SELECT * FROM numbers WHERE user_id IS NULL
