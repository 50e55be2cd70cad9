SELECT event_id, user_id, event_type, ts,
       count(*) OVER (PARTITION BY event_type, ts::DATE, hour(ts)) - 1 AS same_hour_peers,
       count(DISTINCT user_id) OVER peers AS distinct_users,
       CASE WHEN user_id IS NOT NULL
            THEN (count(*) OVER own - 1) / nullif(count(*) OVER peers - 1, 0) END AS user_share,
       hour(ts) = min(hour(ts)) OVER peers AS is_first_hour,
       hour(ts) = max(hour(ts)) OVER peers AS is_last_hour
FROM events
WHERE event_type IS NOT NULL AND ts IS NOT NULL
WINDOW peers AS (PARTITION BY event_type, ts::DATE),
       own AS (PARTITION BY event_type, ts::DATE, user_id)
UNION ALL BY NAME
SELECT event_id, user_id, event_type, ts FROM events WHERE event_type IS NULL OR ts IS NULL
