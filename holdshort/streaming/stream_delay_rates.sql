WITH roles AS (
    SELECT target,
           unnest(['carrier', 'origin', 'dest']) AS entity_kind,
           unnest([unique_carrier, origin, dest]) AS code
    FROM stream_clean_flights
)
SELECT entity_kind, code,
       count(*) AS flight_count, count(*) FILTER (target = 1) AS delayed_count,
       avg(target) AS delay_rate
FROM roles
GROUP BY ALL
