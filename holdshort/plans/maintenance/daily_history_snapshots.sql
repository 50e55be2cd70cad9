WITH days AS (
    SELECT entity_kind, code, continuous_date,
           count(*) AS day_flights, count(*) FILTER (target = 1) AS day_delayed
    FROM entity_flights
    GROUP BY ALL
)
SELECT *,
       (sum(day_flights) OVER so_far)::BIGINT AS total_flights,
       (sum(day_delayed) OVER so_far)::BIGINT AS total_delayed,
       total_delayed / total_flights AS delay_rate
FROM days
WINDOW so_far AS (PARTITION BY entity_kind, code ORDER BY continuous_date)
