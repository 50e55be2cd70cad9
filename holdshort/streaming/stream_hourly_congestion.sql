WITH movements AS (
    SELECT continuous_date, hour_of_day,
           unnest([origin, dest]) AS airport, unnest([true, false]) AS leaving
    FROM stream_clean_flights
)
SELECT airport, continuous_date, hour_of_day,
       count(*) FILTER (leaving) AS departures, count(*) FILTER (NOT leaving) AS arrivals
FROM movements
GROUP BY ALL
