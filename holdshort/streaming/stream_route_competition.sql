WITH carriers AS (
    SELECT origin, dest, continuous_date, unique_carrier, count(*) AS carrier_flights
    FROM stream_clean_flights
    GROUP BY ALL
)
SELECT *,
       (sum(carrier_flights) OVER route_day)::BIGINT AS route_flights,
       (count(*) OVER route_day)::INTEGER AS carriers_on_route,
       (carrier_flights - 1) / nullif(route_flights - 1, 0) AS carrier_market_share_on_route
FROM carriers
WINDOW route_day AS (PARTITION BY origin, dest, continuous_date)
