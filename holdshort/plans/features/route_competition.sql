SELECT row_id,
       (count(DISTINCT unique_carrier) OVER route_day)::INTEGER AS carriers_on_route,
       (count(*) OVER own - 1) / nullif(count(*) OVER route_day - 1, 0)
           AS carrier_market_share_on_route
FROM clean_flights
WINDOW route_day AS (PARTITION BY origin, dest, continuous_date),
       own AS (PARTITION BY origin, dest, continuous_date, unique_carrier)
