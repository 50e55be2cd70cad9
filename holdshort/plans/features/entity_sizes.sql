WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY entity_kind, code) AS flight_count FROM entity_flights
)
SELECT DISTINCT entity_kind, code, flight_count,
       quantile_cont(flight_count, 0.25) OVER (PARTITION BY entity_kind) AS small_cut,
       quantile_cont(flight_count, 0.9) OVER (PARTITION BY entity_kind) AS hub_cut
FROM sized
