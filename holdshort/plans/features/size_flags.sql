WITH judged AS (
    SELECT row_id, entity_kind,
           flight_count < round(small_cut, 6) AS small, flight_count > round(hub_cut, 6) AS hub
    FROM entity_flights JOIN entity_sizes USING (entity_kind, code)
), flags AS (
    SELECT row_id,
           bool_or(small AND entity_kind = 'carrier')::INTEGER AS is_small_airline,
           bool_or(small AND entity_kind = 'origin')::INTEGER AS is_small_origin_airport,
           bool_or(small AND entity_kind = 'dest')::INTEGER AS is_small_dest_airport,
           bool_or(hub AND entity_kind = 'origin')::INTEGER AS is_hub_airport
    FROM judged
    GROUP BY row_id
)
SELECT flags.*,
       least(is_small_origin_airport, is_small_dest_airport) AS small_airport_route,
       least(is_small_airline, greatest(is_small_origin_airport, is_small_dest_airport))
           AS carrier_small_airport_interaction,
       is_small_airline * carrier_delay_rate AS small_airline_delay_impact
FROM flags JOIN carrier_delay_history USING (row_id)
