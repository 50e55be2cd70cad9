SELECT row_id, continuous_date, target,
       unnest(['carrier', 'origin', 'dest']) AS entity_kind,
       unnest([unique_carrier, origin, dest]) AS code
FROM clean_flights
