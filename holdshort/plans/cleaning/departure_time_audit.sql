SELECT flights.dep_time,
       strftime(corrected.dep_time, '%H:%M') AS corrected_time,
       strftime(legacy.dep_time, '%H:%M') AS legacy_time,
       count(*) AS flight_count,
       count(*) FILTER (dep_delayed_15min) AS delayed_count
FROM flights
JOIN parse_flight_fields AS corrected USING (row_id)
JOIN parsed_records AS legacy USING (row_id)
WHERE legacy.source = 'legacy' AND corrected.dep_time IS DISTINCT FROM legacy.dep_time
GROUP BY ALL
