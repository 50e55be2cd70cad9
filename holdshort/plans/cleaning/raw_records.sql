-- Every table of raw flight records, told apart by `source`, so that the rules are stated once.
SELECT 'flights' AS source, * FROM flights
UNION ALL BY NAME SELECT 'legacy' AS source, * FROM flights
UNION ALL BY NAME SELECT 'seasonal' AS source, * FROM seasonal_flights
UNION ALL BY NAME SELECT 'scheduled' AS source, * FROM scheduled_flights
UNION ALL BY NAME SELECT DISTINCT 'feed' AS source, * EXCLUDE (reported_at) FROM flight_feed
UNION ALL BY NAME SELECT 'corrected' AS source, * FROM merge_flight_corrections
UNION ALL BY NAME SELECT 'extended' AS source, * FROM flights
UNION ALL BY NAME
SELECT DISTINCT 'extended' AS source, * EXCLUDE (reported_at)
FROM flight_feed ANTI JOIN flights USING (row_id)
