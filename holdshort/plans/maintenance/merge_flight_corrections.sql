SELECT * FROM flights ANTI JOIN deciding_changes USING (row_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, withdrawn) FROM deciding_changes WHERE NOT withdrawn
