SELECT row_id, flight_date AS base_date, continuous_date, recreated_day_of_week
FROM dated_records
WHERE source = 'seasonal'
