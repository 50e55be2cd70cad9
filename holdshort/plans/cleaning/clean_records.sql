SELECT source, row_id, month_of_year, day_of_month, dep_time, unique_carrier, origin, dest,
       distance, target, hour_of_day, continuous_date, recreated_day_of_week
FROM dated_records
WHERE COLUMNS(*) IS NOT NULL
