SELECT row_id, month_of_year, day_of_month, day_of_week, flight_date, dep_time, hour_of_day, target
FROM parsed_records
WHERE source = 'flights'
