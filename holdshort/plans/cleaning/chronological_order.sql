SELECT row_id, month_of_year, day_of_month, dep_time,
       row_number() OVER (ORDER BY month_of_year NULLS LAST, day_of_month NULLS LAST,
                                   dep_time NULLS LAST, row_id) AS flight_position
FROM parse_flight_fields
