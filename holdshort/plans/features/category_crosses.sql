SELECT row_id,
       unique_carrier || '_' || (recreated_day_of_week - 1) AS carrier_day_of_week,
       origin || '_' || (recreated_day_of_week - 1) AS origin_day_of_week,
       dest || '_' || (recreated_day_of_week - 1) AS dest_day_of_week,
       unique_carrier || '_' || month_of_year AS carrier_month,
       origin || '_' || month_of_year AS origin_month,
       dest || '_' || month_of_year AS dest_month
FROM clean_flights
