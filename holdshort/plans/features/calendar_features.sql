SELECT row_id, continuous_date,
       dayofyear(continuous_date)::INTEGER AS day_of_year,
       weekofyear(continuous_date)::INTEGER AS week_of_year,
       month_of_year,
       quarter(continuous_date)::INTEGER AS quarter_of_year,
       recreated_day_of_week,
       (recreated_day_of_week IN (6, 7))::INTEGER AS is_weekend,
       CASE WHEN month_of_year <= 3 THEN 'Winter' WHEN month_of_year <= 6 THEN 'Spring'
            WHEN month_of_year <= 9 THEN 'Summer' ELSE 'Fall' END AS season
FROM clean_flights
