SELECT DATE '2000-01-01'
           + floor(round(quantile_cont(continuous_date - DATE '2000-01-01', 0.8), 6))::INTEGER
           AS split_date
FROM clean_flights
