SELECT row_id, continuous_date, target,
       if(continuous_date <= (SELECT split_date FROM split_day), 'train', 'validation')
           AS split_name
FROM clean_flights
