WITH sizes AS (
    SELECT row_id,
           nullif(count(*) OVER carrier, 0) AS carrier_lagged_size,
           nullif(count(*) OVER leaving, 0) AS origin_lagged_size,
           nullif(count(*) OVER arriving, 0) AS dest_lagged_size
    FROM clean_flights
    WINDOW carrier AS (PARTITION BY unique_carrier
               ORDER BY continuous_date, dep_time, row_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           leaving AS (PARTITION BY origin
               ORDER BY continuous_date, dep_time, row_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           arriving AS (PARTITION BY dest
               ORDER BY continuous_date, dep_time, row_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), cuts AS (
    SELECT *,
           round(quantile_cont(carrier_lagged_size, 0.25) OVER (), 6) AS carrier_cut,
           round(quantile_cont(origin_lagged_size, 0.25) OVER (), 6) AS origin_cut,
           round(quantile_cont(dest_lagged_size, 0.25) OVER (), 6) AS dest_cut,
           round(quantile_cont(origin_lagged_size, 0.9) OVER (), 6) AS hub_cut
    FROM sizes
)
SELECT row_id, carrier_lagged_size, origin_lagged_size, dest_lagged_size,
       if(carrier_lagged_size < carrier_cut, 1, 0) AS is_small_airline,
       if(origin_lagged_size < origin_cut, 1, 0) AS is_small_origin_airport,
       if(dest_lagged_size < dest_cut, 1, 0) AS is_small_dest_airport,
       if(origin_lagged_size > hub_cut, 1, 0) AS is_hub_airport
FROM cuts
