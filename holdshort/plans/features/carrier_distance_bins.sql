-- Edges are counted in thousandths, which makes them whole numbers.
WITH extent AS (
    SELECT *, min(distance::HUGEINT) OVER () AS low, max(distance::HUGEINT) OVER () AS high
    FROM clean_flights
), binned AS (
    SELECT row_id, unique_carrier,
           [1000 * low + step * (high - low) FOR step IN [-1, 200, 400, 600, 800, 1000]] AS edges,
           len([1 FOR step IN [-1, 200, 400, 600, 800]
                IF 1000 * low + step * (high - low) < 1000 * distance::HUGEINT])::INTEGER
               AS bin_number
    FROM extent
), printed AS (
    SELECT *,
           [regexp_replace((edge::DECIMAL(30, 0) * 0.001)::VARCHAR, '0{1,2}$', '')
            FOR edge IN edges] AS texts
    FROM binned
)
SELECT row_id, bin_number,
       unique_carrier || '_(' || texts[bin_number] || ', ' || texts[bin_number + 1] || ']'
           AS carrier_distance
FROM printed
