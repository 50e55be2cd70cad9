WITH gaps AS (SELECT count(*) - count(COLUMNS(*)) FROM features_with_gaps)
SELECT column_name,
       column_name <> 'distance_bins' AS is_numeric,
       missing AS missing_before_fill,
       if(is_numeric, 0, missing) AS missing_after_fill
FROM (UNPIVOT gaps ON COLUMNS(*) INTO NAME column_name VALUE missing)
WHERE missing > 0
