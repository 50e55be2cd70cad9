SELECT row_id, change_id, changed_at, ifnull(withdrawn, false) AS withdrawn,
       * EXCLUDE (row_id, change_id, changed_at, withdrawn)
FROM flight_corrections
QUALIFY row_number()
    OVER (PARTITION BY row_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
