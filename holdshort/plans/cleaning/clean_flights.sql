SELECT * EXCLUDE (source) FROM clean_records WHERE source = 'flights'
