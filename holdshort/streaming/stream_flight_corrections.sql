SELECT * FROM deciding_changes
