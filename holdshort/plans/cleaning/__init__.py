"""Clean raw flight records into typed, dated, complete rows and report data quality issues."""
