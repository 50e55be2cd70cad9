"""Feature diagnostics: missing values, distributions and association with delays."""
