"""Read-only data quality checks for values, lookups, site identity, reporting patterns and loads."""
