"""Read-only data quality checks for the dimensions, postings, marts and run log. Each returns its findings."""
