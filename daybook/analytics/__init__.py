"""Approximate aggregations and ML models over postings, for planning and audit."""
