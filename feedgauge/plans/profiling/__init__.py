"""Profiling jobs for data quality, audience, user engagement and post performance."""
