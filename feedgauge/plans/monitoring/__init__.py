"""Outlier and outage detection for product metrics."""
