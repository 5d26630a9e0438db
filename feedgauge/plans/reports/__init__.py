"""Recurring reports and dashboard tables."""
