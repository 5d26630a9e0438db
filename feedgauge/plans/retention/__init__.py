"""Retention analysis: weekly lifecycle, daily cohorts and DAU drop diagnosis."""
