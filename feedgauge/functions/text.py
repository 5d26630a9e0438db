"""Formatting helpers for plain-text reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_number(value: Column | str) -> Column:
    """Format a number with at most two decimals and no trailing zeros, preserving nulls."""
    value = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(
        F.bround(value, 2).cast("decimal(38, 2)").cast("string"), r"\.?0+$", ""
    )


def concat_ordered(text: Column, sort_key: Column, separator: str = "\n") -> Column:
    """Concatenate a group's texts in `sort_key` order. Intended for small report groups."""
    entries = F.array_sort(
        F.collect_list(F.struct(sort_key.alias("order"), text.alias("text")))
    )
    return F.array_join(entries["text"], separator)
