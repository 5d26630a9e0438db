"""Generic `DataFrame -> DataFrame` operators, independent of the log schema.

They operate on long-format tables and take `by` grouping keys, so a single call can process many
metrics or segments.
"""
