"""Operators that turn a text corpus into training data for language models.

Every operator takes and returns DataFrames. Extra input columns are passed through unchanged,
except that a result column replaces an input column of the same name. Nothing else in the library
depends on this package.
"""
