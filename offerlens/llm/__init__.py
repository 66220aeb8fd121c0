"""Operators that turn crawled pages and documents into training data for language models.

Operators take and return DataFrames. They select only the columns they need, so extra input columns never cause name
collisions. ``queries`` applies them to a directory of tables. Nothing else in the library depends on this package.
"""
