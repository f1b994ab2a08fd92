"""Listing business rules: what counts as current, eligible, publishable or live in each store.

Each rule is defined once here and shared by every job. Functions take and return DataFrames
or columns. Rules are evaluated *before* selecting each listing's latest row, so that only a flag or
count is shuffled instead of the underlying columns and arrays.
"""
