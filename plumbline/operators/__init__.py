"""Generic DataFrame transformations with no listing-specific logic.

Keys, columns and limits are parameters. Every operator assumes keys may be heavily skewed, and
pre-aggregates or splits a hot key before its rows reach a single task.
"""
