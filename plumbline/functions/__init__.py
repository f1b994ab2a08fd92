"""Column expressions composed of Spark's built-in functions.

Results do not depend on the session time zone or ANSI mode, and malformed input yields null
instead of failing the job.
"""
