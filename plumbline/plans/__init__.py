"""Batch jobs.

Every job is a function ``job(spark, data_dir, options, *, ...)`` that reads the tables under
``data_dir`` and returns its result as a DataFrame. Jobs that have outputs write them when called;
see :class:`plumbline.run.Options` for output locations. ``sql/`` contains the equivalent SQL query
for each result.
"""
