"""Structured Streaming jobs.

They take the same arguments as the batch jobs. By default a job processes all available data and
returns; with ``every`` it keeps running and polls for new files at that trigger interval.
``files_per_batch`` limits the size of a micro-batch. When restarted with the same output folder, a
job resumes from its checkpoint without losing or duplicating rows.
"""
