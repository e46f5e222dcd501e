"""Batch jobs that persist their results.

Each entry point takes ``(spark, data_dir, out_dir)`` and returns the data it wrote, or a summary
of it. Without ``out_dir`` it performs a dry run that writes to scratch space. Every job is safe to
rerun, and a failed run leaves the previous results readable.
"""
