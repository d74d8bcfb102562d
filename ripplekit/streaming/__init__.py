"""Structured Streaming jobs with the same calling convention as the batch jobs.

Each call processes the files that have arrived since the last call with the same ``output_dir`` and
returns the cumulative result. Without a ``landing_dir``, the source table is replayed in several micro-batches.
"""
