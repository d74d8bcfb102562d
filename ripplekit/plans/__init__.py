"""Batch jobs: each reads tables from a directory, runs operators, writes any outputs and returns a report.

Every job is called as ``job(spark, data_dir, output_dir=None, **options)``. Jobs that share an
``output_dir`` can read each other's results; without one, a job uses a new directory of its own. A ``.sql``
file named after a job specifies what the job returns with its default options.
"""
