"""Batch jobs, organized by subject area.

Each module defines DataFrame transformations, followed by the jobs that apply them to a directory of
tables: ``job(spark, data_dir)``. Jobs that write tables also take an ``output_dir``.
A ``.sql`` file next to a job is its reference query, which the tests compare the job's output against.
"""
