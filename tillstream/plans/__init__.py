"""Batch jobs, grouped by domain.

Each module defines DataFrame transformations, followed by the job entry points: functions that take
``(spark, data_dir)`` and apply those transformations to the tables in a data directory.
"""
