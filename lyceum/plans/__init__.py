"""Warehouse jobs and reports, organized into one package per subject area.

Each module exposes up to three layers:

* DataFrame transformations, which implement the business logic;
* a job, which takes a :class:`~lyceum.streaming.job.Job` and writes tables or feeds;
* a query, which takes ``(spark, data_dir)``, runs on a directory of Parquet inputs and returns the result.

A ``.sql`` file next to a module computes the same result in DuckDB SQL, as an independent cross-check.
"""
