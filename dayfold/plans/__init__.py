"""End-to-end pipelines for each job and report, exposed as functions of ``(spark, data_dir)``.

A plan runs its job on a dataset (see :mod:`dayfold.sources.dataset`) in a fresh workspace and returns the
output read back from the job's sinks. Use plans to try jobs on a copy of real data, or as usage examples.
Most have a matching ``*_SQL`` constant with an equivalent DuckDB query, which the tests use as the
expected result.
"""
