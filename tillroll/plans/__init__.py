"""Batch jobs and reports.

Each job takes a SparkSession and the input data directory, and returns its main result. Jobs that
write tables also take an output directory. Each module has a ``*_sql`` counterpart with equivalent
DuckDB queries, which the tests use as the reference implementation.
"""
