"""Batch jobs and reports, each callable as ``job(spark, data_dir)``.

Each ``*_sql`` module contains DuckDB reference queries for the jobs in the corresponding module.
The tests compare each job's output with its reference query.
"""
