"""End-to-end plans over a directory of input tables: ``plan(spark, data_dir)`` returns a DataFrame.

A plan that writes data starts from an empty scratch workspace and runs all of its upstream jobs.
Deployments that keep state between runs call :mod:`aerolag.jobs` and :mod:`aerolag.streaming` instead.

Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding plan module.
"""
