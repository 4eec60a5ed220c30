"""Predefined queries. Each takes a SparkSession and a dataset folder, and returns a DataFrame.

Queries that run a job use a temporary output folder and return the job's output. A companion
``<module>_sql`` module defines the equivalent DuckDB SQL where possible, and the tests validate
the queries against it.
"""
