"""Predefined queries over a directory of the service's tables.

Each query is a function of ``(spark, data_dir)``. Queries that can be expressed in SQL have a
matching constant with the reference DuckDB SQL, which the tests use to validate their results.
"""
