"""Predefined queries over a directory of input tables. Each query is a function of ``(spark, data_dir)``.

Queries that depend on the year range or a model accept a ``Study`` as a third argument to override the defaults.
Queries that run a job write to a scratch folder and return the job's published output. Each module has a companion
``*_sql`` module with an independent DuckDB SQL reference implementation; the tests compare the two.
"""
