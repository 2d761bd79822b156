"""Accident data jobs, composed from the operators.

A module's ``__all__`` lists its queries. A query takes ``(spark, data_dir)``, where ``data_dir``
holds the input tables as ``<name>.parquet``, and returns a DataFrame. Queries that also write tables
take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules provide equivalent DuckDB queries, which the tests use as reference implementations.
"""
