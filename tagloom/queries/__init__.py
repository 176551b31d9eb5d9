"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables.

Each module ``x`` has a companion ``x_sql`` with equivalent DuckDB SQL for the queries that SQL can express.
The tests compare their results. Queries that persist output write to a new directory under
``spark.checkpoint.dir``; the jobs in ``plans`` and ``streaming`` take the output directory as an argument.
"""
