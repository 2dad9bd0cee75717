"""Predefined queries for the default study. Each takes a SparkSession and an input table folder.

Queries that write output use a new folder under ``spark.checkpoint.dir``, kept for the lifetime of
the application. To customise the paths or the study, call the underlying job or analysis directly.

Companion ``_sql`` modules define the equivalent DuckDB SQL for queries that SQL can express.
"""
