"""Batch jobs.

Each job takes a SparkSession and a directory of input tables and returns a DataFrame. Jobs that
accept an ``output_dir`` write their tables there through ``sources.store`` and return the stored
result. If it is omitted, they use a new directory under ``spark.checkpoint.dir``.

``sql/<job>.sql`` is each job's reference query in DuckDB SQL; tests check that the results match.
"""
