"""End-to-end jobs: each reads tables from a directory, applies the library's transformations and returns a DataFrame.

Every job takes ``(spark, data_dir)``. Jobs that write output also take ``output_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module is a reference implementation
of the corresponding job module in plain DuckDB SQL, and the tests compare their results.
"""
