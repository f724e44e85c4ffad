"""Predefined queries over a directory of the standard tables. Each query takes ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``. Where a query can be expressed in
plain SQL, an accompanying ``*_SQL`` constant holds the DuckDB equivalent.
"""
