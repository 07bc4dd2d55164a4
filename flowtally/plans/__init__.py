"""Built-in queries over the standard tables, each a function of `(spark, data_dir)`.

A query only passes tables and parameters to the library. Queries that persist a result take the
output path as `save_to`; all other writes go to a new directory under `spark.checkpoint.dir`.
Queries that can be expressed in SQL have a DuckDB reference statement next to them, and the tests
compare the two results.
"""
