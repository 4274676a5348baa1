"""Named queries over a directory of the standard tables, each taking ``(spark, data_dir)``.

Queries that can be expressed in plain SQL have a DuckDB SQL constant defined next to them. It is
a minimal reference implementation that the tests compare the query against. Queries that write
output do so in a new directory under ``spark.checkpoint.dir``.
"""
