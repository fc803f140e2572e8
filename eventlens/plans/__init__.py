"""Named queries over a directory of tables. Each is a function ``(spark, tables_dir) -> DataFrame``.

A query backed by a batch or streaming job executes it in a new directory under ``spark.checkpoint.dir`` and returns
the written output. Queries that can be expressed in SQL have a ``.sql`` file of the same name next to their code.
"""
