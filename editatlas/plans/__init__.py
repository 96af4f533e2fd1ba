"""Named queries over a directory of input tables.

Each subpackage has a ``queries`` module whose functions take ``(spark, data_dir)`` and return a
DataFrame. Queries that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Queries that can be expressed in plain SQL have a ``.sql`` file of the
same name in their subpackage, and the tests compare the two results.
"""
