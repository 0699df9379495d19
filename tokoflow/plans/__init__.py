"""Jobs: read a folder of tables, run an operator with its usual parameters.

Each job is a function ``(spark, tables_dir, ...) -> DataFrame``. Jobs that
record results (memberships, sales, stock, exports) write them under
``out_dir`` or, when that is not given, a new folder below the session's
``spark.checkpoint.dir``, and return a DataFrame read back from what they
wrote.
"""
