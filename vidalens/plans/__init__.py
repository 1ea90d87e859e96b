"""Named reports over a directory of registry tables, each a function of ``(spark, data_dir)``.

Reports that can be expressed in SQL are paired with an equivalent DuckDB query over views named
after the tables, and the tests compare the two results. Reports that write tables take an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
