"""Jobs over the polymer tables. Each job takes ``(spark, data_dir)``, reads
the tables it needs from ``data_dir`` and returns a DataFrame.

Where a job's result can be stated in SQL, the module holds that SQL as a
constant named ``<JOB>_SQL``; it runs on DuckDB over views named after the
tables and is used by the tests as an independent check.
"""
