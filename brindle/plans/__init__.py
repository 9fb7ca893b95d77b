"""End-to-end jobs.  Each public job is a function ``(spark, data_dir)``
that reads the named input tables from ``data_dir`` and returns its
result as a DataFrame; the DataFrame-level cores are exposed beside them
so they can run on any table of the same shape."""
