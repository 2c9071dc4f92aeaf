"""Jobs: each takes ``(spark, data_dir)``, reads the landed tables under
``data_dir`` and returns its result as a DataFrame.

Where the result can be stated in SQL, the module also carries that SQL as a
constant named after what it computes; the tests run it in DuckDB over the
same tables (registered as views under their table names) and compare.
"""
