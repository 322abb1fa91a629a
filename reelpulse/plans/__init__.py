"""Ready-to-run queries over a warehouse folder of Parquet tables.

Each query is a function ``(spark, warehouse) -> DataFrame`` that reads the
tables it needs from ``warehouse`` (one ``<table>.parquet`` per table) and
returns a lazy DataFrame.  Where a query's result can be stated in SQL, the
module also carries that SQL (DuckDB dialect, tables as views under their own
names) as a constant named ``<QUERY>_SQL``; the tests compare the two.
"""
