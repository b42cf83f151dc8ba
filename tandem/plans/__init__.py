"""Ready-made analyses over a folder of tables.

Each public function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
one ``<name>.parquet`` table per input, and returns a lazy DataFrame.  Where a
result can be stated in SQL, a ``*_SQL`` constant beside the function gives it
for DuckDB over the same tables registered as views under their names; the
tests compare the two.
"""
