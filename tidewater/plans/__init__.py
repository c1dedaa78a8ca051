"""Job definitions, with one package per domain.

In each package, `jobs.py` holds the entry points, which take `(spark, data_dir)` and return a DataFrame. Sibling
modules implement the logic as DataFrame transformations, and `sql.py` provides the equivalent DuckDB queries
for the tests.
"""
