"""Named jobs over the input tables.

Each function takes a session and the folder holding the tables and returns
the job's result as a DataFrame. Where plain SQL can state the same result,
the module keeps that SQL beside the job as a constant; the tests run it in
DuckDB over the same Parquet files and compare.
"""
