"""Built-in queries: functions that take a SparkSession and a data directory and return a DataFrame.

The data directory contains the input tables of ``tickbook.sources.inputs`` as ``<name>.parquet``.
Inputs are never modified; a query that needs stored tables creates a new store in the session's
scratch directory. Each module has a matching ``<module>_sql`` with reference implementations in
plain DuckDB SQL, written independently of the Spark code. The tests compare the results of the two.
"""
