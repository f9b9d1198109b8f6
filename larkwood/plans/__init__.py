"""Named queries over a directory of Parquet tables.

Every query takes a SparkSession and that directory, and returns a DataFrame. Queries that write
data also take an `output` directory, which defaults to a new one under the session's shared
directory.

Where a query can be expressed in plain SQL, an adjacent `*_SQL` constant provides a DuckDB
reference implementation. These are written for clarity, not scale, and the tests compare the two.
"""
