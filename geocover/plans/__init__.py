"""One function per report or job.

Each takes a Spark session and the folder of input tables and returns a lazy
DataFrame with the report's columns.  Module-level ``*_SQL`` constants state
the same results in DuckDB SQL over the input tables; the test suite compares
the two.
"""
