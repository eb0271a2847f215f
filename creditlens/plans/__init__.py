"""Query functions: each takes (spark, root) -- a session and the folder holding the
parquet tables -- and returns the result DataFrame of one analysis.

Reference SQL (DuckDB dialect, over views named like the tables) sits beside a
query where its result can be stated in SQL; the tests compare the two.
"""
