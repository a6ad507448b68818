"""Predefined queries that take a SparkSession and an input folder and return a DataFrame.

Queries read the raw tables and use default settings. Queries that publish a table write it to a new
output root in the shared folder and read it back; to choose the output root, use the jobs in
`tradeloom.plans`. Queries that analyse published tables also accept a release root, in which case
no raw tables are read.

Where it can be expressed in SQL, a query has an equivalent DuckDB statement over views named after
the input tables. The SQL is written for clarity rather than scale, and the tests compare the two
results.
"""
