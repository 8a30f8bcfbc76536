"""Named queries. Each takes a session and a folder of Parquet tables and returns a DataFrame.

Queries that run a job give it a fresh working directory and return the output written there. Each
module has a matching ``*_sql`` module with equivalent queries in plain DuckDB SQL.
"""
