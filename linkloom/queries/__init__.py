"""Built-in crawl queries. Each takes a SparkSession and the directory containing the crawl tables.

The tables are listed in `sources.tables`. Queries that run a batch or streaming job write to a new
directory under `spark.checkpoint.dir`, then read that output back and return it.

Each `<QUERY>_SQL` constant is an independent DuckDB reference implementation used by the tests.
"""
