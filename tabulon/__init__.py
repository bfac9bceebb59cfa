"""tabulon: batch and streaming analytics over a staff table and a web-shop order table.

Every job is a lazy DataFrame transformation planned by Catalyst. The package is laid out as

- ``sources``   loading and writing tables: Parquet, CSV, JDBC, warehouse snapshots;
- ``functions`` column expressions: strict parsing, exact money, name folding, hashing;
- ``operators`` reusable DataFrame operators: top-k, grouped means, pair counts, change merges,
  sketches and small models;
- ``plans``     the named jobs, each a function of ``(spark, root)`` that reads the tables under
  ``root`` and returns a DataFrame;
- ``streaming`` Structured Streaming jobs over landing folders of CSV files.
"""

__version__ = "0.1.0"
