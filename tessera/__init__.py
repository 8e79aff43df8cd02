"""tessera: ingest, reshape and query typed tables, versioned cell tables and
message topics with Spark DataFrames, Spark SQL and Structured Streaming.

Sub-packages:

- ``tessera.sources``   readers and writers: CSV folders, catalog tables,
  the Parquet cell store and topic folders.
- ``tessera.functions`` column expressions shared by operators: text and
  number parsing, key ranges, version order, schema notations, JSON checks.
- ``tessera.operators`` DataFrame-to-DataFrame operators on cells, rows,
  messages, key-value stores and text.
- ``tessera.streaming`` Structured Streaming jobs and idempotent sinks.
- ``tessera.plans``     end-to-end jobs that read a folder of input tables.
"""

__version__ = "0.1.0"
