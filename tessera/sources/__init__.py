"""Readers and writers: CSV folders, catalog tables (create, append, staged
replace, defaults, partition-scoped upserts), the Parquet cell store and
topic folders."""
