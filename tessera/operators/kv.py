"""A key-value store kept as a table ``(key, value, seq)``.

``kv_set`` applies a log of set operations: per key the write with the
greatest ``seq`` wins, so applying the log in any split into batches and in
any order gives the same store, and a late batch with lower sequences never
replaces a stored entry. ``kv_get`` looks keys up with a left join; a miss
gives NULL and ``hit`` tells a stored NULL value from a miss.

Keys match exactly: no trimming or case folding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import merge_partitions, quote_ident, table_create, table_exists, table_scan
from tessera.workspace import run_dir, unique_table_name


def kv_set(updates: DataFrame, store: DataFrame | None = None) -> DataFrame:
    """The store after applying ``updates`` (key, value, seq) to ``store``.

    One aggregate: the newest ``(seq, value)`` per key, which a map-side
    step reduces before the shuffle, so hot keys do not pile up in one task.
    Replayed writes (same seq) count once.
    """
    log = updates.select("key", "value", F.col("seq").cast("long").alias("seq"))
    if store is not None:
        log = log.unionByName(store.select("key", "value", "seq"))
    latest = (log.filter(F.col("key").isNotNull())
              .groupBy("key").agg(F.max(F.struct("seq", "value")).alias("w")))
    return latest.select("key", F.col("w.value").alias("value"), F.col("w.seq").alias("seq"))


# A stored key-value table is partitioned into key buckets, so an upsert rewrites
# only the buckets of the keys it sets. Their number is a property of the table.
KEY_BUCKETS = 256
BUCKETS_PROPERTY = "tessera.key_buckets"

STORE_SCHEMA_DDL = "key string, value string, seq bigint, key_bucket int"


def key_buckets(spark: SparkSession, table: str) -> int:
    """How many key buckets the stored key-value table ``table`` has."""
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {quote_ident(table)}").collect())
    return int(properties.get(BUCKETS_PROPERTY, KEY_BUCKETS))


def _create_store(spark: SparkSession, table: str, buckets: int) -> None:
    table_create(spark, table, T._parse_datatype_string(STORE_SCHEMA_DDL), partition_by=["key_bucket"])
    spark.sql(f"ALTER TABLE {quote_ident(table)} SET TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{buckets}')")


def kv_upsert(spark: SparkSession, updates: DataFrame, table: str, buckets: int = KEY_BUCKETS) -> None:
    """Apply set operations to the stored key-value table ``table``
    (created with ``buckets`` key buckets when absent), rewriting only the buckets
    they touch; per key the greatest ``seq`` wins, so any split of a log into
    batches, in any order, gives the same store."""
    if not table_exists(spark, table):
        _create_store(spark, table, buckets)
    schema = table_scan(spark, table).schema
    bucket = F.pmod(F.xxhash64("key"), F.lit(key_buckets(spark, table))).cast("int")

    def newest_wins(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return kv_set(batch, stored).withColumn("key_bucket", bucket)

    merge_partitions(spark, kv_set(updates).withColumn("key_bucket", bucket), table, schema, "key_bucket", newest_wins)


def kv_rebucket(spark: SparkSession, table: str, buckets: int) -> str:
    """Give a stored key-value table another number of key buckets, so that one
    bucket stays small while the store grows. All entries are copied to a new table,
    which then takes the name; the name that the old one has now is returned, for
    the caller to drop. No other writer may run."""
    new, old = unique_table_name("store"), unique_table_name("store_before")
    kv_upsert(spark, table_scan(spark, table), new, buckets)
    spark.sql(f"ALTER TABLE {quote_ident(table)} RENAME TO {quote_ident(old)}")
    spark.sql(f"ALTER TABLE {quote_ident(new)} RENAME TO {quote_ident(table)}")
    return old


def kv_serve(store: DataFrame, table: str, buckets: int | None = None) -> DataFrame:
    """Write a store as the new table ``table`` for repeated lookups. Its files are
    cut and sorted by the hash of the key, so ``kv_get`` moves the requests to the
    entries and never the entries, however often it runs. Without ``buckets``, one
    for each shuffle partition of the session."""
    spark = store.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (store.select("key", "value", "seq").repartition(buckets, "key").write.bucketBy(buckets, "key").sortBy("key")
     .option("path", run_dir(spark, "store")).saveAsTable(quote_ident(table)))
    return table_scan(spark, table)


def kv_get(requests: DataFrame, store: DataFrame, key: str = "key") -> DataFrame:
    """Every request row with ``value`` and ``hit`` from the store.

    A left join on the exact key; a NULL key never matches. Spark picks the
    join strategy from the sizes it sees (a broadcast only under its
    threshold) and adaptive execution splits skewed request keys.
    """
    found = store.select(F.col("key").alias("_store_key"), F.col("value").alias("_value"),
                         F.lit(True).alias("_hit"))
    joined = requests.join(found, requests[key] == found["_store_key"], "left")
    return joined.select(*requests.columns, F.col("_value").alias("value"),
                         F.coalesce(F.col("_hit"), F.lit(False)).alias("hit"))
