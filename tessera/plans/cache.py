"""Jobs over the cache set log (``cache_sets``) and lookups
(``cache_requests``): build the store, look keys up, measure hit rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.versions import MICROS_PER_HOUR, utc_day, utc_floor
from tessera.operators.kv import kv_get, kv_set, kv_upsert
from tessera.operators.ordered import with_running_max
from tessera.operators.reuse import hits_by_capacity
from tessera.sources.tables import table_scan
from tessera.workspace import read_table, unique_table_name, work_root


def cache_store(spark: SparkSession, folder: str) -> DataFrame:
    """The store built from the whole set log."""
    return kv_set(read_table(spark, folder, "cache_sets"))


def cache_bulk_set(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Apply the set log to a persistent store table (created when absent,
    merged with its current rows otherwise; only touched key buckets are
    rewritten) and return the store."""
    work_root(spark)
    table = table or unique_table_name("cache_store")
    kv_upsert(spark, read_table(spark, folder, "cache_sets"), table)
    return table_scan(spark, table).drop("key_bucket")


CACHE_STORE_SQL = """
SELECT key, max(struct_pack(s := seq, v := value)).v AS value, max(seq) AS seq FROM cache_sets GROUP BY key
"""


def cache_bulk_get(spark: SparkSession, folder: str) -> DataFrame:
    """Every request with the stored value of its exact key and whether the
    key is in the store."""
    requests = read_table(spark, folder, "cache_requests")
    return kv_get(requests.select("request_id", "key"), cache_store(spark, folder))


CACHE_BULK_GET_SQL = f"""
WITH store AS ({CACHE_STORE_SQL})
SELECT r.request_id, r.key, s.value, s.key IS NOT NULL AS hit
FROM cache_requests r LEFT JOIN store s ON r.key = s.key
"""


def cache_hit_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, hits and hit rate per whole UTC hour of request time."""
    requests = read_table(spark, folder, "cache_requests")
    keys = read_table(spark, folder, "cache_sets").select("key").filter(F.col("key").isNotNull()).distinct()
    hits = (requests.join(keys.withColumn("_in", F.lit(True)), "key", "left")
            .select(utc_floor("requested_at", MICROS_PER_HOUR).alias("hour_start"),
                    F.coalesce(F.col("_in"), F.lit(False)).alias("hit")))
    return (hits.groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("hit"), 1)).alias("hits"))
            .withColumn("hit_rate", F.col("hits") / F.col("requests")))


CACHE_HIT_RATE_HOURLY_SQL = """
WITH k AS (SELECT DISTINCT key FROM cache_sets)
SELECT timezone('UTC', time_bucket(INTERVAL 1 HOUR, timezone('UTC', r.requested_at))) AS hour_start, count(*) AS requests,
       count(k.key) AS hits, count(k.key) / count(*) AS hit_rate
FROM cache_requests r LEFT JOIN k ON r.key = k.key GROUP BY ALL
"""


def cache_key_churn_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of the set log: set operations, keys set, and keys that
    churned (set at least twice that day with at least two different values,
    NULL counting as a value). Replayed sets (same seq) count once.

    Two aggregates: per day and key (values counted distinct as structs so
    NULL is a value), then per day.
    """
    sets = read_table(spark, folder, "cache_sets").dropDuplicates(["seq"])
    per_key = (sets.select(utc_day(F.unix_micros("set_at")).alias("day"), "key", "value")
               .groupBy("day", "key")
               .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct("value")).alias("values")))
    return per_key.groupBy("day").agg(
        F.sum("n").alias("sets"), F.count(F.lit(1)).alias("keys"),
        F.count(F.when((F.col("n") >= 2) & (F.col("values") >= 2), 1)).alias("churned_keys"))


CACHE_KEY_CHURN_DAILY_SQL = """
WITH s AS (SELECT DISTINCT ON (seq) * FROM cache_sets),
k AS (
  SELECT CAST(timezone('UTC', set_at) AS DATE) AS day, key, count(*) AS n,
         count(DISTINCT struct_pack(v := value)) AS vals
  FROM s GROUP BY ALL
)
SELECT day, sum(n)::BIGINT AS sets, count(*) AS keys, count(*) FILTER (WHERE n >= 2 AND vals >= 2) AS churned_keys
FROM k GROUP BY day
"""


def lookup_as_of(requests: DataFrame, sets: DataFrame) -> DataFrame:
    """Every request with what the store held for its key at ``requested_at``:
    of the sets made until then (``set_at``) the one with the greatest ``seq``.
    Sets without a time or a key never count.

    Sets and requests lie on one time line per key, along which the greatest
    set so far is carried."""
    made = sets.filter(F.col("key").isNotNull() & F.col("set_at").isNotNull()).select(
        "key", F.unix_micros("set_at").alias("at"), F.struct("seq", "value").alias("write"))
    asked = requests.select("key", F.unix_micros("requested_at").alias("at"), "request_id", F.lit(True).alias("asked"))
    line = made.unionByName(asked, allowMissingColumns=True)
    seen = with_running_max(line, ["key"], "at", "write", "found").filter("asked")
    return seen.select("request_id", "key", "found.value", "found.seq", F.col("found").isNotNull().alias("hit"))


def cache_lookup_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """What callers got from the cache when they asked, not what it holds now."""
    return lookup_as_of(read_table(spark, folder, "cache_requests"), read_table(spark, folder, "cache_sets"))


CACHE_LOOKUP_AS_OF_SQL = """
SELECT r.request_id, any_value(r.key) AS key, arg_max(struct_pack(v := s.value), s.seq).v AS value,
       max(s.seq) AS seq, count(s.seq) > 0 AS hit
FROM cache_requests r LEFT JOIN cache_sets s ON r.key = s.key AND s.set_at <= r.requested_at
GROUP BY r.request_id
"""


def cache_size_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The hit rate that the logged requests would have had with a cache of each
    size, to choose how large to make it."""
    return hits_by_capacity(read_table(spark, folder, "cache_requests"), "key", ["requested_at", "request_id"])


CACHE_SIZE_CURVE_SQL = """
WITH r AS (
  SELECT key, row_number() OVER (ORDER BY requested_at, request_id) AS pos FROM cache_requests WHERE key IS NOT NULL
), p AS (SELECT key, pos, lag(pos) OVER (PARTITION BY key ORDER BY pos) AS before FROM r),
d AS (SELECT p.pos, count(DISTINCT o.key) AS others FROM p LEFT JOIN r o ON o.pos > p.before AND o.pos < p.pos
      WHERE p.before IS NOT NULL GROUP BY p.pos),
n AS (SELECT count(*) AS requests, count(DISTINCT key) AS keys FROM r),
c AS (SELECT 1::BIGINT << i AS capacity, requests FROM n, range(40) t(i)
      WHERE keys > 0 AND (i = 0 OR 1::BIGINT << (i - 1) < keys))
SELECT capacity, requests, (SELECT count(*) FROM d WHERE others < capacity) AS hits,
       (SELECT count(*) FROM d WHERE others < capacity) / requests AS hit_rate
FROM c
"""
