"""Batch jobs over the JSON readings topic (``reading_messages``).

A reading is valid when its payload is a UTF-8 JSON object with
``field1`` (string), ``field2`` (integer) and ``field3`` (number), see
``tessera.operators.messages``. The topic delivers at least once, so every
job counts each ``message_id`` once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.fields import field_profile
from tessera.operators.messages import parse_messages
from tessera.operators.ordered import with_total_before
from tessera.workspace import read_table, run_dir

# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000

# A sensor is a heavy hitter when it sends at least this share of readings.
HEAVY_SHARE = 0.01


def reading_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reading_messages")


def distinct_valid_readings(messages: DataFrame) -> DataFrame:
    """Valid readings, each message id once."""
    parsed = parse_messages(messages)
    return (parsed.filter(F.col("reason").isNull())
            .select("message_id", "publish_time", "field1", "field2", "field3")
            .dropDuplicates(["message_id"]))


def readings_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct rejected message id with the first failing check."""
    parsed = parse_messages(reading_messages(spark, folder))
    return (parsed.filter(F.col("reason").isNotNull())
            .select("message_id", "reason").dropDuplicates(["message_id"]))


def approx_reading_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: the exact count of field3 values and estimated 50th, 90th
    and 99th percentiles (values taken from the data; rank error at most
    n / 10000). The sketches merge map-side, so a hot sensor is never
    gathered into one task."""
    valid = distinct_valid_readings(reading_messages(spark, folder))
    q = F.percentile_approx("field3", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_sensor = (valid.filter(F.col("field1").isNotNull() & F.col("field3").isNotNull())
                  .groupBy("field1").agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return per_sensor.select("field1", "n", F.col("q")[0].alias("q50"),
                             F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def approx_top_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors sending at least 1% of all valid readings, with their counts.

    Counts per sensor come from a partially aggregated ``groupBy`` (exact,
    and as cheap as a sketch since each partition sends one row per sensor);
    the total is a scalar subquery, so no task ever sees all sensors at once.
    """
    valid = distinct_valid_readings(reading_messages(spark, folder)).filter(F.col("field1").isNotNull())
    counts = valid.groupBy("field1").agg(F.count(F.lit(1)).alias("est_messages"))
    total = valid.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("est_messages") >= F.lit(HEAVY_SHARE) * total)


# Reading validation in DuckDB SQL: one row per message with its reason
# (NULL when valid) and typed fields.
READINGS_PARSED_SQL = r"""
WITH t AS (
  SELECT message_id, publish_time, try(decode(data)) AS txt FROM reading_messages
), o AS (
  SELECT *, coalesce(try(json_valid(txt)) AND try(json_type(txt)) = 'OBJECT', false) AS is_obj FROM t
), f AS (
  SELECT *,
    CASE WHEN is_obj THEN try(json_exists(txt, '$.field1') AND json_exists(txt, '$.field2')
                              AND json_exists(txt, '$.field3')) END AS has_all,
    CASE WHEN is_obj THEN try(json_type(txt, '$.field1')) END AS k1,
    CASE WHEN is_obj THEN try(json_type(txt, '$.field2')) END AS k2,
    CASE WHEN is_obj THEN try(json_type(txt, '$.field3')) END AS k3,
    CASE WHEN is_obj THEN try(txt ->> '$.field1') END AS s1,
    CASE WHEN is_obj THEN try(txt ->> '$.field2') END AS s2,
    CASE WHEN is_obj THEN try(txt ->> '$.field3') END AS s3
  FROM o
), v AS (
  SELECT message_id, publish_time, is_obj, has_all, k1, k2, k3,
    CASE WHEN k1 = 'VARCHAR' THEN s1 END AS field1,
    CASE WHEN k2 = 'BIGINT' THEN try_cast(s2 AS BIGINT)
         WHEN k2 = 'UBIGINT' THEN try_cast(s2 AS BIGINT)
         WHEN k2 = 'VARCHAR' AND regexp_matches(s2, '^ *[+-]?[0-9]+ *$') THEN try_cast(trim(s2, ' ') AS BIGINT)
    END AS field2,
    CASE WHEN k3 IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(s3 AS DOUBLE)
         WHEN k3 = 'VARCHAR' AND regexp_matches(s3, '^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
           THEN try_cast(trim(s3, ' ') AS DOUBLE)
    END AS field3,
    txt IS NULL AS not_utf8
  FROM f
)
SELECT message_id, publish_time, field1, field2, field3,
  CASE WHEN not_utf8 THEN 'not_utf8'
       WHEN NOT is_obj THEN 'not_object'
       WHEN NOT has_all THEN 'missing_field'
       WHEN NOT ((k1 IN ('VARCHAR', 'NULL')) AND (k2 = 'NULL' OR field2 IS NOT NULL)
                 AND (k3 = 'NULL' OR field3 IS NOT NULL)) THEN 'bad_value'
  END AS reason
FROM v
"""

READINGS_VALID_SQL = f"""
SELECT DISTINCT ON (message_id) message_id, publish_time, field1, field2, field3
FROM ({READINGS_PARSED_SQL}) WHERE reason IS NULL
"""

READINGS_QUARANTINE_REPORT_SQL = f"""
SELECT DISTINCT message_id, reason FROM ({READINGS_PARSED_SQL}) WHERE reason IS NOT NULL
"""

READINGS_STREAM_TO_TABLE_SQL = f"SELECT field1, field2, field3 FROM ({READINGS_VALID_SQL})"

READINGS_LONG_RUN_INGEST_SQL = f"""
WITH m AS (SELECT DISTINCT message_id, reason IS NULL AS ok FROM ({READINGS_PARSED_SQL})),
d AS (SELECT message_id, CAST(timezone('UTC', any_value(publish_time)) AS DATE) AS day, count(*) AS n
      FROM reading_messages GROUP BY message_id)
SELECT day, sum(n)::BIGINT AS delivered, count(*) FILTER (WHERE ok) AS loaded, count(*) FILTER (WHERE NOT ok) AS rejected,
       (sum(n) - count(*))::BIGINT AS redelivered
FROM d JOIN m USING (message_id) GROUP BY day
"""

READINGS_WINDOWED_COUNTS_SQL = f"""
SELECT timezone('UTC', time_bucket(INTERVAL 1 HOUR, timezone('UTC', publish_time))) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 1 HOUR, timezone('UTC', publish_time)) + INTERVAL 1 HOUR) AS window_end,
       field1, count(*) AS messages, min(field3) AS field3_min, max(field3) AS field3_max,
       avg(field3) AS field3_avg
FROM ({READINGS_VALID_SQL}) GROUP BY ALL
"""

READINGS_LATEST_PER_SENSOR_SQL = f"""
SELECT field1, field2, field3, publish_time, message_id FROM ({READINGS_VALID_SQL})
WHERE field1 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY field1 ORDER BY publish_time DESC, message_id DESC) = 1
"""


# A gap between consecutive readings of a sensor longer than this is long.
LONG_GAP_SECONDS = 3600


def reading_gaps_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: valid readings, the longest publish-time gap between
    consecutive readings (seconds, NULL for a single reading) and how many
    gaps exceed one hour, to spot sensors that go silent.

    A sensor's readings are split by UTC hour so a hot sensor is spread over
    many tasks: gaps inside an hour come from a window per (sensor, hour);
    the gap into an hour from the previous non-empty hour comes from a small
    per-hour table of first and last times, windowed per sensor.
    """
    valid = (distinct_valid_readings(reading_messages(spark, folder))
             .filter(F.col("field1").isNotNull())
             .select("field1", "message_id", F.unix_micros("publish_time").alias("t")))
    hourly = valid.withColumn("h", F.floor(F.col("t") / F.lit(3_600_000_000)).cast("long"))
    inside = Window.partitionBy("field1", "h").orderBy("t", "message_id")
    within = (hourly.withColumn("gap", F.col("t") - F.lag("t").over(inside))
              .filter(F.col("gap").isNotNull())
              .select("field1", "gap"))
    hours = hourly.groupBy("field1", "h").agg(F.min("t").alias("first"), F.max("t").alias("last"),
                                              F.count(F.lit(1)).alias("n"))
    across = (hours.withColumn("gap", F.col("first") - F.lag("last").over(Window.partitionBy("field1").orderBy("h")))
              .filter(F.col("gap").isNotNull()).select("field1", "gap"))
    counts = hours.groupBy("field1").agg(F.sum("n").alias("readings"))
    gaps = within.unionByName(across).groupBy("field1").agg(
        (F.max("gap") / F.lit(1_000_000.0)).alias("max_gap_seconds"),
        F.count(F.when(F.col("gap") > F.lit(LONG_GAP_SECONDS * 1_000_000), 1)).alias("long_gaps"))
    return (counts.join(gaps, "field1", "left")
            .select("field1", "readings", "max_gap_seconds",
                    F.coalesce("long_gaps", F.lit(0)).cast("long").alias("long_gaps")))


READING_GAPS_PER_SENSOR_SQL = f"""
WITH v AS (SELECT * FROM ({READINGS_VALID_SQL}) WHERE field1 IS NOT NULL),
g AS (
  SELECT field1, epoch_us(publish_time) - lag(epoch_us(publish_time))
           OVER (PARTITION BY field1 ORDER BY publish_time, message_id) AS gap
  FROM v
)
SELECT field1, count(*) AS readings, max(gap) / 1000000.0 AS max_gap_seconds,
       count(*) FILTER (WHERE gap > {LONG_GAP_SECONDS * 1_000_000}) AS long_gaps
FROM g GROUP BY field1
"""


# A reading is an outlier when it is this many spreads away from the median.
OUTLIER_SPREADS = 5


def middle_values(counts: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """For each group the value at place ceil(n / 2) of its n values in ascending
    order. ``counts`` holds each value once with its number ``n``. Exact, and no
    group is sorted in one task."""
    placed = with_total_before(counts, [group, value], "n", "before")
    groups = placed.groupBy(group).agg(F.min("before").alias("start"), F.sum("n").alias("size"))
    # Values before this one, doubled to stay with whole numbers.
    doubled = (F.col("before") - F.col("start")) * 2
    return placed.join(groups, group).filter(
        (doubled < F.col("size")) & (doubled + F.col("n") * 2 >= F.col("size"))).select(group, F.col(value).alias(name))


def outliers(readings: DataFrame, spreads: float = OUTLIER_SPREADS) -> DataFrame:
    """Readings further from their sensor's median than ``spreads`` times the
    median distance from it. Sensors whose median distance is 0 have none."""
    distance = F.abs(F.col("field3") - F.col("median"))
    values = readings.groupBy("field1", "field3").agg(F.count(F.lit(1)).alias("n"))
    medians = middle_values(values, "field1", "field3", "median")
    distances = values.join(medians, "field1").groupBy("field1", distance.alias("distance")).agg(F.sum("n").alias("n"))
    usual = medians.join(middle_values(distances, "field1", "distance", "spread"), "field1").filter("spread > 0")
    return readings.join(usual, "field1").filter(distance > F.col("spread") * spreads).select(
        "message_id", "field1", "field3", "median", "spread")


def sensor_outlier_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far outside their own sensor's usual range, to find faulty
    sensors. The parsed readings are stored once, since several steps read them."""
    path = run_dir(spark, "readings")
    valid = distinct_valid_readings(reading_messages(spark, folder))
    in_range = F.abs("field3") < float("inf")
    valid.filter(F.col("field1").isNotNull() & in_range).select("message_id", "field1", "field3").write.parquet(path)
    return outliers(spark.read.parquet(path))


SENSOR_OUTLIER_READINGS_SQL = f"""
WITH v AS (SELECT * FROM ({READINGS_VALID_SQL}) WHERE field1 IS NOT NULL AND isfinite(field3)),
m AS (
  SELECT field1, field3 AS median FROM v
  QUALIFY row_number() OVER (PARTITION BY field1 ORDER BY field3) = (count(*) OVER (PARTITION BY field1) + 1) // 2
), s AS (
  SELECT field1, median, abs(field3 - median) AS spread FROM v JOIN m USING (field1)
  QUALIFY row_number() OVER (PARTITION BY field1 ORDER BY abs(field3 - median))
          = (count(*) OVER (PARTITION BY field1) + 1) // 2
)
SELECT message_id, field1, field3, median, spread FROM v JOIN s USING (field1)
WHERE spread > 0 AND abs(field3 - median) > {OUTLIER_SPREADS} * spread
"""


def topic_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The fields that the readings topic really carries, to read before a schema
    for its messages is declared."""
    return field_profile(reading_messages(spark, folder))
