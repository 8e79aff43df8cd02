"""Jobs over ``row_key,value`` line messages (``line_messages``) read as a
bounded table.

Each valid line becomes one version of ``cf1:column1`` under its key, with
the publish time as version time and the message id as sequence, so a
redelivered message writes the same version again and changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.versions import MICROS_PER_DAY, MICROS_PER_HOUR
from tessera.operators.cells import newest_cells
from tessera.operators.ordered import with_previous
from tessera.operators.reshape import lines_to_cells, split_lines
from tessera.sources.cellstore import scan_cells, write_cells
from tessera.workspace import read_table, run_dir

LINE_FAMILY = "cf1"
LINE_QUALIFIER = "column1"


def line_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "line_messages")


def line_split_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """Every line message split into key and value, with ``valid`` false
    (and NULL fields) for lines that are not UTF-8 or lack exactly one comma."""
    split = split_lines(line_messages(spark, folder))
    return split.select("message_id", "row_key", "value", "valid")


LINE_SPLIT_FLAGGED_SQL = """
WITH t AS (SELECT message_id, try(decode(data)) AS line FROM line_messages),
s AS (SELECT message_id, line, string_split(line, ',') AS parts FROM t)
SELECT message_id,
       CASE WHEN len(parts) = 2 THEN parts[1] END AS row_key,
       CASE WHEN len(parts) = 2 THEN parts[2] END AS value,
       coalesce(len(parts) = 2, false) AS valid
FROM s
"""


def line_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct rejected line message with the first failing check:
    ``not_utf8``, ``field_count`` or ``empty_key``."""
    split = split_lines(line_messages(spark, folder))
    return (split.filter(F.col("reason").isNotNull())
            .select("message_id", "reason").dropDuplicates(["message_id"]))


LINE_QUARANTINE_REPORT_SQL = """
WITH t AS (SELECT DISTINCT message_id, data FROM line_messages),
d AS (SELECT message_id, try(decode(data)) AS line FROM t),
s AS (SELECT message_id, line, string_split(line, ',') AS parts FROM d)
SELECT message_id,
       CASE WHEN line IS NULL THEN 'not_utf8'
            WHEN len(parts) <> 2 THEN 'field_count'
            ELSE 'empty_key' END AS reason
FROM s WHERE line IS NULL OR len(parts) <> 2 OR parts[1] = ''
"""


def load_lines(lines: DataFrame, table: str, write_id: str, quarantine: str | None = None) -> None:
    """Write valid lines as ``cf1:column1`` versions to the cell table at
    ``table``; invalid lines go to ``quarantine`` with their reason. The lines are
    read once for both."""
    split = split_lines(lines).persist(StorageLevel.DISK_ONLY)
    cells = lines_to_cells(split, LINE_FAMILY, LINE_QUALIFIER,
                           ts_micros=F.unix_micros("publish_time"), seq=F.col("message_id"))
    write_cells(cells, table, write_id=write_id)
    if quarantine:
        (split.filter(F.col("reason").isNotNull())
         .select("message_id", "publish_time", "data", "reason")
         .write.mode("overwrite").parquet(f"{quarantine}/write_id={write_id}"))
    split.unpersist()


def newest_line_values(cells: DataFrame) -> DataFrame:
    """Each key's newest ``cf1:column1`` value as text."""
    col = cells.filter((F.col("family") == LINE_FAMILY)
                       & (F.col("qualifier") == F.lit(bytearray(LINE_QUALIFIER.encode()))))
    return newest_cells(col).select(F.col("row_key").cast("string").alias("row_key"),
                                    F.col("value").cast("string").alias("value"))


def lines_to_cells_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load all line messages into a new cell table, quarantining invalid
    lines, then read back each key's newest value."""
    target = run_dir(spark, "line_cells")
    load_lines(line_messages(spark, folder), target, write_id="batch", quarantine=target + "-quarantine")
    return newest_line_values(scan_cells(spark, target))


LINES_TO_CELLS_SQL = """
WITH d AS (SELECT message_id, publish_time, try(decode(data)) AS line FROM line_messages),
s AS (SELECT message_id, publish_time, string_split(line, ',') AS parts FROM d WHERE line IS NOT NULL),
v AS (SELECT parts[1] AS row_key, parts[2] AS value, publish_time, message_id
      FROM s WHERE len(parts) = 2 AND parts[1] <> '')
SELECT row_key, arg_max(value, (epoch_us(publish_time), message_id, encode(value))) AS value
FROM v GROUP BY row_key
"""


def line_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of valid lines that differ only by case or surrounding spaces, with
    the versions each spelling holds, to find writers that do not normalise
    keys. A redelivered message counts once."""
    lines = split_lines(line_messages(spark, folder)).filter(F.col("reason").isNull())
    spellings = (lines.select("message_id", "row_key").distinct()
                 .groupBy("row_key").agg(F.count("*").alias("versions"))
                 .withColumn("normal_key", F.lower(F.trim("row_key"))))
    shared = F.count("*").over(Window.partitionBy("normal_key"))
    return (spellings.withColumn("spellings", shared).filter(F.col("spellings") > 1)
            .select("normal_key", "row_key", "versions"))


LINE_KEY_COLLISIONS_SQL = """
WITH d AS (SELECT DISTINCT message_id, try(decode(data)) AS line FROM line_messages),
k AS (SELECT message_id, split_part(line, ',', 1) AS row_key FROM d
      WHERE len(string_split(line, ',')) = 2 AND split_part(line, ',', 1) <> ''),
s AS (SELECT lower(trim(row_key, ' ')) AS normal_key, row_key, count(*) AS versions FROM k GROUP BY ALL)
SELECT * FROM s QUALIFY count(*) OVER (PARTITION BY normal_key) > 1
"""


def daily_uptime(states: DataFrame, online: str = "online") -> DataFrame:
    """Per UTC day, how many keys are known, how long they were in any state and how
    long in the state ``online``.

    ``states`` has the distinct ``row_key``, ``at`` (microseconds), ``seq`` and
    ``value``. A state lasts until the key's next one, and the last until the end of
    the log. Of states at the same time only the one with the greatest ``seq`` lasts.
    """
    lasting = states.groupBy("row_key", "at").agg(F.max_by("value", "seq").alias("value")).select(
        "row_key", "at", F.struct("at", "value").alias("state"))
    first, end = lasting.agg(F.min("at"), F.max("at")).first()
    changes = with_previous(lasting, ["row_key"], "at", "state", "before").where("before is not null").select(
        "before.*", F.col("at").alias("until"))
    last = lasting.groupBy("row_key").agg(F.max("state").alias("state")).select(
        "state.*", F.lit(end).cast("long").alias("until"))
    day = F.lit(MICROS_PER_DAY)
    inside = changes.union(last).where("at < until").select("*", F.explode(F.sequence(
        F.floor(F.col("at") / day), F.floor((F.col("until") - 1) / day))).alias("day"))
    spent = F.least("until", (F.col("day") + 1) * day) - F.greatest("at", F.col("day") * day)
    hours = inside.groupBy("day").agg(
        F.sum(spent).alias("known"), F.sum(F.when(F.col("value") == online, spent).otherwise(0)).alias("online"))
    begun = lasting.groupBy("row_key").agg(F.floor(F.min("at") / day).alias("day")).groupBy("day").agg(
        F.count("*").alias("new_keys"))
    spark = states.sparkSession
    days = (spark.range(0) if first is None else spark.range(first // MICROS_PER_DAY, end // MICROS_PER_DAY + 1)
            ).withColumnRenamed("id", "day")
    known, up = (F.coalesce(c, F.lit(0)) / F.lit(MICROS_PER_HOUR) for c in ("known", "online"))
    return days.join(begun, "day", "left").join(hours, "day", "left").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.coalesce(F.sum("new_keys").over(Window.orderBy("day")), F.lit(0)).alias("keys"),
        known.alias("known_hours"), up.alias("online_hours"), F.try_divide(up, known).alias("uptime"))


def fleet_uptime_daily(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each day the devices that report by line messages were online."""
    lines = split_lines(line_messages(spark, folder)).filter(F.col("reason").isNull()).dropDuplicates(["message_id"])
    return daily_uptime(lines.select("row_key", F.unix_micros("publish_time").alias("at"),
                                     F.col("message_id").alias("seq"), "value"))


FLEET_UPTIME_DAILY_SQL = """
WITH d AS (SELECT DISTINCT message_id, publish_time, try(decode(data)) AS line FROM line_messages),
v AS (SELECT split_part(line, ',', 1) AS k, split_part(line, ',', 2) AS v, message_id, epoch_us(publish_time) AS t
      FROM d WHERE len(string_split(line, ',')) = 2 AND split_part(line, ',', 1) <> ''),
s AS (SELECT k, v, t, lead(t, 1, (SELECT max(t) FROM v)) OVER (PARTITION BY k ORDER BY t, message_id) AS u FROM v),
days AS (SELECT unnest(range((SELECT min(t) // 86400000000 FROM v), (SELECT max(t) // 86400000000 + 1 FROM v))) AS n),
h AS (SELECT n, sum(least(u, (n + 1) * 86400000000) - greatest(t, n * 86400000000)) AS known,
             sum(CASE WHEN v = 'online' THEN least(u, (n + 1) * 86400000000) - greatest(t, n * 86400000000) END) AS up
      FROM days JOIN s ON t < (n + 1) * 86400000000 AND u > n * 86400000000 GROUP BY n)
SELECT DATE '1970-01-01' + n::INT AS day,
       (SELECT count(*) FROM (SELECT min(t) AS t FROM v GROUP BY k) f WHERE f.t < (n + 1) * 86400000000) AS keys,
       coalesce(known, 0) / 3600000000 AS known_hours, coalesce(up, 0) / 3600000000 AS online_hours,
       coalesce(up, 0) / nullif(known, 0) AS uptime
FROM days LEFT JOIN h USING (n)
"""
