"""Every job that has a SQL statement of its result is compared with that
statement run by DuckDB over the same Parquet tables, on the regular tables
and on the small tables with nulls, repeated rows and repeated keys."""

import pytest

from tessera.plans import cache, device, files, lines, readings, records, reviews, streams, tables
from tests.sql_compare import assert_same

CASES = [
    (device.phone_build_report, device.PHONE_BUILD_REPORT_SQL),
    (device.phone_build_report_text, device.PHONE_BUILD_REPORT_TEXT_SQL),
    (device.multi_prefix_build_report, device.MULTI_PREFIX_BUILD_REPORT_SQL),
    (device.key_prefix_cells, device.KEY_PREFIX_CELLS_SQL),
    (device.key_range_scan, device.KEY_RANGE_SCAN_SQL),
    (device.newest_versions_per_column, device.NEWEST_VERSIONS_PER_COLUMN_SQL),
    (device.device_latest_wide_rows, device.DEVICE_LATEST_WIDE_ROWS_SQL),
    (device.cells_as_of_read, device.CELLS_AS_OF_READ_SQL),
    (device.cell_version_compaction, device.CELL_VERSION_COMPACTION_SQL),
    (device.cells_idempotent_write, device.CELLS_IDEMPOTENT_WRITE_SQL),
    (device.os_build_device_counts, device.OS_BUILD_DEVICE_COUNTS_SQL),
    (device.os_build_upgrades, device.OS_BUILD_UPGRADES_SQL),
    (device.busiest_row_keys, device.BUSIEST_ROW_KEYS_SQL),
    (device.cell_column_stats, device.CELL_COLUMN_STATS_SQL),
    (device.cell_writes_per_day, device.CELL_WRITES_PER_DAY_SQL),
    (device.late_cell_versions, device.LATE_CELL_VERSIONS_SQL),
    (records.device_snapshot_to_table, records.DEVICE_SNAPSHOT_TO_TABLE_SQL),
    (records.cells_to_rows_flagged, records.CELLS_TO_ROWS_FLAGGED_SQL),
    (records.cells_snapshot_to_table, records.CELLS_SNAPSHOT_TO_TABLE_SQL),
    (records.export_round_trip_check, records.EXPORT_ROUND_TRIP_CHECK_SQL),
    (lines.line_split_flagged, lines.LINE_SPLIT_FLAGGED_SQL),
    (lines.line_quarantine_report, lines.LINE_QUARANTINE_REPORT_SQL),
    (lines.lines_to_cells_batch, lines.LINES_TO_CELLS_SQL),
    (tables.people_table_load, tables.PEOPLE_TABLE_LOAD_SQL),
    (tables.required_columns_check, tables.REQUIRED_COLUMNS_CHECK_SQL),
    (tables.typed_table_append, tables.TYPED_TABLE_APPEND_SQL),
    (tables.arrivals_default_insert, tables.ARRIVALS_DEFAULT_INSERT_SQL),
    (tables.column_default_set, tables.COLUMN_DEFAULT_SET_SQL),
    (tables.arrivals_quantity_by_warehouse, tables.ARRIVALS_QUANTITY_BY_WAREHOUSE_SQL),
    (tables.typed_table_scan, tables.TYPED_TABLE_SCAN_SQL),
    (tables.typed_table_replace, tables.GOLD_ROWS_SQL),
    (tables.sql_query_source, tables.GOLD_ROWS_SQL),
    (tables.row_function_map, tables.ROW_FUNCTION_MAP_SQL),
    (tables.row_function_flat_map, tables.ROW_FUNCTION_FLAT_MAP_SQL),
    (tables.chained_transforms, tables.CHAINED_TRANSFORMS_SQL),
    (reviews.review_sentiment, reviews.REVIEW_SENTIMENT_SQL),
    (reviews.review_sentiment_by_lang, reviews.REVIEW_SENTIMENT_BY_LANG_SQL),
    (cache.cache_bulk_set, cache.CACHE_STORE_SQL),
    (cache.cache_bulk_get, cache.CACHE_BULK_GET_SQL),
    (cache.cache_hit_rate_hourly, cache.CACHE_HIT_RATE_HOURLY_SQL),
    (readings.readings_quarantine_report, readings.READINGS_QUARANTINE_REPORT_SQL),
    (streams.lines_to_cells_stream, lines.LINES_TO_CELLS_SQL),
    (streams.readings_stream_to_table, readings.READINGS_STREAM_TO_TABLE_SQL),
    (streams.readings_windowed_counts, readings.READINGS_WINDOWED_COUNTS_SQL),
    (streams.readings_latest_per_sensor, readings.READINGS_LATEST_PER_SENSOR_SQL),
    (streams.cache_lookup_stream, cache.CACHE_BULK_GET_SQL),
    (streams.review_sentiment_stream, reviews.REVIEW_SENTIMENT_SQL),
    (files.csv_header_write, files.CSV_RECORDS_SQL),
    (files.schema_conform_cast, files.CONFORMED_RECORDS_SQL),
    (cache.cache_key_churn_daily, cache.CACHE_KEY_CHURN_DAILY_SQL),
    (device.cell_ttl_compaction, device.CELL_TTL_COMPACTION_SQL),
    (readings.reading_gaps_per_sensor, readings.READING_GAPS_PER_SENSOR_SQL),
    (device.device_battery_drain, device.DEVICE_BATTERY_DRAIN_SQL),
    (device.cell_rule_violations, device.CELL_RULE_VIOLATIONS_SQL),
    (lines.line_key_collisions, lines.LINE_KEY_COLLISIONS_SQL),
    (device.device_build_history, device.DEVICE_BUILD_HISTORY_SQL),
    (device.cell_changes_between, device.CELL_CHANGES_BETWEEN_SQL),
    (device.cell_table_split_points, device.CELL_TABLE_SPLIT_POINTS_SQL),
    (cache.cache_lookup_as_of, cache.CACHE_LOOKUP_AS_OF_SQL),
    (readings.sensor_outlier_readings, readings.SENSOR_OUTLIER_READINGS_SQL),
    (cache.cache_size_curve, cache.CACHE_SIZE_CURVE_SQL),
    (reviews.lexicon_rating_check, reviews.LEXICON_RATING_CHECK_SQL),
    (lines.fleet_uptime_daily, lines.FLEET_UPTIME_DAILY_SQL),
    (tables.typed_table_merge, tables.TYPED_TABLE_MERGE_SQL),
    (records.export_drift_report, records.EXPORT_DRIFT_REPORT_SQL),
    (streams.readings_long_run_ingest, readings.READINGS_LONG_RUN_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


TIME_CASES = [
    (device.cell_writes_per_day, device.CELL_WRITES_PER_DAY_SQL),
    (cache.cache_key_churn_daily, cache.CACHE_KEY_CHURN_DAILY_SQL),
    (cache.cache_hit_rate_hourly, cache.CACHE_HIT_RATE_HOURLY_SQL),
    (tables.column_default_set, tables.COLUMN_DEFAULT_SET_SQL),
    (files.schema_conform_cast, files.CONFORMED_RECORDS_SQL),
    (streams.readings_windowed_counts, readings.READINGS_WINDOWED_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", TIME_CASES, ids=[c[0].__name__ for c in TIME_CASES])
def test_time_buckets_ignore_session_time_zone(spark, sf001, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(job(spark, sf001), sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
