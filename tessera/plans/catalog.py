"""Every end-to-end job by name, for the command-line runner."""

from __future__ import annotations

from tessera.plans import cache, device, files, lines, readings, records, reviews, streams, tables

JOBS = {
    fn.__name__: fn
    for fn in (
        device.phone_build_report, device.phone_build_report_text, device.multi_prefix_build_report,
        device.key_prefix_cells, device.key_range_scan, device.newest_versions_per_column,
        device.wide_nested_scan, device.device_latest_wide_rows, device.cells_as_of_read,
        device.cell_version_compaction, device.cells_idempotent_write, device.os_build_device_counts,
        device.os_build_upgrades, device.busiest_row_keys, device.cell_column_stats,
        device.cell_writes_per_day, device.late_cell_versions, device.approx_devices_per_build,
        records.device_snapshot_to_table, records.cells_snapshot_to_table, records.cells_to_rows_flagged,
        records.table_export_to_cells, records.export_round_trip_check,
        lines.line_split_flagged, lines.line_quarantine_report, lines.lines_to_cells_batch,
        tables.people_table_load, tables.required_columns_check, tables.typed_table_append,
        tables.arrivals_default_insert, tables.column_default_set, tables.arrivals_quantity_by_warehouse,
        tables.typed_table_scan, tables.topic_rows_publish, tables.typed_table_replace,
        tables.sql_query_source, tables.row_function_map, tables.row_function_flat_map,
        tables.chained_transforms,
        readings.readings_quarantine_report, readings.approx_reading_quantiles, readings.approx_top_sensors,
        reviews.review_sentiment, reviews.review_sentiment_by_lang, reviews.review_positive_model,
        cache.cache_bulk_set, cache.cache_bulk_get, cache.cache_hit_rate_hourly,
        streams.lines_to_cells_stream, streams.readings_stream_to_table, streams.readings_windowed_counts,
        streams.readings_latest_per_sensor, streams.readings_stream_to_cells, streams.cache_lookup_stream,
        streams.review_sentiment_stream,
        files.csv_header_write, files.schema_conform_cast,
        cache.cache_key_churn_daily, device.cell_ttl_compaction, readings.reading_gaps_per_sensor,
    )
}
