"""Jobs paired with the SQL statement of their result."""

from kelvin.plans import messages, readings, settings, sinks, state, windows, words

ORACLE_CASES = [
    (messages.partition_running_count, messages.PARTITION_RUNNING_COUNT_SQL),
    (windows.event_timer, windows.EVENT_TIMERS_SQL),
    (readings.append_stream, readings.ONE_SENSOR_SQL),
    (words.file_word_weights, words.WORD_WEIGHTS_SQL),
    (readings.processing_timer_rows, readings.PROCESSING_TIMER_ROWS_SQL),
    (readings.temp_outliers, readings.TEMP_OUTLIERS_SQL),
    (words.word_top_k, words.TOP_WORDS_SQL),
    (windows.sliding_window_avg, windows.SLIDING_AVERAGES_SQL),
    (messages.topic_hourly_stats, messages.HOURLY_TOPIC_STATS_SQL),
    (windows.session_count, windows.SESSIONS_SQL),
    (windows.count_window_tumbling, windows.BLOCK_AVERAGES_SQL),
    (windows.table_tumble, windows.WINDOW_COUNT_AVG_SQL),
    (windows.sql_tumble, windows.WINDOW_COUNT_AVG_TEMP_SQL),
    (state.keyed_running_count, state.RUNNING_COUNT_SQL),
    (state.keyed_list_state, state.RECENT_TEMPS_SQL),
    (state.keyed_map_state, state.SETTINGS_SQL),
    (state.keyed_reducing_state, state.COUNT_SINCE_RESET_SQL),
    (messages.map_line_length, messages.LINE_LENGTH_SQL),
    (readings.map_id_length, readings.ID_LENGTH_SQL),
    (messages.flatmap_fields, messages.MESSAGE_FIELDS_SQL),
    (messages.filter_prefix, messages.PREFIXED_MESSAGES_SQL),
    (readings.table_from_stream, readings.SENSOR_TABLE_SQL),
    (readings.table_select_where, readings.ONE_SENSOR_SQL),
    (readings.sql_select_where, readings.ONE_SENSOR_SQL),
    (readings.lateral_join, readings.ID_PARTS_SQL),
    (readings.connect_comap, readings.WARNINGS_SQL),
    (readings.union_all, readings.UNION_STREAMS_SQL),
    (words.batch_word_count, words.WORD_COUNT_SQL),
    (words.stream_word_count, words.RUNNING_WORD_COUNT_SQL),
    (messages.topic_parse_readings, messages.PARSED_READINGS_SQL),
    (messages.csv_sensor_count_avg, messages.CSV_COUNT_AVG_CHANGELOG_SQL),
    (messages.csv_file_output, messages.SENSOR_CSV_ROWS_SQL),
    (messages.topic_table_relay, messages.SENSOR_CSV_MESSAGES_SQL),
    (messages.topic_text_relay, messages.RECORD_TEXT_SQL),
    (sinks.hash_sink_latest_temp, sinks.LATEST_TEMP_TEXT_SQL),
    (sinks.search_index_documents, sinks.DOCUMENTS_SQL),
    (sinks.db_upsert_latest_temp, sinks.TABLE_AFTER_UPSERT_SQL),
    (state.jump_alert, state.JUMPS_SQL),
    (state.rising_alert, state.RISING_ALERTS_SQL),
    (state.retract_stream, state.AVERAGE_CHANGELOG_SQL),
    (readings.udf_scalar_hash, readings.STRING_HASHES_SQL),
    (readings.partition_global, readings.ONE_PARTITION_SQL),
    (state.resumable_running_count, state.RUNNING_COUNT_SQL),
    (windows.count_window_sliding, windows.SLIDING_COUNT_AVERAGES_SQL),
    (state.rolling_max, state.ROLLING_MAX_SQL),
    (state.rolling_max_by, state.ROLLING_MAX_ROW_SQL),
    (state.rolling_reduce, state.ROLLING_REDUCE_SQL),
    (readings.split_select, readings.TAGGED_READINGS_SQL),
    (readings.side_output, readings.MAIN_OUTPUT_SQL),
    (readings.group_count_avg, readings.COUNT_AVG_SQL),
    (readings.sql_group_count_avg, readings.COUNT_AVG_TEMP_SQL),
    (windows.over_rows, windows.ROW_FRAME_SQL),
    (windows.sql_over_rows, windows.ROW_FRAME_SQL),
    (readings.udtf_split, readings.ID_PARTS_SQL),
    (readings.udaf_avg, readings.AVG_TEMP_SQL),
    (windows.window_udaf, windows.WINDOW_AVERAGES_SQL),
    (readings.rowtime_attribute, readings.ROWTIME_SQL),
    (windows.tumble_count, windows.WINDOW_COUNTS_SQL),
    (windows.tumble_apply, windows.WINDOW_TEMP_COUNTS_SQL),
    (windows.tumble_sum, windows.WINDOW_SUMS_SQL),
    (windows.tumble_min_by, windows.COLDEST_PER_WINDOW_SQL),
    (messages.topic_rejects, messages.REJECTED_MESSAGES_SQL),
    (windows.daily_coldest_reading, windows.DAILY_COLDEST_SQL),
    (sinks.stored_temp_drift, sinks.STORED_TEMP_DRIFT_SQL),
    (windows.sensor_silence_alert, windows.SILENCES_SQL),
    (settings.overheat_episodes, settings.OVERHEAT_EPISODES_SQL),
    (settings.site_hourly_temps, settings.SITE_HOURLY_TEMPS_SQL),
    (sinks.topic_sensor_store, sinks.SENSOR_STORE_SQL),
]

# Jobs built on the bucketed ordered scan; run again with tiny buckets so the
# carries between buckets are exercised. The running mean's changelog is
# left out: across buckets its sums associate differently, which can move an
# exact tie by one unit in the last place (checked by its fold law instead).
SCAN_CASES = [
    (f, sql) for f, sql in ORACLE_CASES
    if f.__name__ in {
        "partition_running_count", "session_count", "count_window_tumbling", "keyed_running_count",
        "keyed_list_state", "keyed_reducing_state", "stream_word_count", "csv_sensor_count_avg",
        "jump_alert", "rising_alert", "count_window_sliding", "rolling_max", "rolling_max_by", "rolling_reduce",
        "over_rows", "sensor_silence_alert",
         "overheat_episodes", "site_hourly_temps"
        }
]
