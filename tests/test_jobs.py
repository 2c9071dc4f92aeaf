"""Every job against the SQL that states its result, on the regular tables and
on the small tables with nulls, repeated rows and repeated keys."""

import compare
import pytest

from sensorflow.plans import live, monitoring, readings, sinks, streams, text, topic

JOBS = [
    (readings.project_id_temp, readings.PROJECT_ID_TEMP_SQL),
    (readings.filter_temp_range, readings.FILTER_TEMP_RANGE_SQL),
    (readings.tag_high_low, readings.TAG_HIGH_LOW_SQL),
    (readings.key_partition_readings, readings.KEY_PARTITION_READINGS_SQL),
    (readings.union_all_branches, readings.UNION_ALL_BRANCHES_SQL),
    (readings.high_low_split_connect, readings.HIGH_LOW_SPLIT_CONNECT_SQL),
    (readings.side_output_high_low, readings.SIDE_OUTPUT_HIGH_LOW_SQL),
    (readings.shuffle_readings, readings.SHUFFLE_READINGS_SQL),
    (readings.sql_one_sensor_view, readings.SQL_ONE_SENSOR_VIEW_SQL),
    (readings.group_count_per_sensor, readings.GROUP_COUNT_PER_SENSOR_SQL),
    (readings.group_rounded_avg, readings.GROUP_ROUNDED_AVG_SQL),
    (readings.max_temp_reading_by_sensor, readings.MAX_TEMP_READING_BY_SENSOR_SQL),
    (readings.rolling_min_reduce, readings.ROLLING_MIN_REDUCE_SQL),
    (readings.keyed_running_count, readings.KEYED_RUNNING_COUNT_SQL),
    (readings.running_latest_max_state, readings.RUNNING_LATEST_MAX_STATE_SQL),
    (readings.shard_running_count, readings.SHARD_RUNNING_COUNT_SQL),
    (readings.count_changelog, readings.COUNT_CHANGELOG_SQL),
    (readings.avg_temp_changelog, readings.AVG_TEMP_CHANGELOG_SQL),
    (readings.tumbling_10s_count_avg, readings.TUMBLING_10S_COUNT_AVG_SQL),
    (readings.tumbling_15s_min, readings.TUMBLING_15S_MIN_SQL),
    (readings.tumbling_max_latest, readings.TUMBLING_MAX_LATEST_SQL),
    (readings.processing_time_window_max, readings.PROCESSING_TIME_WINDOW_MAX_SQL),
    (readings.count_window_min, readings.COUNT_WINDOW_MIN_SQL),
    (readings.over_two_rows_avg, readings.OVER_TWO_ROWS_AVG_SQL),
    (readings.assign_event_time, readings.ASSIGN_EVENT_TIME_SQL),
    (readings.temp_jump_alert, readings.TEMP_JUMP_ALERT_SQL),
    (readings.keyed_timer_events, readings.KEYED_TIMER_EVENTS_SQL),
    (readings.rising_temp_alert, readings.RISING_TEMP_ALERT_SQL),
    (readings.late_reading_audit, readings.LATE_READING_AUDIT_SQL),
    (readings.sensor_id_hash_sql, readings.SENSOR_ID_HASH_SQL_SQL),
    (readings.split_id_lateral, readings.SPLIT_ID_LATERAL_SQL),
    (topic.parse_sensor_lines, topic.PARSE_SENSOR_LINES_SQL),
    (topic.reject_bad_lines, topic.REJECT_BAD_LINES_SQL),
    (topic.explode_line_fields, topic.EXPLODE_LINE_FIELDS_SQL),
    (topic.dedupe_replayed_messages, topic.DEDUPE_REPLAYED_MESSAGES_SQL),
    (topic.topic_jump_alert, topic.TOPIC_JUMP_ALERT_SQL),
    (topic.topic_rising_alert, topic.TOPIC_RISING_ALERT_SQL),
    (topic.topic_tumbling_15s_min, topic.TOPIC_TUMBLING_15S_MIN_SQL),
    (topic.topic_filter_to_topic, topic.TOPIC_FILTER_TO_TOPIC_SQL),
    (text.word_count_file, text.WORD_COUNT_FILE_SQL),
    (text.running_word_count, text.STREAM_WORD_COUNT_SQL),
    (sinks.publish_readings_to_topic, sinks.PUBLISH_READINGS_TO_TOPIC_SQL),
    (sinks.latest_temp_to_kv, sinks.LATEST_TEMP_TO_KV_SQL),
    (sinks.index_reading_documents, sinks.INDEX_READING_DOCUMENTS_SQL),
    (sinks.upsert_sensor_temp, sinks.UPSERT_SENSOR_TEMP_SQL),
    (streams.text_line_stream, text.TEXT_LINE_STREAM_SQL),
    (streams.topic_value_stream, topic.TOPIC_VALUE_STREAM_SQL),
    (streams.checkpointed_reading_ingest, readings.KEY_PARTITION_READINGS_SQL),
    (streams.sql_one_sensor_view, readings.SQL_ONE_SENSOR_VIEW_SQL),
    (streams.stream_word_count, text.STREAM_WORD_COUNT_SQL),
    (streams.temp_jump_alert, readings.TEMP_JUMP_ALERT_SQL),
    (streams.temp_jump_alert_stateful, readings.TEMP_JUMP_ALERT_SQL),
    (streams.keyed_running_count_stateful, readings.KEYED_RUNNING_COUNT_SQL),
    (streams.shard_running_count, readings.SHARD_RUNNING_COUNT_SQL),
    (streams.word_count_table_stream, text.WORD_COUNT_FILE_SQL),
    (streams.ingest_topic_readings, topic.GOOD_SQL),
    (streams.topic_jump_alert, topic.TOPIC_JUMP_ALERT_SQL),
    (streams.topic_rising_alert, topic.TOPIC_RISING_ALERT_SQL),
    (streams.topic_filter_to_topic, topic.TOPIC_FILTER_TO_TOPIC_SQL),
    (monitoring.user_aggregate_sql, monitoring.USER_AGGREGATE_SQL_SQL),
    (monitoring.user_aggregate, monitoring.USER_AGGREGATE_SQL_SQL),
    (monitoring.unusual_temp_alert, monitoring.UNUSUAL_TEMP_ALERT_SQL),
    (monitoring.silent_sensor_alert, monitoring.SILENT_SENSOR_ALERT_SQL),
    (monitoring.minute_temp_series, monitoring.MINUTE_TEMP_SERIES_SQL),
    (monitoring.clean_readings_table, monitoring.CLEAN_READINGS_TABLE_SQL),
    (live.topic_sensor_board, live.TOPIC_SENSOR_BOARD_SQL),
    (live.spike_filtered_temps, live.SPIKE_FILTERED_TEMPS_SQL),
    (live.fleet_status_changelog, live.FLEET_STATUS_CHANGELOG_SQL),
    (live.user_fold_smoothing, live.USER_FOLD_SMOOTHING_SQL),
    (text.phrase_count_sql, text.PHRASE_COUNT_SQL_SQL),
    (text.phrase_count, text.PHRASE_COUNT_SQL_SQL),
]


def _id(job):
    fn, _ = job
    return f"{fn.__module__.rsplit('.', 1)[-1]}.{fn.__name__}"


@pytest.mark.parametrize("job", JOBS, ids=[_id(j) for j in JOBS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, sf01, odd, job, which):
    data_dir = sf01 if which == "sf0.01" else odd
    fn, sql = job
    cols, got = compare.spark_rows(fn(spark, data_dir))
    want = compare.duck_rows(compare.duck(data_dir), sql, cols)
    assert got == want, compare.diff(got, want)
