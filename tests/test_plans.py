"""Physical plans of the native batch jobs: no Python in the plan, no
single-partition exchange of the data, and pruned, filtered scans."""

import pytest

from sensorflow.plans import readings, text, topic

NATIVE = [
    readings.filter_temp_range, readings.tag_high_low, readings.group_count_per_sensor,
    readings.group_rounded_avg, readings.max_temp_reading_by_sensor, readings.rolling_min_reduce,
    readings.keyed_running_count, readings.running_latest_max_state, readings.shard_running_count,
    readings.count_changelog, readings.avg_temp_changelog, readings.tumbling_10s_count_avg,
    readings.tumbling_15s_min, readings.tumbling_max_latest, readings.processing_time_window_max,
    readings.count_window_min, readings.over_two_rows_avg, readings.temp_jump_alert,
    readings.keyed_timer_events, readings.sensor_id_hash_sql, readings.split_id_lateral,
    topic.parse_sensor_lines, topic.reject_bad_lines, topic.topic_jump_alert, topic.topic_tumbling_15s_min,
    text.word_count_file, text.running_word_count,
]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_native_plan(spark, sf01, job):
    plan = executed_plan(job(spark, sf01))
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = executed_plan(readings.group_count_per_sensor(spark, sf01))
    assert "ReadSchema: struct<sensor_id:string>" in plan
    plan = executed_plan(readings.tumbling_15s_min(spark, sf01))
    assert "arrival_ts" not in plan and "PushedFilters: [IsNotNull(sensor_id)" in plan


@pytest.mark.parametrize("job", [readings.union_all_branches, readings.high_low_split_connect])
def test_branches_share_one_scan(spark, sf01, job):
    assert executed_plan(job(spark, sf01)).count("FileScan") == 1
