"""Sinks: replays leave stores unchanged, CSV round trips, topics refuse loops."""

import glob
import json
import uuid

import pytest
from pyspark.sql import functions as F

from sensorflow.plans import files, sinks
from sensorflow.sinks.csv import write_csv
from sensorflow.sinks.jdbc import merge_latest
from sensorflow.sinks.topic import publish
from sensorflow.sources.tables import reading_log, valid_readings


def line_clients(folder):
    """Opens clients that note what they are sent, one JSON line an item."""

    class LineClient:
        def __init__(self, name):
            self.file = open(f"{folder}/{name}-{uuid.uuid4().hex}", "w")

        def set_many(self, items):
            self.file.writelines(json.dumps(i) + "\n" for i in items)

        index_many = set_many

        def close(self):
            self.file.close()

    return LineClient


def sent(folder, name):
    return [json.loads(line) for path in glob.glob(f"{folder}/{name}-*") for line in open(path)]


def test_latest_temps_as_a_table_and_through_clients(spark, sf01, tmp_dir):
    first = sorted(sinks.latest_temp_to_kv(spark, sf01, table_dir=f"{tmp_dir}/kv").collect())
    assert first and sorted(sinks.latest_temp_to_kv(spark, sf01, table_dir=f"{tmp_dir}/kv").collect()) == first
    sinks.latest_temp_to_kv(spark, sf01, writer_factory=line_clients(tmp_dir))
    assert sorted((f, v) for f, v, _ in sent(tmp_dir, "sensor_temp")) == [tuple(r) for r in first]


def test_documents_as_a_table_and_through_clients(spark, sf01, tmp_dir):
    want = valid_readings(reading_log(spark, sf01)).count()
    for _ in range(2):  # replays add no documents
        docs = sinks.index_reading_documents(spark, sf01, table_dir=f"{tmp_dir}/index")
        assert docs.count() == docs.select("doc_id").distinct().count() == want
    sinks.index_reading_documents(spark, sf01, writer_factory=line_clients(tmp_dir))
    got = {i: (d["seq"], d["id"], d["temp"], d["ts"]) for i, d in sent(tmp_dir, "sensor")}
    assert got == {r.doc_id: (r.seq, r.id, r.temp, r.ts) for r in docs.collect()}


def test_upsert_twice_gives_the_same_table(spark):
    table = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 3.0)], "sensor_id string, temp double")
    updates = spark.createDataFrame([("a", 5.0, 2), ("a", 4.0, 1), ("d", 7.0, 3)],
                                    "sensor_id string, temp double, seq long")
    once = merge_latest(table, updates, "sensor_id", "temp", "seq")
    twice = merge_latest(once, updates, "sensor_id", "temp", "seq")
    want = [("a", 5.0), ("b", None), ("c", 3.0), ("d", 7.0)]
    assert sorted(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == want


def test_csv_round_trip_keeps_odd_values(spark, tmp_dir):
    # Made-up readings with odd ids: spaces, upper case, a long id, and null or NaN temps.
    rows = [(" sensor_2", 1, 22.8, 1), ("SENSOR-2", 2, float("nan"), 2), ("s" * 320, 3, None, 3),
            ("sensor_2 ", None, 30.0, 4), ("sensor_2", 5, 1e7, 5)]
    df = spark.createDataFrame(rows, "id string, ts long, temp double, seq long")
    write_csv(df, f"{tmp_dir}/in")
    back = files.csv_reading_scan(spark, f"{tmp_dir}/in", view="odd_csv")
    got = {r.seq: r for r in back.collect()}
    assert got[1].id == " sensor_2" and got[4].id == "sensor_2 " and len(got[3].id) == 320
    assert got[2].temp != got[2].temp and got[3].temp is None and got[4].ts is None
    assert spark.table("odd_csv").count() == 5


def test_csv_filter_writes_only_the_sensor(spark, tmp_dir):
    rows = [("sensor_2", 1, 22.8), (" sensor_2", 2, 1.0), ("sensor_2", 3, None), ("sensor_20", 4, 2.0)]
    write_csv(spark.createDataFrame(rows, "id string, ts long, temp double"), f"{tmp_dir}/in")
    out = files.csv_filter_to_csv(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    assert sorted(out.collect(), key=str) == sorted([("sensor_2", 22.8), ("sensor_2", None)], key=str)
    text = spark.read.text(f"{tmp_dir}/out").collect()
    assert sorted(r.value for r in text) == ["sensor_2,", "sensor_2,22.8"]


def test_bad_csv_line_fails_the_job(spark, tmp_dir):
    # A deliberately corrupted line, made up for the test.
    spark.createDataFrame([("a,notanumber,1.0,1",)], "value string").write.text(f"{tmp_dir}/bad")
    with pytest.raises(Exception):
        files.csv_reading_scan(spark, f"{tmp_dir}/bad").collect()


def test_publish_refuses_its_input_topic(spark, tmp_dir):
    df = spark.createDataFrame([("x",)], "value string")
    with pytest.raises(ValueError):
        publish(df, "sensor", landing_dir=tmp_dir, input_topic="sensor")
    publish(df, "sensor_out", landing_dir=tmp_dir, input_topic="sensor")
    assert spark.read.parquet(f"{tmp_dir}/sensor_out").count() == 1


def test_published_record_text(spark, sf01):
    got = sinks.publish_readings_to_topic(spark, sf01).where(F.col("value").contains("temp=")).first()
    assert got.value.startswith("SensorReading(id=") and got.value.endswith(")")
