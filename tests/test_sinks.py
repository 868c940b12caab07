"""Sinks: CSV folders, routed outputs, hash, search index and database writers."""

import glob
import json
import os
import sqlite3

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from kelvin.plans import messages, readings, sinks
from kelvin.sinks import files, keyed


def test_csv_table_folder(spark, scratch):
    root = data_dir("sf0.01")
    out = os.path.join(scratch, "csv")
    df = messages.csv_file_output(spark, root)
    files.write_csv_table(df, out, ["id", "temperature"], doubles=("temperature",))
    text = sorted(line.rstrip("\n") for f in glob.glob(f"{out}/*.csv") for line in open(f, encoding="utf-8"))
    expected = sorted(r.value for r in messages.topic_table_relay(spark, root).collect())
    assert text == expected
    assert all(line.startswith("sensor_6,") for line in text)


def test_routed_outputs_cover_input_once(spark, scratch):
    root = data_dir("odd")
    out = os.path.join(scratch, "routes")
    files.write_routed(readings.routed_readings(spark, root), out)
    main = spark.read.parquet(f"{out}/output=main")
    low = spark.read.parquet(f"{out}/output=lowTemp")
    assert main.count() == readings.side_output(spark, root).count()
    both = main.unionByName(low)
    assert both.count() == both.select("seq").distinct().count() == readings.split_select(spark, root).count()


def test_hash_writer_last_value_wins(spark, scratch):
    root = data_dir("sf0.001")
    folder = os.path.join(scratch, "hash")
    os.makedirs(folder)

    class FileHash:
        # Stand-in for a key-value client: appends each HSET to a file.
        def __init__(self):
            self.f = open(os.path.join(folder, f"{os.getpid()}-{id(self)}.jsonl"), "a", encoding="utf-8")

        def hset(self, name, mapping):
            self.f.write(json.dumps({"name": name, "mapping": mapping}) + "\n")

        def close(self):
            self.f.close()

    df = sinks.hash_sink_latest_temp(spark, root)
    for _ in range(2):
        keyed.write_hash(df, FileHash, "sensor_temp")
    state = {}
    for path in glob.glob(f"{folder}/*.jsonl"):
        for line in open(path, encoding="utf-8"):
            rec = json.loads(line)
            assert rec["name"] == "sensor_temp"
            state.update(rec["mapping"])
    assert state == {r.field: r.value for r in df.collect()}


def test_document_writer_uses_seq_as_id(spark, scratch):
    root = data_dir("sf0.001")
    folder = os.path.join(scratch, "docs")
    os.makedirs(folder)

    class FileIndex:
        # Stand-in for a search client: appends each bulk request to a file.
        def __init__(self):
            self.f = open(os.path.join(folder, f"{os.getpid()}-{id(self)}.jsonl"), "a", encoding="utf-8")

        def bulk(self, index, doc_type, docs):
            for doc_id, doc in docs:
                self.f.write(json.dumps({"i": index, "t": doc_type, "id": doc_id, "doc": doc}) + "\n")

        def close(self):
            self.f.close()

    df = sinks.search_index_documents(spark, root)
    keyed.write_documents(df, FileIndex, "sensor", "sensor")
    keyed.write_documents(df, FileIndex, "sensor", "sensor")
    index = {}
    for path in glob.glob(f"{folder}/*.jsonl"):
        for line in open(path, encoding="utf-8"):
            rec = json.loads(line)
            assert (rec["i"], rec["t"]) == ("sensor", "sensor")
            assert all(isinstance(v, str) for v in rec["doc"].values())
            index[rec["id"]] = rec["doc"]
    assert len(index) == df.count()


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_database_upsert_is_idempotent(spark, scratch, data):
    root = data_dir(data)
    db = os.path.join(scratch, "sensors.db")
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE sensor_temp (id TEXT, temp REAL)")
    con.executemany("INSERT INTO sensor_temp VALUES (?, ?)",
                    [tuple(r) for r in spark.read.parquet(f"{root}/sensor_temp.parquet").select("id", "temp").collect()])
    con.commit()
    con.close()

    def connect():
        return sqlite3.connect(db, timeout=60)

    changes = sinks.upsert_changes(spark, root)
    for _ in range(2):
        keyed.upsert_rows(changes.repartition(1), connect, "sensor_temp", "id", "temp")
    con = sqlite3.connect(db)
    got = sorted((i, None if t is None else round(t, 9)) for i, t in con.execute("SELECT id, temp FROM sensor_temp"))
    con.close()
    expected = sorted((r.id, None if r.temp is None else round(r.temp, 9))
                      for r in sinks.db_upsert_latest_temp(spark, root).collect())

    def norm(rows):
        return sorted(((i, "NaN" if isinstance(t, float) and t != t else t) for i, t in rows), key=str)
    assert norm(got) == norm(expected)


def test_document_text_fields(spark):
    root = data_dir("odd")
    df = sinks.search_index_documents(spark, root)
    assert dict(df.dtypes) == {"seq": "bigint", "id": "string", "temp": "string", "ts": "string"}
    assert df.where(F.col("temp").rlike("E")).count() == 0


def test_parsed_readings_and_quarantine_from_one_scan(spark, scratch):
    root = data_dir("odd")
    out = os.path.join(scratch, "topic")
    files.write_routed(messages.routed_messages(spark, root), out)
    good = spark.read.parquet(f"{out}/output=readings").select("topic_part", "offset", "id", "timestamp",
                                                                  "temperature")
    bad = spark.read.parquet(f"{out}/output=quarantine")
    expected_good = messages.topic_parse_readings(spark, root)
    assert sorted(map(str, good.collect())) == sorted(map(str, expected_good.collect()))
    assert sorted(map(str, bad.select("topic_part", "offset", "value").collect())) == \
        sorted(map(str, messages.topic_rejects(spark, root).collect()))
    total = spark.read.parquet(f"{root}/sensor_lines.parquet").select("topic_part", "offset").distinct().count()
    assert good.count() + bad.count() == total
