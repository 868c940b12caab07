"""Stores that follow a stream hold what the batch jobs compute, in any order of files and after replays."""

import os
import sqlite3

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from kelvin.plans import sinks
from kelvin.streaming import latest
from kelvin.streaming.sources import READINGS_SCHEMA, parquet_stream


def client(path):
    """A factory of stand-in clients; their class is made here, so tasks need not import this file."""
    class Store:
        """Stands for a key-value or search client; keeps everything in a SQLite file that all tasks share."""

        def __init__(self):
            self.db = sqlite3.connect(path, timeout=60)

        def put(self, group, items):
            self.db.executemany("INSERT OR REPLACE INTO store VALUES (?, ?, ?)", [(group, k, v) for k, v in items])
            self.db.commit()

        def hset(self, name, mapping):
            self.put(name, mapping.items())

        def bulk(self, index, doc_type, docs):
            self.put(f"{index}/{doc_type}", [(i, "|".join((d["id"], d["temp"], d["ts"]))) for i, d in docs])

        def close(self):
            self.db.close()

    return Store


@pytest.fixture
def inbox(spark, scratch):
    """The odd readings in three files, newest first, and some of them delivered again."""
    folder = os.path.join(scratch, "in")
    rows = spark.read.parquet(f"{data_dir('odd')}/sensor_readings.parquet")
    middle = rows.approxQuantile("seq", [0.5], 0.0)[0]
    for part in (rows.where(F.col("seq") > middle), rows.where(F.col("seq") <= middle), rows.where("seq % 3 = 0")):
        part.coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.mark.parametrize("kind", ["hash", "documents"])
def test_client_stores_follow_a_stream(spark, scratch, inbox, kind):
    path, root = os.path.join(scratch, "store.db"), data_dir("odd")
    with sqlite3.connect(path) as db:
        db.execute("CREATE TABLE store (name TEXT, key TEXT, value TEXT, PRIMARY KEY (name, key))")
    start = latest.start_latest_hash if kind == "hash" else latest.start_document_index
    for attempt in ("first", "again"):  # without its checkpoint the stream is replayed from the start
        start(parquet_stream(spark, inbox, READINGS_SCHEMA, 1), client(path), os.path.join(scratch, attempt)).awaitTermination(300)
        got = set(sqlite3.connect(path).execute("SELECT * FROM store").fetchall())
        if kind == "hash":
            assert got == {("sensor_temp", r.field, r.value) for r in sinks.hash_sink_latest_temp(spark, root).collect()}
        else:
            assert got == {("sensor/readingdata", str(r.seq), f"{r.id}|{r.temp}|{r.ts}") for r in sinks.search_index_documents(spark, root).collect()}


def test_table_follows_a_stream(spark, scratch, inbox):
    path, root = os.path.join(scratch, "temps.db"), data_dir("odd")
    norm = lambda rows: sorted(((i, None if t is None or t != t else t) for i, t in rows), key=str)  # SQLite stores NaN as null
    with sqlite3.connect(path) as db:
        db.execute("CREATE TABLE sensor_temp (id TEXT, temp REAL)")
        db.executemany("INSERT INTO sensor_temp VALUES (?, ?)", list(map(tuple, spark.read.parquet(f"{root}/sensor_temp.parquet").select("id", "temp").collect())))
    latest.start_latest_upsert(parquet_stream(spark, inbox, READINGS_SCHEMA, 1), lambda: sqlite3.connect(path, timeout=60),
                               os.path.join(scratch, "ckpt")).awaitTermination(300)
    assert norm(sqlite3.connect(path).execute("SELECT id, temp FROM sensor_temp")) == norm(map(tuple, sinks.db_upsert_latest_temp(spark, root).collect()))
