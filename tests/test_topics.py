"""Options that the topic reader and writer pass to Spark's Kafka connector, with a stand-in for it."""

import pytest
from pyspark.errors import AnalysisException

from kelvin.sinks.topics import write_topic
from kelvin.sources.topics import read_topic


class Connector:
    """Stands for a session, a reader or a writer: notes its options and returns ``rows`` on load."""

    def __init__(self, rows=None, streaming=False):
        self.rows, self.isStreaming, self.options, self.ended = rows, streaming, {}, None
        self.readStream = self.write = self.writeStream = self

    def select(self, *columns):
        self.rows = self.rows.select(*columns)
        return self

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self.rows

    def save(self):
        self.ended = "save"

    def start(self):
        self.ended = "start"
        return self


def test_topic_reader(spark):
    # A made-up record as the connector delivers it.
    raw = spark.createDataFrame([(None, bytearray("sensor_1,5,\u00fc".encode()), "t", 3, 42)],
                                "key binary, value binary, topic string, partition int, offset bigint")
    source = Connector(raw)
    got = read_topic(source, "host:9092", "sensors", "earliest")
    assert source.options == {"format": "kafka", "kafka.bootstrap.servers": "host:9092", "subscribe": "sensors", "startingOffsets": "earliest"}
    assert [r.asDict() for r in got.collect()] == [{"topic_part": 3, "offset": 42, "value": "sensor_1,5,\u00fc"}]


def test_topic_writer(spark):
    rows = spark.createDataFrame([(7, "a"), (8, None)], "seq bigint, value string")
    batch, stream = Connector(rows), Connector(rows, streaming=True)
    assert write_topic(batch, "host:9092", "out") is None
    assert write_topic(stream, "host:9092", "out", "/checkpoints/out") is stream
    target = {"format": "kafka", "kafka.bootstrap.servers": "host:9092", "topic": "out"}
    assert (batch.options, batch.ended) == (target, "save")
    assert (stream.options, stream.ended) == ({**target, "checkpointLocation": "/checkpoints/out"}, "start")
    assert batch.rows.columns == stream.rows.columns == ["value"]


def test_missing_connector_is_named(spark):
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        write_topic(spark.range(1).selectExpr("'x' AS value"), "host:9092", "out")
