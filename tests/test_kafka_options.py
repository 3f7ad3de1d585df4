"""The topic reader and writer pass the right options to Spark; no broker is needed to see them."""

from unittest.mock import MagicMock

import pytest

from fleetlens.sources.sinks import read_kafka, write_kafka


class Recorder:
    """Stands in for Spark's readers and writers and keeps what it is told."""

    def __init__(self):
        self.told, self.options, self.done = None, {}, None

    def format(self, name):
        self.told = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        self.done = "load"
        return self

    def start(self):
        self.done = "start"
        return self

    def save(self):
        self.done = "save"


@pytest.mark.parametrize("streaming", [True, False])
def test_reader_subscribes_to_the_topic(streaming):
    session = MagicMock(readStream=Recorder(), read=Recorder())
    found = read_kafka(session, "broker:9092", "rides", streaming, startingOffsets="earliest")
    assert found is (session.readStream if streaming else session.read)
    assert (found.told, found.done) == ("kafka", "load")
    assert found.options == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "rides", "startingOffsets": "earliest"}


@pytest.mark.parametrize("streaming", [True, False])
def test_writer_publishes_the_value_to_the_topic(spark, streaming):
    out = MagicMock(writeStream=Recorder(), write=Recorder())
    rows = MagicMock(isStreaming=streaming)
    rows.select.return_value = out
    query = write_kafka(rows, "broker:9092", "rides", checkpoint="/shared/cp")
    used = out.writeStream if streaming else out.write
    assert query is (used if streaming else None)
    assert (used.told, used.done) == ("kafka", "start" if streaming else "save")
    assert used.options == {"kafka.bootstrap.servers": "broker:9092", "topic": "rides", **({"checkpointLocation": "/shared/cp"} if streaming else {})}
    (value,), _ = rows.select.call_args
    assert "CAST(value AS BINARY) AS value" in str(value)
