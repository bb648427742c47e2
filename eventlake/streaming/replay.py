"""The way back from Quarantine: repaired events are published to the topic again, each once.

Events to publish are first written to a log folder, one run after the other, and marked
as sent afterwards. An event in the log is never chosen again, although it takes a while
until the stages have brought it to Silver. A run that was stopped before its mark is
finished by the next one, which sends only what the topic does not hold yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.functions.codec import encode_event
from eventlake.operators.repair import respelled_events
from eventlake.schemas import EVENT_SCHEMA
from eventlake.sources.fs import FileSystem
from eventlake.sources.layers import read_layer
from eventlake.sources.topic import Topic, publish, read_topic
from eventlake.streaming.publish import PUBLISH_COLUMN, batch_folder, publish_batch


def _runs(fs: FileSystem, log: str) -> list[int]:
    prefix = f"{PUBLISH_COLUMN}="
    return [int(name[len(prefix):]) for name in fs.list_names(log, dirs_only=True) if name.startswith(prefix)]


def _send(spark: SparkSession, topic: Topic, log: str, run: int, again: bool) -> None:
    """Publish the events of one run and mark it as sent; ``again`` if an earlier attempt may have sent some."""
    fs = FileSystem(spark, log)
    events = spark.read.schema(EVENT_SCHEMA).parquet(batch_folder(log, run))
    if again and (topic.transport == "kafka" or fs.exists(topic.path)):
        on_topic = read_topic(spark, topic).select("value")
        events = events.withColumn("value", encode_event()).join(on_topic, "value", "left_anti").drop("value")
    publish(spark, events, topic)
    fs.write_text(f"{log}/_sent-{run}", "")


def replay_quarantine(spark: SparkSession, quarantine: DataFrame, silver: DataFrame, topic: Topic, log: str) -> DataFrame:
    """Publish quarantined events whose event type could be repaired; return those this run chose.

    ``log`` is a folder of this job alone, and one run works on it at a time. Quarantine
    keeps all its rows.
    """
    fs = FileSystem(spark, log)
    runs = _runs(fs, log)
    for run in runs:
        if not fs.exists(f"{log}/_sent-{run}"):
            _send(spark, topic, log, run, again=True)
    chosen = respelled_events(quarantine, silver)
    if runs:
        chosen = chosen.join(read_layer(spark, log, EVENT_SCHEMA).select("event_id"), "event_id", "left_anti")
    run = max(runs, default=-1) + 1
    if not publish_batch(chosen, log, run):
        return spark.createDataFrame([], EVENT_SCHEMA)
    _send(spark, topic, log, run, again=False)
    return spark.read.schema(EVENT_SCHEMA).parquet(batch_folder(log, run))
