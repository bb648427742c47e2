"""The three streaming stages: topic -> Bronze -> Silver and Quarantine -> Gold.

Each stage is a Structured Streaming query whose micro-batches go through a
batch function (``foreachBatch``). The same batch functions run directly on
a static DataFrame for one-shot backfills, so batch and stream share one
code path. Every stage checkpoints its progress and publishes each
micro-batch exactly once (``publish_batch``), so a stopped or crashed stage
restarts from its checkpoint without losing or repeating a batch.

Within a micro-batch, per-batch rules (dedup, Gold batch ids) are keyed on
the ``ingest_batch`` column, so a micro-batch that carries several landed
batches gives the same rows as one micro-batch per landed batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.codec import event_fields, is_corrupt, parse_event
from eventlake.operators.dedup import dedup_keep_null_keys, first_seen, unseen_in
from eventlake.operators.quality import invalid_events, valid_events
from eventlake.operators.refine import silver_transform
from eventlake.operators.summary import item_events, order_summary
from eventlake.schemas import BRONZE_SCHEMA, CORRUPT_PAYLOAD, GOLD_SCHEMA, SILVER_SCHEMA, columns
from eventlake.sources.fs import FileSystem
from eventlake.sources.layers import GOLD_PARTITION, read_layer, read_layer_stream
from eventlake.sources.topic import Topic, read_topic_stream
from eventlake.streaming.publish import bind_checkpoint, is_published, publish_batch

BatchFn = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Trigger:
    """How a stage runs: ``available_now`` drains what is there and stops;
    ``processing_time`` (e.g. ``"30 seconds"``) keeps running."""

    available_now: bool = True
    processing_time: str | None = None

    def apply(self, writer):
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer


def _start(stream: DataFrame, fn: BatchFn, checkpoint: str, outputs: list[str], trigger: Trigger,
           name: str | None) -> StreamingQuery:
    bind_checkpoint(stream.sparkSession, checkpoint, outputs)
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded (available-now) query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


# Bronze ---------------------------------------------------------------------------------

def decode_messages(messages: DataFrame, batch_id: int, keep_corrupt: bool = False) -> DataFrame:
    """Messages -> Bronze rows: the eight decoded fields plus the landing batch id.

    With ``keep_corrupt``, a message that does not decode cleanly also keeps its payload,
    byte for byte, in ``corrupt_payload``.
    """
    parsed = messages.select("value", parse_event(F.col("value")).alias("e"))
    fields = [*event_fields(F.col("e")), F.lit(int(batch_id)).cast("bigint").alias("ingest_batch")]
    if keep_corrupt:
        fields.append(F.when(is_corrupt(F.col("value"), F.col("e")), F.col("value")).alias(CORRUPT_PAYLOAD))
    return parsed.select(*fields)


def bronze_batch(bronze_path: str, keep_corrupt: bool = False) -> BatchFn:
    """Batch function of the Bronze stage: decode and publish; nothing is filtered."""

    def run(messages: DataFrame, batch_id: int) -> None:
        publish_batch(decode_messages(messages, batch_id, keep_corrupt), bronze_path, batch_id)

    return run


def start_bronze(spark: SparkSession, topic: Topic, bronze_path: str, checkpoint: str,
                 trigger: Trigger = Trigger(), max_per_trigger: int | None = None,
                 name: str | None = None, keep_corrupt: bool = False) -> StreamingQuery:
    """Stream the topic from the earliest offset into Bronze.

    ``keep_corrupt`` adds the column ``corrupt_payload``; the later stages do not read it.
    """
    stream = read_topic_stream(spark, topic, max_per_trigger).select("value")
    return _start(stream, bronze_batch(bronze_path, keep_corrupt), checkpoint, [bronze_path], trigger, name)


# Silver ---------------------------------------------------------------------------------

def first_time_events(silver_rows: DataFrame, silver_path: str) -> DataFrame:
    """Silver rows of one micro-batch whose event id is new to the whole table.

    Within the micro-batch the lowest landed batch wins; ids already
    published to ``silver_path`` by earlier micro-batches are dropped with an
    anti join. Exact, with a cost that grows with Silver's history.
    """
    spark = silver_rows.sparkSession
    fresh = first_seen(silver_rows)
    if not FileSystem(spark, silver_path).exists(silver_path):
        return fresh
    earlier = read_layer(spark, silver_path, SILVER_SCHEMA)
    return unseen_in(fresh, earlier)


def silver_batch(silver_path: str, quarantine_path: str, clock: Column | None = None,
                 after_quarantine: Callable[[int], None] | None = None,
                 table_scope: bool = False) -> BatchFn:
    """Batch function of the Silver stage.

    Invalid rows, deduplicated per landed batch (NULL ids all kept), go to
    Quarantine; valid rows, deduplicated and enriched, go to Silver.
    Validation precedes dedup, so one event id can reach both. Each output
    reads the micro-batch's files again (with the filter pushed into the
    scan) rather than caching them. With ``table_scope``, an event already
    in Silver is not written again (see ``first_time_events``).
    ``after_quarantine`` is called between the two publishes (used to
    rehearse a crash there).
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns(BRONZE_SCHEMA))
        publish_batch(dedup_keep_null_keys(invalid_events(rows)), quarantine_path, batch_id)
        if after_quarantine is not None:
            after_quarantine(batch_id)
        silver = silver_transform(valid_events(rows), clock=clock)
        if table_scope:
            silver = first_time_events(silver, silver_path)
        publish_batch(silver, silver_path, batch_id)

    return run


def start_silver(spark: SparkSession, bronze_path: str, silver_path: str, quarantine_path: str,
                 checkpoint: str, trigger: Trigger = Trigger(), clock: Column | None = None,
                 after_quarantine: Callable[[int], None] | None = None,
                 name: str | None = None, table_scope: bool = False) -> StreamingQuery:
    """Tail Bronze under its fixed schema and route each micro-batch to Silver and Quarantine."""
    stream = read_layer_stream(spark, bronze_path, BRONZE_SCHEMA)
    fn = silver_batch(silver_path, quarantine_path, clock, after_quarantine, table_scope)
    return _start(stream, fn, checkpoint, [silver_path, quarantine_path], trigger, name)


# Gold -----------------------------------------------------------------------------------

class GoldBatchIds:
    """Gold batch ids: one per landed Silver batch, in ascending order, never reused.

    Each micro-batch records the next free id beside the Gold output
    (``_batch_ids/<micro-batch>.json``), so a replayed micro-batch gets the
    same ids and a later one continues after them.
    """

    def __init__(self, spark: SparkSession, gold_path: str):
        self.fs = FileSystem(spark, gold_path)
        self.folder = f"{gold_path.rstrip('/')}/_batch_ids"

    def _file(self, micro_batch: int) -> str:
        return f"{self.folder}/{int(micro_batch):010d}.json"

    def first_id(self, micro_batch: int) -> int:
        """The first free id for ``micro_batch``: the previous record's ``next_id``.

        The previous micro-batch's record is read directly; the folder is
        listed only when that one is missing (it held no rows).
        """
        previous = self._file(micro_batch - 1)
        if micro_batch > 0 and self.fs.exists(previous):
            return json.loads(self.fs.read_text(previous))["next_id"]
        earlier = [n for n in self.fs.list_names(self.folder) if n.endswith(".json")
                   and int(n.split(".")[0]) < micro_batch]
        if not earlier:
            return 0
        return json.loads(self.fs.read_text(f"{self.folder}/{max(earlier)}"))["next_id"]

    def record(self, micro_batch: int, first: int, landed: list[int]) -> None:
        self.fs.mkdirs(self.folder)
        body = {"micro_batch": micro_batch, "first_id": first, "next_id": first + len(landed),
                "landed_batches": landed}
        self.fs.write_text(self._file(micro_batch), json.dumps(body))


def gold_deltas(batch: DataFrame, landed_ids: dict[int, int]) -> DataFrame:
    """Per landed batch and order, the order summary tagged with its Gold batch id."""
    spark = batch.sparkSession
    mapping = spark.createDataFrame(
        [(int(k), int(v)) for k, v in landed_ids.items()], "ingest_batch bigint, batch_id bigint"
    )
    deltas = order_summary(batch, group=("ingest_batch",))
    tagged = deltas.join(F.broadcast(mapping), "ingest_batch").select(*columns(GOLD_SCHEMA))
    # By ranges of (batch, order): each Gold batch folder gets few files, and a large batch is
    # still split across tasks.
    return tagged.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "batch_id", "order_id")


def gold_batch(gold_path: str) -> BatchFn:
    """Batch function of the Gold stage: order deltas per landed Silver batch, appended to Gold.

    Each Gold batch has its own ``gold_batch=N`` folder inside that of the micro-batch,
    which appears at once, and every row also keeps its ``batch_id``; the loader finds
    pending batches from the folder names and reads only their files. A batch without
    item events writes nothing, so ids have gaps.
    """

    def run(batch: DataFrame, micro_batch: int) -> None:
        spark = batch.sparkSession
        ids = GoldBatchIds(spark, gold_path)
        rows = batch.select(*columns(SILVER_SCHEMA))
        landed = [r[0] for r in rows.select("ingest_batch").distinct().orderBy("ingest_batch").collect()]
        if not landed:
            return
        first = ids.first_id(micro_batch)
        mapping = {b: first + i for i, b in enumerate(landed)}
        tagged = gold_deltas(rows, mapping).withColumn(GOLD_PARTITION, F.col("batch_id"))
        publish_batch(tagged, gold_path, micro_batch, partition_by=GOLD_PARTITION)
        ids.record(micro_batch, first, [int(b) for b in landed])

    return run


def publish_corrections(corrections: DataFrame, gold_path: str) -> int | None:
    """Append corrections of order totals to Gold as one batch of their own; return its id, None without rows.

    The ids of corrections count down from -1, apart from those of the stream, which may
    run on meanwhile. The loader merges such a batch like any other.
    """
    spark = corrections.sparkSession
    batch_id = -1
    while is_published(spark, gold_path, batch_id):
        batch_id -= 1
    rows = corrections.select("*", F.lit(batch_id).cast("bigint").alias("batch_id")).select(*[
        F.col(field.name).cast(field.dataType) for field in GOLD_SCHEMA])
    rows = rows.withColumn(GOLD_PARTITION, F.col("batch_id"))
    return batch_id if publish_batch(rows, gold_path, batch_id, partition_by=GOLD_PARTITION) else None


def start_gold(spark: SparkSession, silver_path: str, gold_path: str, checkpoint: str,
               trigger: Trigger = Trigger(), name: str | None = None) -> StreamingQuery:
    """Tail Silver under its fixed schema and append per-batch order deltas to Gold.

    Silver publishes each micro-batch as one folder that appears at once, so
    a landed batch always arrives whole and gets one Gold id.
    """
    stream = read_layer_stream(spark, silver_path, SILVER_SCHEMA)
    return _start(stream, gold_batch(gold_path), checkpoint, [gold_path], trigger, name)


# Item events ----------------------------------------------------------------------------

def item_append_batch(target: str) -> BatchFn:
    """Append a micro-batch's item events; a batch without any writes no file at all."""

    def run(batch: DataFrame, batch_id: int) -> None:
        publish_batch(item_events(batch.select(*columns(SILVER_SCHEMA))), target, batch_id, skip_empty=True)

    return run


def start_item_append(spark: SparkSession, silver_path: str, target: str, checkpoint: str,
                      trigger: Trigger = Trigger(), name: str | None = None) -> StreamingQuery:
    """Tail Silver and append each micro-batch's item events to ``target``, exactly once."""
    stream = read_layer_stream(spark, silver_path, SILVER_SCHEMA)
    return _start(stream, item_append_batch(target), checkpoint, [target], trigger, name)


# Built-in file sink ---------------------------------------------------------------------

def start_parquet_append(stream: DataFrame, target: str, checkpoint: str, trigger: Trigger = Trigger(),
                         name: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet through Spark's file sink.

    The sink records each batch's files in its ``_spark_metadata`` log in the
    same step as the stream's progress; batch readers of ``target`` go
    through that log, so they never see files of an unfinished batch, and a
    restarted query skips batches the log already holds. A fresh checkpoint
    on the output of another one fails: its first batches would be skipped.
    """
    bind_checkpoint(stream.sparkSession, checkpoint, [target])
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()
