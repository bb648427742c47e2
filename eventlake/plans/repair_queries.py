"""Repair jobs: layers from Bronze, served totals after a repair, and quarantined events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.repair import changed_rows, repair_quarantine, repair_silver, total_corrections
from eventlake.operators.summary import order_totals
from eventlake.plans.loader import load_gold_folder
from eventlake.schemas import BRONZE_SCHEMA, SERVING_SCHEMA, SILVER_SCHEMA, columns
from eventlake.session import new_work_dir
from eventlake.sources.serving import ServingStore
from eventlake.sources.snapshots import VersionedSnapshot
from eventlake.sources.tables import read_table
from eventlake.sources.topic import Topic
from eventlake.streaming import stages
from eventlake.streaming.replay import replay_quarantine

LAYERS = {"silver": SILVER_SCHEMA, "quarantine": BRONZE_SCHEMA}


def repair_into(spark: SparkSession, bronze: DataFrame, silver: DataFrame, quarantine: DataFrame, root: str) -> DataFrame:
    """Write both repaired layers under ``root``, visible together, and a report of what changed; return the report."""
    before = {"silver": silver, "quarantine": quarantine}
    repaired = VersionedSnapshot(spark, root, LAYERS)
    version = repaired.commit({"silver": repair_silver(bronze, silver), "quarantine": repair_quarantine(bronze, quarantine)})
    changes = [
        changed_rows(rows.select(*columns(LAYERS[name])), repaired.read(name, version)).select(F.lit(name).alias("layer"), "*")
        for name, rows in before.items()
    ]
    path = f"{root}/_reports/{version}"
    reduce(DataFrame.unionByName, changes).write.parquet(path)
    return spark.read.parquet(path)


def repair_layers(spark: SparkSession, tables: str) -> DataFrame:
    """Repair the Silver and Quarantine of a past run from its Bronze; return Silver."""
    root = new_work_dir(spark, "repair_layers")
    repair_into(spark, *(read_table(spark, tables, f"past_{name}_events") for name in ("bronze", "silver", "quarantine")), root)
    return VersionedSnapshot(spark, root, LAYERS).read("silver")


def restate_order_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Correct served totals after a repair of Silver by one further Gold batch; return the corrections."""
    work = new_work_dir(spark, "restate_order_totals")
    bronze, silver = (read_table(spark, tables, f"past_{name}_events") for name in ("bronze", "silver"))
    gold, store = f"{work}/gold", ServingStore(spark, f"{work}/serving")
    stages.gold_batch(gold)(silver, 0)
    load_gold_folder(spark, gold, store)

    repair_silver(bronze, silver).write.parquet(f"{work}/silver")
    repaired = spark.read.schema(SILVER_SCHEMA).parquet(f"{work}/silver")
    total_corrections(order_totals(silver), order_totals(repaired)).write.parquet(f"{work}/corrections")
    corrections = spark.read.schema(SERVING_SCHEMA).parquet(f"{work}/corrections")
    stages.publish_corrections(corrections, gold)
    load_gold_folder(spark, gold, store)
    return corrections


def quarantine_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Publish quarantined events with a repaired event type to the topic again; return them."""
    work = new_work_dir(spark, "quarantine_replay")
    quarantine, silver = (read_table(spark, tables, f"past_{name}_events") for name in ("quarantine", "silver"))
    return replay_quarantine(spark, quarantine, silver, Topic(path=f"{work}/topic"), f"{work}/log")
