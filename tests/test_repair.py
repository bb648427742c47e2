"""Repairs against plain models over the past tables, their laws, and a replay that is stopped half-way."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from eventlake.operators import quality, repair
from eventlake.operators.summary import order_totals
from eventlake.plans import repair_queries
from eventlake.schemas import BRONZE_SCHEMA, SILVER_SCHEMA, columns
from eventlake.sources.tables import read_table
from eventlake.streaming import replay
from tests.helpers import bronze, event

FIXED = [c for c in columns(SILVER_SCHEMA) if c != "processing_timestamp"]


def rows(df, names=None):
    return Counter(tuple(r) for r in (df.select(*names) if names else df).collect())


def past(spark, data_root, folder):
    return [read_table(spark, f"{data_root}/{folder}", f"past_{name}_events") for name in ("bronze", "silver", "quarantine")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_layers(spark, data_root, workdir, folder):
    source, silver, quarantine = past(spark, data_root, folder)
    report = {r.layer: r for r in repair_queries.repair_into(spark, source, silver, quarantine, f"{workdir}/first").collect()}
    read = repair_queries.VersionedSnapshot(spark, f"{workdir}/first", repair_queries.LAYERS).read

    def keys(df):
        return {(r.ingest_batch, r.event_id) for r in df.select("ingest_batch", "event_id").collect()}

    fixed = read("silver")
    assert keys(fixed) == keys(silver) | keys(quality.valid_events(source)) and fixed.count() == len(keys(fixed))
    kept = fixed.join(silver.select("ingest_batch", "event_id").distinct(), ["ingest_batch", "event_id"], "left_semi")
    assert not rows(kept, columns(SILVER_SCHEMA)) - rows(silver, columns(SILVER_SCHEMA))
    assert report["silver"].n_rows == fixed.count() == silver.count() + report["silver"].n_added - report["silver"].n_dropped

    invalid, fixed_quarantine = quality.invalid_events(source), read("quarantine")
    with_id, without = F.col("event_id").isNotNull(), F.col("event_id").isNull()
    assert keys(fixed_quarantine.filter(with_id)) == keys(quarantine.filter(with_id)) | keys(invalid.filter(with_id))
    names = columns(BRONZE_SCHEMA)
    assert rows(fixed_quarantine.filter(without), names) == rows(invalid.filter(without), names)

    again = repair_queries.repair_into(spark, source, fixed, fixed_quarantine, f"{workdir}/second")
    assert [(r.n_added, r.n_dropped) for r in again.collect()] == [(0, 0), (0, 0)]


def test_respelled_events(spark, data_root):
    # Event types with made-up spelling faults.
    quarantined = bronze(spark, [
        event("a", " ORDER_ITEM_ADDED"), event("a", "Order_Item_Added ", ingest_batch=1), event("b", "order_cancelled"), event("c", "ORDER_SHIPPED"),
        event("d", "ORDER_ITEM_ADDED", quantity=0), event(None, "ORDER_SHIPPED"), event("e", "ORDER_SHIPPED\t"), event("f", None), event("A", "ORDER_shipped"),
    ])
    silver = spark.createDataFrame([("c",)], "event_id string")
    found = repair.respelled_events(quarantined, silver).collect()
    assert sorted((r.event_id, r.event_type) for r in found) == [("A", "order_shipped"), ("a", "order_item_added")]
