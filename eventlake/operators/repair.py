"""Repair of derived tables from their source.

Silver and Quarantine can be rebuilt row by row from Bronze: events that were lost on the
way are added, batches written twice are reduced to one copy, and everything else stays as
it is. What that changes in an order's totals becomes a correction to add to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.operators.dedup import dedup_within_batch, keep_first
from eventlake.operators.quality import invalid_events, valid_events
from eventlake.operators.refine import silver_transform
from eventlake.schemas import EVENT_FIELDS, SERVING_SCHEMA, TOTAL_AMOUNT_TYPE, columns

_KEY = ["ingest_batch", "event_id"]


def _with_lost(kept: DataFrame, source: DataFrame) -> DataFrame:
    """Rows of a table and those of its source whose key it lacks; both have one row per key."""
    return kept.unionByName(source.join(kept.select(*_KEY), _KEY, "left_anti"))


def repair_silver(bronze: DataFrame, silver: DataFrame, clock: Column | None = None) -> DataFrame:
    """Silver with one row per batch and event id, and with the valid Bronze events it lacks.

    A row that is there stays unchanged, also if Bronze lacks it. An event resent in another
    batch stays in both. Repairing the result again changes nothing.
    """
    return _with_lost(dedup_within_batch(silver), silver_transform(valid_events(bronze), clock=clock))


def repair_quarantine(bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Quarantine repaired likewise from Bronze's invalid rows.

    Rows without an event id have no key to compare. They become exactly the invalid Bronze
    rows without one, repeats included.
    """
    invalid = invalid_events(bronze)
    kept = dedup_within_batch(quarantine.filter(F.col("event_id").isNotNull()))
    lost = dedup_within_batch(invalid.filter(F.col("event_id").isNotNull()))
    return _with_lost(kept, lost).unionByName(invalid.filter(F.col("event_id").isNull()))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many rows the table has now, how many were added and how many dropped, repeats counted."""
    names = before.columns
    both = before.select(*names, F.lit(-1).alias("change")).unionByName(after.select(*names, F.lit(1).alias("change")))
    rows = both.groupBy(*names).agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("n"))
    return rows.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.greatest("change", F.lit(0))), F.lit(0)).alias("n_added"),
        F.coalesce(F.sum(-F.least("change", F.lit(0))), F.lit(0)).alias("n_dropped"),
    )


def total_corrections(old: DataFrame, new: DataFrame) -> DataFrame:
    """What to add to each order's old totals to get the new ones; orders that agree are left out.

    Both tables have the serving columns. An order missing from one side has 0 there, and so
    has an unknown amount unless it is unknown on both. The customer is that of the new
    totals or, if the order is gone, of the old.
    """
    names = columns(SERVING_SCHEMA)
    rows = old.select(*names, F.lit(-1).alias("side")).unionByName(new.select(*names, F.lit(1).alias("side")))
    amount = F.col("total_amount")
    sums = rows.groupBy("order_id").agg(
        F.max_by("customer_id", "side").alias("customer_id"),
        F.sum(F.col("total_items") * F.col("side")).cast("bigint").alias("total_items"),
        F.sum(F.when(F.col("side") > 0, amount).otherwise(-amount)).cast(TOTAL_AMOUNT_TYPE).alias("total_amount"),
        F.sum(F.when(amount.isNotNull(), F.col("side")).otherwise(0)).alias("known"),
    )
    differs = (F.col("total_items") != 0) | F.coalesce(F.col("total_amount") != 0, F.lit(False)) | (F.col("known") != 0)
    return sums.filter(differs).select(*names)


def respelled_events(quarantine: DataFrame, silver: DataFrame) -> DataFrame:
    """Quarantined events that only the spelling of their event type kept out, with it repaired.

    The type is put in lower case and freed of spaces around it; no other field changes. One
    row per event id, and none for an id that Silver already has in any batch.
    """
    repaired = quarantine.withColumn("event_type", F.lower(F.trim("event_type"))).select(*EVENT_FIELDS)
    once = keep_first(valid_events(repaired), ["event_id"])
    return once.join(silver.select("event_id"), "event_id", "left_anti").select(*EVENT_FIELDS)
