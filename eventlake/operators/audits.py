"""Audits of Gold, the ledger and the serving table.

Each audit is a handful of aggregates and joins keyed by batch or order,
computed where the data lies; only the anomalies come out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.schemas import TOTAL_AMOUNT_TYPE


def replayed_batches(finished: DataFrame) -> DataFrame:
    """Batches written more than once: some order occurs in more than one finished file of the batch.

    Per batch: distinct files, rows, distinct orders, and the extra rows the
    loader would count twice.
    """
    per_order = finished.groupBy("batch_id", "order_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source_file").alias("n_files")
    )
    per_batch = (
        per_order.groupBy("batch_id")
        .agg(
            F.sum("n_rows").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_orders"),
            F.max("n_files").alias("max_files_per_order"),
        )
        .filter(F.col("max_files_per_order") > 1)
    )
    files = (
        finished.select("batch_id", "source_file")
        .distinct()
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("n_files"))
    )
    return per_batch.join(files, "batch_id").select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        "n_files",
        "n_rows",
        "n_orders",
        (F.col("n_rows") - F.col("n_orders")).alias("n_extra_rows"),
    )


def ledger_audit(ledger: DataFrame, finished: DataFrame) -> DataFrame:
    """Ledger anomalies, one row per (batch_id, issue).

    ``registered_twice``: more than one ledger row. ``no_gold_rows``: in the
    ledger without a finished Gold row. ``pending_below_max``: finished, not
    in the ledger, and below the largest ledger id.
    """
    counts = ledger.groupBy(F.col("batch_id").cast("bigint").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("n_ledger_rows")
    )
    gold_ids = finished.select(F.col("batch_id").cast("bigint").alias("batch_id")).distinct()
    top = ledger.agg(F.max("batch_id")).first()[0]

    twice = counts.filter(F.col("n_ledger_rows") > 1).withColumn("issue", F.lit("registered_twice"))
    no_rows = counts.join(gold_ids, "batch_id", "left_anti").withColumn("issue", F.lit("no_gold_rows"))
    below = (
        gold_ids.join(counts, "batch_id", "left_anti")
        .filter(F.col("batch_id") < F.lit(top) if top is not None else F.lit(False))
        .withColumn("n_ledger_rows", F.lit(0).cast("bigint"))
        .withColumn("issue", F.lit("pending_below_max"))
    )
    cols = ["batch_id", "issue", "n_ledger_rows"]
    return twice.select(*cols).unionByName(no_rows.select(*cols)).unionByName(below.select(*cols))


def customer_conflicts(finished: DataFrame) -> DataFrame:
    """Orders whose finished Gold rows carry more than one distinct customer.

    Pairs are made distinct first (a map-side reduced aggregate), so an order
    with many rows but one customer never gathers its rows in one place.
    """
    customers = (
        finished.select("order_id", "customer_id")
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.sort_array(F.collect_list("customer_id")).alias("customers"),
        )
        .filter(F.col("n_customers") > 1)
    )
    batches = (
        finished.select("order_id", "batch_id")
        .distinct()
        .join(customers.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n_batches"))
    )
    return customers.join(batches, "order_id").select("order_id", "n_customers", "customers", "n_batches")


def reconcile_serving(served: DataFrame, finished: DataFrame, ledger: DataFrame) -> DataFrame:
    """Orders whose served totals differ from totals recomputed from merged Gold batches.

    Expected totals come from finished rows of batches in the ledger, repeats
    counted. Status is ``missing_in_gold``, ``missing_in_served`` or ``mismatch``.
    """
    merged_ids = ledger.select(F.col("batch_id").cast("bigint").alias("batch_id")).distinct()
    expected = (
        finished.join(merged_ids, "batch_id", "left_semi")
        .groupBy("order_id")
        .agg(
            F.sum("total_items").cast("bigint").alias("expected_items"),
            F.sum("total_amount").cast(TOTAL_AMOUNT_TYPE).alias("expected_amount"),
        )
        .withColumn("in_gold", F.lit(True))
    )
    served = served.select(
        "order_id",
        F.col("total_items").alias("served_items"),
        F.col("total_amount").cast(TOTAL_AMOUNT_TYPE).alias("served_amount"),
        F.lit(True).alias("in_served"),
    )
    joined = served.join(expected, "order_id", "full_outer")
    status = (
        F.when(F.col("in_served").isNull(), F.lit("missing_in_served"))
        .when(F.col("in_gold").isNull(), F.lit("missing_in_gold"))
        .when(
            ~F.col("served_items").eqNullSafe(F.col("expected_items"))
            | ~F.col("served_amount").eqNullSafe(F.col("expected_amount")),
            F.lit("mismatch"),
        )
    )
    return (
        joined.withColumn("status", status)
        .filter(F.col("status").isNotNull())
        .select("order_id", "served_items", "expected_items", "served_amount", "expected_amount", "status")
    )
