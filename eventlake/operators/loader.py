"""Gold-to-serving loader logic: finished rows, pending batches, rollups and the additive merge.

These are pure DataFrame functions. Committing their results atomically is
the job of ``eventlake.sources.serving``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.summary import latest_value
from eventlake.schemas import GOLD_SCHEMA, SERVING_SCHEMA, TOTAL_AMOUNT_TYPE, columns



def is_finished_file(path_col: str = "source_file"):
    """A Gold file is finished when it ends in '.parquet', has no '_temporary'
    path segment and is not under a top-level name starting with '_'.

    Paths are relative to the Gold folder.
    """
    path = F.col(path_col)
    return (
        path.endswith(".parquet")
        & ~F.array_contains(F.split(path, "/"), "_temporary")
        & ~path.startswith("_")
    )


def finished_gold_rows(gold: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Gold rows from finished files only; a batch written twice stays twice."""
    return gold.filter(is_finished_file(path_col))


def staging_rows(finished: DataFrame) -> DataFrame:
    """Finished Gold rows in staging form: the five Gold columns, amount widened to DECIMAL(38,2)."""
    return finished.select(
        "order_id",
        "customer_id",
        F.col("total_items").cast("bigint").alias("total_items"),
        F.col("total_amount").cast(TOTAL_AMOUNT_TYPE).alias("total_amount"),
        F.col("batch_id").cast("bigint").alias("batch_id"),
    )


def distinct_batches(rows: DataFrame) -> DataFrame:
    """Distinct batch ids present in the rows."""
    return rows.select(F.col("batch_id").cast("bigint").alias("batch_id")).distinct()


def pending_batch_ids(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Batch ids in ``rows`` that the ledger does not hold, ascending.

    The ledger is a set, not a high-water mark: an id below its largest id is
    still pending when absent. Written as an anti join, not an outer join
    with an IS NULL filter.
    """
    return (
        distinct_batches(rows)
        .join(ledger.select(F.col("batch_id").cast("bigint").alias("batch_id")), "batch_id", "left_anti")
        .orderBy("batch_id")
    )


def batch_slice(rows: DataFrame, batch_id: int) -> DataFrame:
    """The rows of one batch, Gold columns only (a filter on the partition column)."""
    return rows.filter(F.col("batch_id") == F.lit(int(batch_id))).select(*columns(GOLD_SCHEMA))


def rows_of_batches(rows: DataFrame, batch_ids: list[int]) -> DataFrame:
    """Rows of the listed batches.

    Batch ids are few (one per micro-batch), so they travel as a literal IN
    list: the filter reaches the Parquet scan, where row-group statistics skip
    other batches (a Gold folder is also pruned by folder, see
    ``read_gold_files``).
    """
    if not batch_ids:
        return rows.limit(0)
    return rows.filter(F.col("batch_id").isin([int(b) for b in batch_ids]))


def batch_rollup(rows: DataFrame) -> DataFrame:
    """One delta per (batch, order): a customer of the batch, summed items and amounts.

    Amounts skip NULLs as SUM does and are NULL only when all are NULL.
    Repeated rows, such as a batch written twice, count each time.
    """
    return rows.groupBy(F.col("batch_id").cast("bigint").alias("batch_id"), "order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.sum("total_items").cast("bigint").alias("total_items"),
        F.sum("total_amount").cast(TOTAL_AMOUNT_TYPE).alias("total_amount"),
    ).select("batch_id", "order_id", "customer_id", "total_items", "total_amount")


def order_deltas(rows: DataFrame) -> DataFrame:
    """One delta per order across all given batches; the customer comes from its highest batch."""
    return rows.groupBy("order_id").agg(
        latest_value("customer_id", "batch_id").alias("customer_id"),
        F.sum("total_items").cast("bigint").alias("total_items"),
        F.sum("total_amount").cast(TOTAL_AMOUNT_TYPE).alias("total_amount"),
    )


def merge_additive(served: DataFrame, deltas: DataFrame) -> DataFrame:
    """Upsert per-order deltas into running totals.

    Known orders add both totals and take the delta's customer; new orders
    are inserted; the rest are unchanged. NULL amounts are skipped, so totals
    do not depend on how deltas were split into batches. Both tables are
    added up by ``order_id`` in one aggregation, whatever their sizes.
    """
    names = columns(SERVING_SCHEMA)
    rows = served.select(*names, F.lit(0).alias("is_delta")).union(deltas.select(*names, F.lit(1).alias("is_delta")))
    return rows.groupBy("order_id").agg(
        F.max_by("customer_id", "is_delta").alias("customer_id"),
        F.sum("total_items").cast("bigint").alias("total_items"),
        F.sum("total_amount").cast(TOTAL_AMOUNT_TYPE).alias("total_amount"),
    )


def register_batches(ledger: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """The ledger plus each given id it does not hold yet; existing rows are kept as they are."""
    ledger = ledger.select(F.col("batch_id").cast("bigint").alias("batch_id"))
    new_ids = (
        batch_ids.select(F.col("batch_id").cast("bigint").alias("batch_id"))
        .distinct()
        .join(ledger, "batch_id", "left_anti")
    )
    return ledger.unionByName(new_ids)
