"""Order aggregates: per-batch deltas and running totals.

Every aggregate here is decomposable (sum, min, max_by), so Spark computes
partial results before the shuffle. An order that receives a large share of
all events (a standing order, a shared guest account) costs one partial row
per task, not one task holding all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.schemas import DELTA_AMOUNT_TYPE, ITEM_EVENT, TOTAL_AMOUNT_TYPE


def item_events(df: DataFrame) -> DataFrame:
    """Only the item events, the rows that add products to orders (pushed down to the scan)."""
    return df.filter(F.col("event_type") == ITEM_EVENT)


def order_summary(df: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Per order over item events: one customer, total units and total amount.

    The customer is the smallest of the order's item customers, a fixed pick
    among equally valid ones. ``group`` adds leading grouping columns, for
    example the batch, so many batches are summarised in one pass.
    """
    return (
        item_events(df)
        .groupBy(*group, "order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.sum("quantity").cast("bigint").alias("total_items"),
            F.sum("line_amount").cast(DELTA_AMOUNT_TYPE).alias("total_amount"),
        )
    )


def latest_value(value: str, order_col: str):
    """The value from the row with the highest ``order_col``; ties go to the smallest value.

    The smallest value among ties matches ``order_summary``'s pick within a
    batch, so merging per-batch deltas and summing in one pass agree.
    """
    latest_first = F.coalesce(-F.col(order_col).cast("bigint"), F.lit(2**63 - 1))
    return F.min_by(F.col(value), F.struct(latest_first, F.col(value)))


def tag_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Tag every row with a micro-batch id as BIGINT."""
    return df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))


def order_totals(df: DataFrame, order_col: str = "ingest_batch") -> DataFrame:
    """Running totals per order from item events, in serving-table types.

    The customer is one seen in the order's latest ``order_col`` value, as an
    additive merge of per-batch deltas would leave it; among several there,
    the smallest, so reruns agree.
    """
    return (
        item_events(df)
        .groupBy("order_id")
        .agg(
            latest_value("customer_id", order_col).alias("customer_id"),
            F.sum("quantity").cast("bigint").alias("total_items"),
            F.sum("line_amount").cast(TOTAL_AMOUNT_TYPE).alias("total_amount"),
        )
    )
