"""Backfill jobs: order tables -> events -> per-order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import backfill, quality, refine, summary
from eventlake.schemas import SERVING_SCHEMA, TOTAL_AMOUNT_TYPE
from eventlake.sources.tables import read_table


def _order_tables(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, tables, "orders"),
        read_table(spark, tables, "lineitem"),
        read_table(spark, tables, "part"),
    )


def orders_to_events(spark: SparkSession, tables: str) -> DataFrame:
    """Lifecycle and item events backfilled from orders, lineitem and part."""
    return backfill.orders_to_events(*_order_tables(spark, tables))


def backfill_order_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Backfilled events, validated, deduplicated, enriched and summarised per order.

    The same operators as the live pipeline, in one batch: the result is what
    replaying history through the stages would serve.
    """
    events = backfill.orders_to_events(*_order_tables(spark, tables))
    silver = refine.silver_transform(quality.valid_events(events.withColumn("ingest_batch", F.lit(0).cast("bigint"))))
    totals = summary.order_summary(silver)
    return totals.select(
        "order_id",
        "customer_id",
        "total_items",
        totals["total_amount"].cast(TOTAL_AMOUNT_TYPE).alias("total_amount"),
    ).select(*[f.name for f in SERVING_SCHEMA.fields])


# Reference SQL (DuckDB).

BACKFILL_ORDER_TOTALS_SQL = """
WITH items AS (
    SELECT 'ORD-' || CAST(o.o_orderkey AS VARCHAR) AS order_id,
           'CUST-' || CAST(o.o_custkey AS VARCHAR) AS customer_id,
           TRY_CAST(trunc(l.l_quantity) AS INTEGER) AS quantity,
           CAST(p.p_retailprice AS DECIMAL(10,2)) AS unit_price
    FROM lineitem l
    JOIN orders o ON l.l_orderkey = o.o_orderkey
    JOIN part p ON l.l_partkey = p.p_partkey
)
SELECT order_id, customer_id,
       CAST(sum(quantity) AS BIGINT) AS total_items,
       CAST(sum(TRY_CAST(quantity * unit_price AS DECIMAL(12,2))) AS DECIMAL(38,2)) AS total_amount
FROM items
WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL
GROUP BY order_id, customer_id
"""
