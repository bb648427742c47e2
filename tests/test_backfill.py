from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from eventlake.operators import backfill
from eventlake.plans import backfill_queries


def _tables(spark, workdir):
    orders = spark.createDataFrame(
        [(1, 10, "2026-03-02 00:00:00"), (2, 20, "2026-03-03 00:00:00"), (3, None, None)],
        "o_orderkey bigint, o_custkey bigint, o_orderdate string",
    ).withColumn("o_orderdate", F.col("o_orderdate").cast("timestamp_ntz"))
    # Line 1 of order 1 appears twice on purpose: repeated rows must stay separate events.
    lines = spark.createDataFrame(
        [(1, 100, 5, 1, 2.0), (1, 100, 5, 1, 2.0), (1, 101, 5, 2, 3.7), (2, 999, 5, 1, 1.0), (3, 100, 5, 1, 1.0)],
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double",
    )
    lines.write.parquet(f"{workdir}/lineitem")
    lines = spark.read.parquet(f"{workdir}/lineitem")
    part = spark.createDataFrame([(100, 10.5), (101, 1.005)], "p_partkey bigint, p_retailprice double")
    return orders, lines, part


def test_event_shape(spark, workdir):
    events = backfill.orders_to_events(*_tables(spark, workdir)).cache()
    assert events.count() == 3 * 4 + 4
    assert events.select("event_id").distinct().count() == events.count()
    items = events.filter(F.col("event_type") == "order_item_added").collect()
    assert sorted((r.order_id, r.product_id, r.quantity, r.unit_price) for r in items) == [
        ("ORD-1", "PROD-100", 2, Decimal("10.50")),
        ("ORD-1", "PROD-100", 2, Decimal("10.50")),
        ("ORD-1", "PROD-101", 3, Decimal("1.01")),
        ("ORD-3", "PROD-100", 1, Decimal("10.50")),
    ]
    life = events.filter(F.col("event_type") != "order_item_added")
    assert life.filter(F.col("product_id").isNotNull() | F.col("quantity").isNotNull()).count() == 0
    assert life.filter(F.col("order_id") == "ORD-2").count() == 4


def test_backfill_totals_on_clean_tables(spark, data_root):
    df = backfill_queries.backfill_order_totals(spark, f"{data_root}/sf0.001")
    row = df.agg(F.count("*").alias("n"), F.sum("total_items").alias("i"), F.sum("total_amount").alias("a")).first()
    # sf0.001 holds one repeated line (same order, line, part and supplier); it counts twice.
    assert (row.n, row.i, row.a) == (1473, 152257, Decimal("138518475.10"))
