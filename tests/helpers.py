"""Small builders for test inputs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from eventlake.schemas import BRONZE_SCHEMA

ITEM = "order_item_added"


def event(event_id="e1", event_type=ITEM, order_id="ORD-1", customer_id="CUST-1", product_id="PROD-1",
          quantity=1, unit_price="10.00", event_timestamp="2026-03-01T10:00:00Z", ingest_batch=0):
    price = Decimal(unit_price) if unit_price is not None else None
    return (event_id, event_type, order_id, customer_id, product_id, quantity, price, event_timestamp, ingest_batch)


def lifecycle(event_id="l1", event_type="order_created", **kw):
    kw.setdefault("product_id", None)
    kw.setdefault("quantity", None)
    kw.setdefault("unit_price", None)
    return event(event_id=event_id, event_type=event_type, **kw)


def bronze(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, BRONZE_SCHEMA)
