"""Sales reports from the serving table and from Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.timeparse import utc_day
from eventlake.operators.products import bought_together, forecast_demand
from eventlake.operators.summary import item_events
from eventlake.schemas import ITEM_EVENT
from eventlake.sources.tables import read_table

# Orders without an account share this customer id.
GUEST = "CUST-0"


def customer_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Orders, items and amount of each customer; the shared guest account is marked."""
    return read_table(spark, tables, "order_summary_served").groupBy("customer_id").agg(
        (F.col("customer_id") == GUEST).alias("is_guest"),
        F.count("*").alias("n_orders"),
        F.sum("total_items").alias("total_items"),
        F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"),
    )


def product_daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Orders, units and amount of each product and UTC day, from Silver's item events."""
    items = read_table(spark, tables, "silver_order_events").where(F.col("event_type") == ITEM_EVENT)
    return items.groupBy(utc_day(F.col("event_timestamp")).alias("sale_date"), "product_id").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("quantity").alias("total_items"),
        F.sum("line_amount").cast("decimal(38,2)").alias("total_amount"),
    )


def products_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of products that at least two orders hold, and how much more often than by chance."""
    return bought_together(item_events(read_table(spark, tables, "silver_order_events")))


def product_demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Units that each product is expected to sell on each of the next seven days."""
    return forecast_demand(item_events(read_table(spark, tables, "silver_order_events")))


CUSTOMER_TOTALS_SQL = """
SELECT customer_id, customer_id = 'CUST-0' AS is_guest, count(*) AS n_orders,
       CAST(sum(total_items) AS BIGINT) AS total_items, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount
FROM order_summary_served GROUP BY customer_id
"""

PRODUCT_DAILY_SALES_SQL = """
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS sale_date, product_id, count(DISTINCT order_id) AS n_orders,
       CAST(sum(quantity) AS BIGINT) AS total_items, CAST(sum(line_amount) AS DECIMAL(38,2)) AS total_amount
FROM silver_order_events WHERE event_type = 'order_item_added' GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM silver_order_events WHERE event_type = 'order_item_added' AND product_id <> ''),
holders AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) > 1
)
SELECT product_a, product_b, n_orders, a.n AS n_orders_a, b.n AS n_orders_b,
       n_orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN holders a ON a.product_id = product_a JOIN holders b ON b.product_id = product_b
"""
