"""Monitoring jobs: how far orders got, and how late events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.codec import parse_event
from eventlake.functions.timeparse import parse_event_time, utc_day
from eventlake.operators import quality
from eventlake.plans.loader import load_gold
from eventlake.schemas import ITEM_EVENT, SERVING_SCHEMA, columns
from eventlake.session import new_work_dir
from eventlake.sources.serving import ServingStore
from eventlake.sources.tables import read_table

# Lifecycle steps in the order an order goes through them.
STEPS = ("order_created", "payment_completed", "order_shipped", "order_delivered")

# Lag quantiles reported per day.
LAG_QUANTILES = (0.5, 0.95, 0.99)


def order_lifecycle_status(spark: SparkSession, tables: str) -> DataFrame:
    """Per order in Silver: which lifecycle steps were seen, the furthest one, item events,
    and whether a later step carries an earlier event time than a step before it.

    One aggregation keyed by order, combined map-side, so a standing order
    with a large share of all events costs one partial row per task.
    """
    silver = read_table(spark, tables, "silver_order_events")
    firsts = [
        F.min(F.when(F.col("event_type") == step, F.col("event_timestamp"))).alias(f"t{i}")
        for i, step in enumerate(STEPS)
    ]
    seen = [
        F.max(F.when(F.col("event_type") == step, F.lit(1)).otherwise(F.lit(0))).alias(f"s{i}")
        for i, step in enumerate(STEPS)
    ]
    per_order = silver.groupBy("order_id").agg(
        *firsts, *seen, F.count_if(F.col("event_type") == ITEM_EVENT).alias("n_item_events")
    )
    furthest = F.lit(None).cast("string")
    for i, step in enumerate(STEPS):
        furthest = F.when(F.col(f"s{i}") == 1, F.lit(step)).otherwise(furthest)
    inversions = F.lit(False)
    for i in range(len(STEPS)):
        for j in range(i + 1, len(STEPS)):
            inversions = inversions | F.coalesce(F.col(f"t{j}") < F.col(f"t{i}"), F.lit(False))
    return per_order.select(
        "order_id",
        furthest.alias("furthest_step"),
        (F.col("s0") == 1).alias("has_created"),
        (F.col("s1") == 1).alias("has_paid"),
        (F.col("s2") == 1).alias("has_shipped"),
        (F.col("s3") == 1).alias("has_delivered"),
        "n_item_events",
        inversions.alias("steps_out_of_order"),
    )


def event_lag_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day of message time: messages, messages with a parsable event time, and quantiles
    of the lag from event time to message time in seconds (negative lag is clock skew).

    Quantiles come from ``percentile_approx`` sketches merged map-side.
    """
    messages = read_table(spark, tables, "order_event_messages")
    decoded = messages.select(
        utc_day(F.col("timestamp")).alias("message_day"),
        F.col("timestamp"),
        parse_event(F.col("value")).alias("e"),
    ).select("message_day", "timestamp", parse_event_time(F.col("e.event_timestamp")).alias("event_time"))
    lag = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_time"))
    with_lag = decoded.withColumn("lag_seconds", (lag / F.lit(1_000_000)).cast("double"))
    quantiles = F.percentile_approx("lag_seconds", list(LAG_QUANTILES), 10_000)
    return with_lag.groupBy("message_day").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count("event_time").alias("n_with_event_time"),
        quantiles.alias("q"),
        F.max("lag_seconds").alias("max_lag_seconds"),
        F.count_if(F.col("lag_seconds") < 0).alias("n_clock_skew"),
    ).select(
        "message_day",
        "n_messages",
        "n_with_event_time",
        F.col("q")[0].alias("p50_lag_seconds"),
        F.col("q")[1].alias("p95_lag_seconds"),
        F.col("q")[2].alias("p99_lag_seconds"),
        "max_lag_seconds",
        "n_clock_skew",
    )


def quarantine_rule_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day of event time and failed rule: quarantined Bronze rows, to spot producer regressions.

    A row failing several rules counts once under each; rows whose time does
    not parse fall under a NULL day.
    """
    bronze = read_table(spark, tables, "bronze_order_events")
    failed = quality.quarantine_with_reasons(bronze).select(
        utc_day(parse_event_time(F.col("event_timestamp"))).alias("event_day"),
        F.explode("failed_rules").alias("rule"),
    )
    return failed.groupBy("event_day", "rule").agg(F.count(F.lit(1)).alias("n_rows"))


def serving_version_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Orders whose served totals one incremental load changed, with before and after values.

    The served table and ledger are published as a version, all pending Gold
    batches are loaded as the next one, and the two versions are compared
    with a full outer join on order id (new orders have no before values).
    """
    store = ServingStore(spark, f"{new_work_dir(spark, 'serving_version_diff')}/serving")
    before_version = store.publish(read_table(spark, tables, "order_summary_served"),
                                   read_table(spark, tables, "merged_batches"))
    load_gold(spark, read_table(spark, tables, "gold_order_deltas"), store)
    before = store.summary(before_version).select(*[F.col(c).alias(f"before_{c}") for c in columns(SERVING_SCHEMA)])
    after = store.summary().select(*[F.col(c).alias(f"after_{c}") for c in columns(SERVING_SCHEMA)])
    joined = after.join(before, F.col("after_order_id") == F.col("before_order_id"), "full_outer")
    changed = (
        F.col("before_order_id").isNull()
        | F.col("after_order_id").isNull()
        | ~F.col("before_customer_id").eqNullSafe(F.col("after_customer_id"))
        | ~F.col("before_total_items").eqNullSafe(F.col("after_total_items"))
        | ~F.col("before_total_amount").eqNullSafe(F.col("after_total_amount"))
    )
    return joined.filter(changed).select(
        F.coalesce("after_order_id", "before_order_id").alias("order_id"),
        "before_customer_id", "after_customer_id",
        "before_total_items", "after_total_items",
        "before_total_amount", "after_total_amount",
    )


def late_item_report(spark: SparkSession, tables: str) -> DataFrame:
    """Silver item events whose event time is after their order's first shipment or delivery.

    Per-order step times are aggregated first (combined map-side), written, and
    joined back to the item events on ``order_id``. Both sides of the join then
    come straight from files, which lets adaptive execution split a standing
    order with a large share of the items across tasks.
    """
    silver = read_table(spark, tables, "silver_order_events")
    steps = silver.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "order_shipped", F.col("event_timestamp"))).alias("shipped_at"),
        F.min(F.when(F.col("event_type") == "order_delivered", F.col("event_timestamp"))).alias("delivered_at"),
    )
    closed = steps.withColumn("closed_at", F.least("shipped_at", "delivered_at")).filter(
        F.col("closed_at").isNotNull()
    )
    steps_path = f"{new_work_dir(spark, 'late_item_report')}/closed_orders"
    closed.write.parquet(steps_path)
    closed = spark.read.schema(closed.schema).parquet(steps_path)
    items = silver.filter(F.col("event_type") == ITEM_EVENT).select(
        "order_id", "event_id", "ingest_batch", "event_timestamp", "quantity", "line_amount"
    )
    late = items.join(closed, "order_id").filter(F.col("event_timestamp") > F.col("closed_at"))
    lag = (F.unix_micros(F.col("event_timestamp")) - F.unix_micros(F.col("closed_at"))) / F.lit(1_000_000)
    return late.select(
        "order_id", "event_id", "ingest_batch", "event_timestamp", "shipped_at", "delivered_at",
        lag.cast("double").alias("lag_seconds"), "quantity", "line_amount",
    )


# Reference SQL (DuckDB) for the lifecycle status, whose result is exact.

ORDER_LIFECYCLE_STATUS_SQL = """
WITH per_order AS (
    SELECT order_id,
           min(event_timestamp) FILTER (WHERE event_type = 'order_created') AS t0,
           min(event_timestamp) FILTER (WHERE event_type = 'payment_completed') AS t1,
           min(event_timestamp) FILTER (WHERE event_type = 'order_shipped') AS t2,
           min(event_timestamp) FILTER (WHERE event_type = 'order_delivered') AS t3,
           bool_or(event_type = 'order_created') AS s0,
           bool_or(event_type = 'payment_completed') AS s1,
           bool_or(event_type = 'order_shipped') AS s2,
           bool_or(event_type = 'order_delivered') AS s3,
           CAST(count(*) FILTER (WHERE event_type = 'order_item_added') AS BIGINT) AS n_item_events
    FROM silver_order_events GROUP BY order_id
)
SELECT order_id,
       CASE WHEN s3 THEN 'order_delivered' WHEN s2 THEN 'order_shipped'
            WHEN s1 THEN 'payment_completed' WHEN s0 THEN 'order_created' END AS furthest_step,
       s0 AS has_created, s1 AS has_paid, s2 AS has_shipped, s3 AS has_delivered,
       n_item_events,
       coalesce(t1 < t0, false) OR coalesce(t2 < t0, false) OR coalesce(t3 < t0, false)
       OR coalesce(t2 < t1, false) OR coalesce(t3 < t1, false) OR coalesce(t3 < t2, false) AS steps_out_of_order
FROM per_order
"""

QUARANTINE_RULE_TREND_SQL = """
WITH invalid AS (
    SELECT event_timestamp,
           list_filter([
               CASE WHEN NOT (event_id IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL
                              AND event_timestamp IS NOT NULL) THEN 'required_fields' END,
               CASE WHEN NOT coalesce(event_type IN ('order_created', 'order_item_added', 'payment_completed',
                                                     'order_shipped', 'order_delivered'), false)
                    THEN 'event_type_allowed' END,
               CASE WHEN event_type IS NOT DISTINCT FROM 'order_item_added'
                         AND NOT (product_id IS NOT NULL AND coalesce(quantity > 0, false)
                                  AND coalesce(unit_price > 0, false)) THEN 'item_fields' END
           ], lambda x: x IS NOT NULL) AS rules
    FROM bronze_order_events
)
SELECT CAST(CASE WHEN regexp_full_match(event_timestamp,
                      '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
            THEN TRY_CAST(CASE WHEN length(event_timestamp) = 10 THEN event_timestamp || 'T00:00:00Z'
                               WHEN regexp_matches(event_timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN event_timestamp
                               ELSE event_timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS DATE) AS event_day,
       rule, CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT event_timestamp, unnest(rules) AS rule FROM invalid WHERE len(rules) > 0)
GROUP BY ALL
"""

LATE_ITEM_REPORT_SQL = """
WITH steps AS (
    SELECT order_id,
           min(event_timestamp) FILTER (WHERE event_type = 'order_shipped') AS shipped_at,
           min(event_timestamp) FILTER (WHERE event_type = 'order_delivered') AS delivered_at
    FROM silver_order_events GROUP BY order_id
),
closed AS (SELECT *, least(shipped_at, delivered_at) AS closed_at FROM steps WHERE least(shipped_at, delivered_at) IS NOT NULL)
SELECT i.order_id, i.event_id, i.ingest_batch, i.event_timestamp, c.shipped_at, c.delivered_at,
       CAST((epoch_us(i.event_timestamp) - epoch_us(c.closed_at)) / 1000000 AS DOUBLE) AS lag_seconds,
       i.quantity, i.line_amount
FROM silver_order_events i JOIN closed c ON i.order_id = c.order_id
WHERE i.event_type = 'order_item_added' AND i.event_timestamp > c.closed_at
"""
