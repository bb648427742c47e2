"""Audit jobs over Gold, the ledger and the serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.timeparse import parse_event_time
from eventlake.operators import audits, loader
from eventlake.plans.serving_queries import FINISHED_GOLD_CTE
from eventlake.schemas import EVENT_FIELDS
from eventlake.sources.tables import read_table


def _finished(spark: SparkSession, tables: str) -> DataFrame:
    return loader.finished_gold_rows(read_table(spark, tables, "gold_order_deltas"))


def replayed_batch_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Gold batches written more than once, with the extra rows a load would count twice."""
    return audits.replayed_batches(_finished(spark, tables))


def ledger_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Ledger ids registered twice, ids without finished Gold rows, and gaps below the top id."""
    return audits.ledger_audit(read_table(spark, tables, "merged_batches"), _finished(spark, tables))


def order_customer_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Orders whose finished Gold rows name more than one customer."""
    return audits.customer_conflicts(_finished(spark, tables))


def serving_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Orders whose served totals differ from the totals of their merged Gold batches."""
    return audits.reconcile_serving(
        read_table(spark, tables, "order_summary_served"),
        _finished(spark, tables),
        read_table(spark, tables, "merged_batches"),
    )


# Reference SQL (DuckDB).

REPLAYED_BATCH_AUDIT_SQL = f"""WITH {FINISHED_GOLD_CTE},
per_order AS (
    SELECT batch_id, order_id, count(DISTINCT source_file) AS n_files FROM finished GROUP BY batch_id, order_id
),
replayed AS (SELECT batch_id FROM per_order GROUP BY batch_id HAVING max(n_files) > 1)
SELECT batch_id,
       CAST(count(DISTINCT source_file) AS BIGINT) AS n_files,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
       CAST(count(*) - count(DISTINCT order_id) AS BIGINT) AS n_extra_rows
FROM finished WHERE batch_id IN (SELECT batch_id FROM replayed) GROUP BY batch_id
"""

LEDGER_AUDIT_SQL = f"""WITH {FINISHED_GOLD_CTE},
counts AS (SELECT batch_id, count(*) AS n FROM merged_batches GROUP BY batch_id),
gold_ids AS (SELECT DISTINCT batch_id FROM finished)
SELECT batch_id, 'registered_twice' AS issue, CAST(n AS BIGINT) AS n_ledger_rows FROM counts WHERE n > 1
UNION ALL
SELECT batch_id, 'no_gold_rows', CAST(n AS BIGINT) FROM counts
WHERE batch_id NOT IN (SELECT batch_id FROM gold_ids)
UNION ALL
SELECT batch_id, 'pending_below_max', CAST(0 AS BIGINT) FROM gold_ids
WHERE batch_id NOT IN (SELECT batch_id FROM counts) AND batch_id < (SELECT max(batch_id) FROM merged_batches)
"""

ORDER_CUSTOMER_CONFLICTS_SQL = f"""WITH {FINISHED_GOLD_CTE}
SELECT order_id,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customers,
       list_sort(list_distinct(list(customer_id))) AS customers,
       CAST(count(DISTINCT batch_id) AS BIGINT) AS n_batches
FROM finished GROUP BY order_id HAVING count(DISTINCT customer_id) > 1
"""

SERVING_RECONCILIATION_SQL = f"""WITH {FINISHED_GOLD_CTE},
expected AS (
    SELECT order_id, CAST(sum(total_items) AS BIGINT) AS expected_items,
           CAST(sum(total_amount) AS DECIMAL(38,2)) AS expected_amount
    FROM finished WHERE batch_id IN (SELECT batch_id FROM merged_batches) GROUP BY order_id
)
SELECT coalesce(s.order_id, e.order_id) AS order_id,
       s.total_items AS served_items, e.expected_items,
       CAST(s.total_amount AS DECIMAL(38,2)) AS served_amount, e.expected_amount,
       CASE WHEN s.order_id IS NULL THEN 'missing_in_served'
            WHEN e.order_id IS NULL THEN 'missing_in_gold'
            ELSE 'mismatch' END AS status
FROM order_summary_served s FULL OUTER JOIN expected e ON s.order_id = e.order_id
WHERE s.order_id IS NULL OR e.order_id IS NULL
   OR s.total_items IS DISTINCT FROM e.expected_items
   OR CAST(s.total_amount AS DECIMAL(38,2)) IS DISTINCT FROM e.expected_amount
"""


def resend_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Versions of events that were sent with different fields, and how often each layer kept each version.

    Silver holds parsed times, so a version matches it by the instant its text
    stands for; text that is no time matches a row without one.
    """
    bronze = read_table(spark, tables, "past_bronze_events").where("event_id is not null")
    versions = bronze.groupBy(*EVENT_FIELDS).agg(F.count("*").alias("n_sent"), F.min("ingest_batch").alias("first_batch"))
    changed = versions.groupBy("event_id").count().where("count > 1")
    versions = versions.join(changed, "event_id", "left_semi").withColumn("instant", parse_event_time(F.col("event_timestamp")))

    def kept(versions: DataFrame, layer: str, time: str, count: str) -> DataFrame:
        names = [time if name == "event_timestamp" else name for name in EVENT_FIELDS]
        rows = read_table(spark, tables, layer).where("event_id is not null").groupBy(*EVENT_FIELDS).agg(F.count("*").alias(count))
        rows = rows.toDF(*[f"kept_{name}" for name in names], count)
        same = [F.col(name).eqNullSafe(F.col(f"kept_{name}")) for name in names]
        return versions.join(rows, same, "left").drop(*[f"kept_{name}" for name in names])

    found = kept(versions, "past_silver_events", "instant", "n_silver")
    found = kept(found, "past_quarantine_events", "event_timestamp", "n_quarantine")
    n_silver = F.when(F.col("event_timestamp").isNull(), 0).otherwise(F.coalesce("n_silver", F.lit(0))).cast("long")
    return found.select(*EVENT_FIELDS, "n_sent", "first_batch", n_silver.alias("n_silver"),
                        F.coalesce("n_quarantine", F.lit(0)).cast("long").alias("n_quarantine"))
