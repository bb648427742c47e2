"""Serving jobs: finished Gold, pending batches, rollups, the additive merge and the loader.

Jobs that change tables (staging, ensuring, loading) seed their own store
in a fresh work folder from the given tables, run, and return the table as
it stands afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import dedup, loader, summary
from eventlake.plans.loader import load_gold, load_in_waves, pending_ids
from eventlake.schemas import SERVING_SCHEMA, STAGING_SCHEMA, columns
from eventlake.session import new_work_dir
from eventlake.sources.serving import ServingStore, StagingTable
from eventlake.sources.tables import read_table


def _finished(spark: SparkSession, tables: str) -> DataFrame:
    return loader.finished_gold_rows(read_table(spark, tables, "gold_order_deltas"))


def _ledger(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "merged_batches")


def _pending_rows(spark: SparkSession, tables: str) -> DataFrame:
    finished = _finished(spark, tables)
    return loader.rows_of_batches(finished, pending_ids(finished, _ledger(spark, tables)))


def _seeded_store(spark: SparkSession, tables: str, name: str) -> ServingStore:
    store = ServingStore(spark, f"{new_work_dir(spark, name)}/serving")
    store.publish(read_table(spark, tables, "order_summary_served"), _ledger(spark, tables))
    return store


def committed_gold_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Gold rows from finished files only, with their source file."""
    return _finished(spark, tables)


def distinct_gold_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct batch ids of finished Gold rows."""
    return loader.distinct_batches(_finished(spark, tables))


def pending_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Finished Gold batch ids not yet in the ledger, ascending."""
    return loader.pending_batch_ids(_finished(spark, tables), _ledger(spark, tables))


def gold_batch_slice(spark: SparkSession, tables: str) -> DataFrame:
    """Finished Gold rows of the smallest pending batch."""
    finished = _finished(spark, tables)
    ids = pending_ids(finished, _ledger(spark, tables))
    if not ids:
        return finished.limit(0).select(*columns(loader.GOLD_SCHEMA))
    return loader.batch_slice(finished, ids[0])


def batch_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """One delta per pending batch and order."""
    return loader.batch_rollup(_pending_rows(spark, tables))


def merge_additive(spark: SparkSession, tables: str) -> DataFrame:
    """The serving table after adding the pending batches' deltas (not committed)."""
    served = read_table(spark, tables, "order_summary_served")
    return loader.merge_additive(served, loader.order_deltas(_pending_rows(spark, tables)))


def register_batches(spark: SparkSession, tables: str) -> DataFrame:
    """The ledger after recording the pending batch ids."""
    finished = _finished(spark, tables)
    ledger = _ledger(spark, tables)
    return loader.register_batches(ledger, loader.pending_batch_ids(finished, ledger))


def stage_gold_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Staging after replacing it with every finished Gold row (untouched when there are none)."""
    staging = StagingTable(spark, f"{new_work_dir(spark, 'stage_gold_snapshot')}/staging")
    staging.stage(loader.staging_rows(_finished(spark, tables)))
    if staging.current() is None:
        return spark.createDataFrame([], STAGING_SCHEMA)
    return staging.rows()


def ensure_serving_tables(spark: SparkSession, tables: str) -> DataFrame:
    """The serving table after making sure it and the ledger exist (twice): unchanged."""
    store = _seeded_store(spark, tables, "ensure_serving_tables")
    store.ensure()
    store.ensure()
    return store.summary()


def incremental_load(spark: SparkSession, tables: str) -> DataFrame:
    """The serving table after one incremental load of all pending Gold batches."""
    store = _seeded_store(spark, tables, "incremental_load")
    work = store.root.rsplit("/", 1)[0]
    load_gold(spark, read_table(spark, tables, "gold_order_deltas"), store, StagingTable(spark, f"{work}/staging"))
    return store.summary()


def wave_load_equivalence(spark: SparkSession, tables: str, waves: int = 3) -> DataFrame:
    """Compare one load of all pending batches with a load in three consecutive waves."""
    gold = read_table(spark, tables, "gold_order_deltas")
    once = _seeded_store(spark, tables, "wave_load_once")
    stepwise = _seeded_store(spark, tables, "wave_load_steps")
    load_gold(spark, gold, once)
    load_in_waves(spark, gold, stepwise, waves)
    a = once.summary().select(*[F.col(c).alias(f"a_{c}") for c in columns(SERVING_SCHEMA)]).withColumn(
        "in_a", F.lit(True)
    )
    b = stepwise.summary().select(*[F.col(c).alias(f"b_{c}") for c in columns(SERVING_SCHEMA)]).withColumn(
        "in_b", F.lit(True)
    )
    joined = a.join(b, F.col("a_order_id") == F.col("b_order_id"), "full_outer")
    differs = (
        F.col("in_a").isNull()
        | F.col("in_b").isNull()
        | ~F.col("a_total_items").eqNullSafe(F.col("b_total_items"))
        | ~F.col("a_total_amount").eqNullSafe(F.col("b_total_amount"))
    )
    return joined.agg(
        F.count_if(F.col("in_a").isNotNull()).alias("n_orders"),
        F.count_if(differs).alias("n_mismatched"),
    ).withColumn("is_equal", F.col("n_mismatched") == 0)


def ordered_summary(spark: SparkSession, tables: str) -> DataFrame:
    """The serving table's totals sorted by order id (code-point order)."""
    served = read_table(spark, tables, "order_summary_served")
    return served.select(*columns(SERVING_SCHEMA)).orderBy("order_id")


def oneshot_order_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per-order totals from all Silver rows in one pass, repeats across batches counted."""
    return summary.order_totals(read_table(spark, tables, "silver_order_events"))


def table_scope_order_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per-order totals counting each event id once, from the lowest batch holding it."""
    return summary.order_totals(dedup.first_seen(read_table(spark, tables, "silver_order_events")))


# Reference SQL (DuckDB).

FINISHED_GOLD_CTE = """
finished AS (
    SELECT * FROM gold_order_deltas
    WHERE ends_with(source_file, '.parquet')
      AND NOT list_contains(string_split(source_file, '/'), '_temporary')
      AND NOT starts_with(source_file, '_')
),
pending_ids AS (
    SELECT DISTINCT batch_id FROM finished f
    WHERE NOT EXISTS (SELECT 1 FROM merged_batches m WHERE m.batch_id = f.batch_id)
),
pending AS (SELECT * FROM finished WHERE batch_id IN (SELECT batch_id FROM pending_ids))
"""

COMMITTED_GOLD_SCAN_SQL = f"WITH {FINISHED_GOLD_CTE} SELECT * FROM finished"
DISTINCT_GOLD_BATCHES_SQL = f"WITH {FINISHED_GOLD_CTE} SELECT DISTINCT batch_id FROM finished"
PENDING_BATCHES_SQL = f"WITH {FINISHED_GOLD_CTE} SELECT batch_id FROM pending_ids ORDER BY batch_id"
GOLD_BATCH_SLICE_SQL = f"""WITH {FINISHED_GOLD_CTE}
SELECT order_id, customer_id, total_items, total_amount, batch_id FROM finished
WHERE batch_id = (SELECT min(batch_id) FROM pending_ids)
"""
STAGE_GOLD_SNAPSHOT_SQL = f"""WITH {FINISHED_GOLD_CTE}
SELECT order_id, customer_id, total_items, CAST(total_amount AS DECIMAL(38,2)) AS total_amount, batch_id
FROM finished
"""
BATCH_ROLLUP_SQL = f"""WITH {FINISHED_GOLD_CTE}
SELECT batch_id, order_id, min(customer_id) AS customer_id,
       CAST(sum(total_items) AS BIGINT) AS total_items,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount
FROM pending GROUP BY batch_id, order_id
"""
REGISTER_BATCHES_SQL = f"""WITH {FINISHED_GOLD_CTE}
SELECT batch_id FROM merged_batches UNION ALL SELECT batch_id FROM pending_ids
"""
MERGE_ADDITIVE_SQL = f"""WITH {FINISHED_GOLD_CTE},
top AS (SELECT order_id, max(batch_id) AS top_batch FROM pending GROUP BY order_id),
deltas AS (
    SELECT p.order_id,
           min(p.customer_id) FILTER (WHERE p.batch_id = t.top_batch) AS customer_id,
           sum(p.total_items) AS items,
           sum(p.total_amount) AS amount
    FROM pending p JOIN top t ON p.order_id = t.order_id GROUP BY p.order_id
)
SELECT coalesce(s.order_id, d.order_id) AS order_id,
       CASE WHEN d.order_id IS NOT NULL THEN d.customer_id ELSE s.customer_id END AS customer_id,
       CAST(CASE WHEN d.order_id IS NOT NULL THEN coalesce(s.total_items, 0) + coalesce(d.items, 0)
                 ELSE s.total_items END AS BIGINT) AS total_items,
       CAST(CASE WHEN d.order_id IS NULL THEN s.total_amount
                 WHEN s.total_amount IS NULL AND d.amount IS NULL THEN NULL
                 ELSE coalesce(s.total_amount, 0) + coalesce(d.amount, 0) END AS DECIMAL(38,2)) AS total_amount
FROM order_summary_served s FULL OUTER JOIN deltas d ON s.order_id = d.order_id
"""
INCREMENTAL_LOAD_SQL = MERGE_ADDITIVE_SQL
WAVE_LOAD_EQUIVALENCE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_orders, CAST(0 AS BIGINT) AS n_mismatched, true AS is_equal
FROM ({MERGE_ADDITIVE_SQL})
"""
ENSURE_SERVING_TABLES_SQL = "SELECT order_id, customer_id, total_items, total_amount FROM order_summary_served"
ORDERED_SUMMARY_SQL = (
    "SELECT order_id, customer_id, total_items, total_amount FROM order_summary_served ORDER BY order_id"
)

_SILVER_TOTALS = """
top AS (SELECT order_id, max(ingest_batch) AS top_batch FROM items GROUP BY order_id)
SELECT i.order_id,
       min(i.customer_id) FILTER (WHERE i.ingest_batch = t.top_batch) AS customer_id,
       CAST(sum(i.quantity) AS BIGINT) AS total_items,
       CAST(sum(i.line_amount) AS DECIMAL(38,2)) AS total_amount
FROM items i JOIN top t ON i.order_id = t.order_id GROUP BY i.order_id
"""
ONESHOT_ORDER_TOTALS_SQL = f"""
WITH items AS (SELECT * FROM silver_order_events WHERE event_type = 'order_item_added'),
{_SILVER_TOTALS}
"""
TABLE_SCOPE_ORDER_TOTALS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY ingest_batch, event_type, order_id, customer_id, product_id, quantity, unit_price,
                 event_timestamp, line_amount, processing_timestamp NULLS LAST) AS rn
    FROM silver_order_events
),
items AS (SELECT * FROM ranked WHERE rn = 1 AND event_type = 'order_item_added'),
{_SILVER_TOTALS}
"""
