"""Physical-plan checks: the properties the jobs rely on to scale."""

from __future__ import annotations

import re

from eventlake.operators import loader, summary
from eventlake.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_order_summary_aggregates_partially_before_the_shuffle(spark, data_root):
    silver = read_table(spark, f"{data_root}/sf0.01", "silver_order_events")
    plan = _plan(summary.order_summary(silver))
    assert "partial_sum" in plan and "partial_min" in plan
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,order_item_added)]" in _formatted(
        summary.order_summary(silver))


def test_pending_batches_filter_reaches_the_scan_and_prunes_columns(spark, data_root):
    tables = f"{data_root}/sf0.01"
    gold = loader.finished_gold_rows(read_table(spark, tables, "gold_order_deltas"))
    rows = loader.rows_of_batches(gold, [150, 151])
    text = _formatted(loader.order_deltas(loader.staging_rows(rows)))
    assert re.search(r"PushedFilters: \[[^\]]*In\(batch_id, \[150,151\]\)", text)
    assert re.search(r"PushedFilters: \[[^\]]*StringEndsWith\(source_file,\.parquet\)", text)
    assert "ReadSchema: struct<order_id:string,customer_id:string,total_items:bigint," in text
