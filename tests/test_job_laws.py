"""Laws of the jobs whose exact output is open: round trips, replacement, idempotence."""

from __future__ import annotations
from eventlake.operators import loader
from eventlake.plans import codec_queries, serving_queries
from eventlake.schemas import LEDGER_SCHEMA, SERVING_SCHEMA
from eventlake.sources.tables import read_table


def test_codec_roundtrip_has_no_differences(spark, data_root):
    for folder in ("sf0.01", "odd"):
        row = codec_queries.event_codec_roundtrip(spark, f"{data_root}/{folder}").first()
        assert row.n_equal + row.n_different == row.n_rows
        assert row.n_different == 0


def test_register_batches_keeps_existing_rows_and_is_idempotent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    ledger = read_table(spark, tables, "merged_batches")
    once = serving_queries.register_batches(spark, tables)
    finished = loader.finished_gold_rows(read_table(spark, tables, "gold_order_deltas"))
    twice = loader.register_batches(once, loader.pending_batch_ids(finished, once))
    assert ledger.exceptAll(once).count() == 0
    assert sorted(r.batch_id for r in twice.collect()) == sorted(r.batch_id for r in once.collect())
    added = once.exceptAll(ledger)
    assert added.count() == added.distinct().count()


def test_gold_batch_slice_is_the_smallest_pending_batch(spark, data_root):
    tables = f"{data_root}/sf0.01"
    smallest = serving_queries.pending_batches(spark, tables).first().batch_id
    rows = serving_queries.gold_batch_slice(spark, tables)
    assert rows.count() > 0
    assert {r.batch_id for r in rows.collect()} == {smallest}


def test_serving_version_diff_lists_exactly_the_changed_orders(spark, data_root):
    from eventlake.plans import monitor_queries

    tables = f"{data_root}/sf0.01"
    diff = monitor_queries.serving_version_diff(spark, tables)
    served = read_table(spark, tables, "order_summary_served").select(*[f.name for f in SERVING_SCHEMA.fields])
    loaded = serving_queries.incremental_load(spark, tables)
    changed = {r.order_id for r in loaded.exceptAll(served).collect()}
    assert {r.order_id for r in diff.collect()} == changed
    after = {r.order_id: (r.after_customer_id, r.after_total_items, r.after_total_amount) for r in diff.collect()}
    for r in loaded.collect():
        if r.order_id in after:
            assert after[r.order_id] == (r.customer_id, r.total_items, r.total_amount)
