"""Product reports: pairs in wide orders, and forecasts against held-out days."""

from __future__ import annotations

import datetime as dt

import pytest
from eventlake.operators.payloads import payload_fields
from eventlake.operators.products import bought_together, forecast_demand
from eventlake.operators.summary import item_events


def test_pairs_do_not_depend_on_what_counts_as_wide(spark):
    rows = [(f"O{o}", f"P{p:02}") for o in range(12) for p in range(0, 30, 1 + o % 5)] + [("O1", "P00"), ("O2", ""), ("O2", None), ("O99", "P01")]
    items = spark.createDataFrame(rows, "order_id string, product_id string")
    results = [sorted(map(tuple, bought_together(items, wide).collect())) for wide in (0, 1, 8, 100)]
    assert len(results[0]) > 100 and all(r == results[0] for r in results)
    assert bought_together(items.limit(0)).count() == 0


def items_of(spark, rows):
    return spark.createDataFrame([(p, dt.datetime(2026, 3, d, 12) if d else None, q) for p, d, q in rows], "product_id string, event_timestamp timestamp, quantity int")


def test_every_product_sold_has_seven_days(spark):
    found = forecast_demand(items_of(spark, [("a", 1, 5), ("a", 2, None), ("b", 9, 3), ("c", None, 4), (None, 3, 1), ("d", 4, None)])).collect()
    assert sorted((r.product_id, r.forecast_date.day) for r in found) == [(p, d) for p in "abd" for d in range(10, 17)]
    assert all(r.expected_items >= 0 for r in found)
    assert forecast_demand(items_of(spark, [])).count() == 0


def test_payload_types(spark):
    payloads = [b'{"event_id":1.0,"quantity":123456789012345678901,"x":{"a":1,"a":2},"unit_price":"5"}', b'{"event_id":"a","event_id":2,"quantity":1e3,"x":[1]}',
                b'{"event_id":null,"quantity":-0,"X":true}', b"[1]", b'{"a":1', b'{"a":1} 2', b"", None, b"\xff{}", b"{}"]
    messages = spark.createDataFrame([(bytearray(p) if p is not None else None, dt.datetime(2026, 1, 1)) for p in payloads], "value binary, timestamp timestamp")
    found = {(r.field, r.json_type): r.n_messages for r in payload_fields(messages).collect()}
    assert {k: n for k, n in found.items() if k[1] != "missing"} == {
        ("event_id", "decimal"): 1, ("event_id", "string"): 1, ("event_id", "null"): 1, ("quantity", "integer"): 2, ("quantity", "decimal"): 1,
        ("x", "object"): 1, ("x", "array"): 1, ("X", "boolean"): 1, ("unit_price", "string"): 1,
    }
    assert found["event_id", "missing"] == 1 and found["order_id", "missing"] == 4
