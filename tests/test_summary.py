from __future__ import annotations

from decimal import Decimal

from eventlake.operators import summary
from tests.helpers import ITEM


def _silver_rows(spark, rows):
    schema = ("event_id string, event_type string, order_id string, customer_id string, quantity int, "
              "line_amount decimal(12,2), ingest_batch bigint")
    return spark.createDataFrame(rows, schema)


def test_items_of_an_order_add_up(spark):
    df = _silver_rows(spark, [
        ("k", ITEM, "ORD-77", "CUST-8", 4, Decimal("7.25"), 3), ("l", ITEM, "ORD-77", "CUST-8", 1, Decimal("0.99"), 3),
        ("m", ITEM, "ORD-78", "CUST-9", 6, Decimal("12.00"), 3), ("n", "order_shipped", "ORD-79", "CUST-9", None, None, 3),
    ])
    totals = summary.order_summary(df)
    assert {r.order_id: (r.customer_id, r.total_items, r.total_amount) for r in totals.collect()} == {
        "ORD-77": ("CUST-8", 5, Decimal("8.24")), "ORD-78": ("CUST-9", 6, Decimal("12.00")),
    }
    assert str(totals.schema["total_amount"].dataType) == "DecimalType(22,2)"


def test_null_amounts_skipped_and_all_null_gives_null(spark):
    df = _silver_rows(spark, [
        ("a", ITEM, "O1", "C", 1, None, 0), ("b", ITEM, "O1", "C", 2, Decimal("1.00"), 0),
        ("c", ITEM, "O2", "C", 4, None, 0),
    ])
    got = {r.order_id: (r.total_items, r.total_amount) for r in summary.order_summary(df).collect()}
    assert got == {"O1": (3, Decimal("1.00")), "O2": (4, None)}


def test_order_totals_customer_from_latest_batch(spark):
    df = _silver_rows(spark, [
        ("a", ITEM, "O1", "C-old", 1, Decimal("1.00"), 1),
        ("b", ITEM, "O1", "C-new", 1, Decimal("1.00"), 4),
        ("c", ITEM, "O1", "C-mid", 1, Decimal("1.00"), 2),
    ])
    row = summary.order_totals(df).first()
    assert (row.customer_id, row.total_items, row.total_amount) == ("C-new", 3, Decimal("3.00"))


def test_tag_batch_id_is_bigint(spark):
    df = summary.tag_batch_id(_silver_rows(spark, [("a", ITEM, "O1", "C", 1, None, 0)]), 7)
    assert df.schema["batch_id"].dataType.simpleString() == "bigint"
    assert df.first().batch_id == 7
