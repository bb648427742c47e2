"""Backfill order events from order, line and part tables.

Each order yields four lifecycle events (created, paid, shipped, delivered)
and each order line one item event. The result has the event schema, so it
can be validated and summarised like live traffic, or published to the topic
to replay history through the streaming stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from eventlake.schemas import EVENT_FIELDS, ITEM_EVENT, PRICE_TYPE

# Lifecycle steps and the UTC time of day each is stamped with on the order
# date; item events are stamped between creation and payment.
LIFECYCLE = (
    ("order_created", "00:00:00"),
    ("payment_completed", "02:00:00"),
    ("order_shipped", "03:00:00"),
    ("order_delivered", "04:00:00"),
)
ITEM_TIME = "01:00:00"


# Day used for orders without an order date, so their events stay valid.
UNKNOWN_DAY = "1970-01-01"


def _day(ts_col: str):
    """The order's calendar date as YYYY-MM-DD, independent of the session time zone."""
    return F.coalesce(F.to_date(F.col(ts_col)).cast("string"), F.lit(UNKNOWN_DAY))


def _iso(day, time_of_day: str):
    return F.concat(day, F.lit(f"T{time_of_day}Z"))


def _prefixed(prefix: str, key: str):
    return F.concat(F.lit(prefix), F.col(key).cast("string"))


def _row_position(df: DataFrame) -> list:
    """Columns that tell rows apart: file and row index for a file scan.

    Other inputs fall back to ``monotonically_increasing_id``, which is
    stable as long as the input's partitioning is.
    """
    try:
        df.select("_metadata.file_path", "_metadata.row_index").schema
    except AnalysisException:
        return [F.lit(0).cast("bigint").alias("_file"), F.monotonically_increasing_id().alias("_row")]
    return [
        F.xxhash64(F.col("_metadata.file_path")).alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    ]


def item_events(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """One item event per line with a matching order and part, repeated lines included.

    Event ids combine the order key and line number with the line's file and
    row position (``_metadata``), so repeated lines get distinct, stable ids
    without a shuffle. Both joins are on unique keys of the smaller tables.
    """
    lines = lineitem.select("l_orderkey", "l_partkey", "l_linenumber", "l_quantity", *_row_position(lineitem))
    o = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    p = part.select("p_partkey", "p_retailprice")
    joined = lines.join(o, lines.l_orderkey == o.o_orderkey).join(p, lines.l_partkey == p.p_partkey)
    return joined.select(
        F.concat_ws(
            "-",
            F.lit("I"),
            F.col("l_orderkey").cast("string"),
            F.col("l_linenumber").cast("string"),
            F.hex(F.col("_file")),
            F.col("_row").cast("string"),
        ).alias("event_id"),
        F.lit(ITEM_EVENT).alias("event_type"),
        _prefixed("ORD-", "o_orderkey").alias("order_id"),
        _prefixed("CUST-", "o_custkey").alias("customer_id"),
        _prefixed("PROD-", "l_partkey").alias("product_id"),
        F.col("l_quantity").try_cast("int").alias("quantity"),
        F.col("p_retailprice").try_cast(PRICE_TYPE).alias("unit_price"),
        _iso(_day("o_orderdate"), ITEM_TIME).alias("event_timestamp"),
    )


def lifecycle_events(orders: DataFrame) -> DataFrame:
    """Four lifecycle events per order, including orders without lines; product fields NULL."""
    steps = F.array(
        *[F.struct(F.lit(i).alias("step"), F.lit(t).alias("event_type"), F.lit(h).alias("at"))
          for i, (t, h) in enumerate(LIFECYCLE)]
    )
    o = orders.select("o_orderkey", "o_custkey", "o_orderdate").withColumn("s", F.explode(steps))
    return o.select(
        F.concat_ws("-", F.lit("L"), F.col("o_orderkey").cast("string"), F.col("s.step").cast("string")).alias(
            "event_id"
        ),
        F.col("s.event_type").alias("event_type"),
        _prefixed("ORD-", "o_orderkey").alias("order_id"),
        _prefixed("CUST-", "o_custkey").alias("customer_id"),
        F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast(PRICE_TYPE).alias("unit_price"),
        F.concat(_day("o_orderdate"), F.lit("T"), F.col("s.at"), F.lit("Z")).alias("event_timestamp"),
    )


def orders_to_events(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """All backfilled events: lifecycle and item events in the event schema."""
    return (
        lifecycle_events(orders)
        .unionByName(item_events(orders, lineitem, part))
        .select(*EVENT_FIELDS)
    )
