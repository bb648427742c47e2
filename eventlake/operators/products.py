"""Products in Silver's item events: which are bought together, and how much each will sell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.timeparse import utc_day

# Orders with more products are not cut into pairs: these grow with the square of the products.
WIDE_ORDER = 50

# Weeks of average sales that each weekday starts with, so that few weeks cannot make a strong pattern.
PRIOR_WEEKS = 4
FORECAST_DAYS = 7


def _pairs(holdings: DataFrame) -> DataFrame:
    a, b = (holdings.select("order_id", F.col("product_id").alias(f"product_{side}")) for side in "ab")
    return a.join(b, "order_id").where("product_a < product_b")


def bought_together(items: DataFrame, wide_order: int = WIDE_ORDER) -> DataFrame:
    """Pairs of products that at least two orders hold: product_a, product_b, n_orders, n_orders_a, n_orders_b, lift.

    Pairs are listed from orders of up to ``wide_order`` products. Of the wider orders only
    those products can add a pair that two of them hold. All pairs so found are then
    counted in the wide orders too, so the result is the same for every ``wide_order``.
    """
    holdings = items.where("product_id <> ''").select("order_id", "product_id").distinct()
    wide_ids = holdings.groupBy("order_id").agg(F.count("*").alias("n")).where(F.col("n") > wide_order).select("order_id")
    wide = holdings.join(wide_ids, "order_id", "left_semi")
    repeated = wide.groupBy("product_id").agg(F.count("*").alias("n")).where("n > 1").select("product_id")

    narrow = _pairs(holdings.join(wide_ids, "order_id", "left_anti")).groupBy("product_a", "product_b").agg(F.count("*").alias("n"))
    found = narrow.select("product_a", "product_b").union(_pairs(wide.join(repeated, "product_id", "left_semi")).select("product_a", "product_b")).distinct()
    in_wide = found.join(wide.withColumnRenamed("product_id", "product_a"), "product_a").join(wide.withColumnRenamed("product_id", "product_b"), ["product_b", "order_id"])
    counts = narrow.union(in_wide.groupBy("product_a", "product_b").agg(F.count("*").alias("n")))
    pairs = counts.groupBy("product_a", "product_b").agg(F.sum("n").alias("n_orders")).where("n_orders > 1")

    holders = holdings.groupBy("product_id").agg(F.count("*").alias("n"))
    for side in "ab":
        pairs = pairs.join(holders.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"n_orders_{side}")), f"product_{side}")
    n_orders = holdings.agg(F.count_distinct("order_id")).first()[0]
    lift = F.col("n_orders").cast("double") * F.lit(float(n_orders)) / (F.col("n_orders_a").cast("double") * F.col("n_orders_b"))
    return pairs.select("product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b", lift.alias("lift"))


def forecast_demand(items: DataFrame) -> DataFrame:
    """Units that each product is expected to sell on each of the next seven days: product_id, forecast_date, expected_items.

    A product's mean daily units are drawn towards the mean of all products, the more so the
    less products differ beyond the noise of their days, and follow the weekdays of all
    sales. Days without sales count as 0, items without product or time do not count.
    """
    daily = items.select("product_id", utc_day(F.col("event_timestamp")).alias("day"), F.coalesce("quantity", F.lit(0)).alias("units"))
    daily = daily.where("product_id is not null and day is not null").groupBy("product_id", "day").agg(F.sum("units").cast("double").alias("units"))
    weekdays = daily.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("units").alias("units"), F.min("day").alias("first"), F.max("day").alias("last")).collect()  # at most seven rows
    if not weekdays:
        return daily.select("product_id", F.col("day").alias("forecast_date"), F.col("units").alias("expected_items"))
    first, last = min(w["first"] for w in weekdays), max(w["last"] for w in weekdays)
    n_days = (last - first).days + 1

    mean, squares = F.sum("units") / n_days, F.sum(F.col("units") * F.col("units")) / n_days
    products = daily.groupBy("product_id").agg(mean.alias("mean"), (squares - mean * mean).alias("noise"))
    overall, spread, noise = products.agg(F.avg("mean"), F.var_pop("mean"), F.avg("noise") / n_days).first()
    trust = max(0.0, 1 - noise / spread) if spread else 0.0

    per_day = sum(w["units"] for w in weekdays) / n_days
    sold = {w["weekday"]: w["units"] for w in weekdays}
    factors = []
    for weekday in range(7):
        seen = sum((first.weekday() + i) % 7 == weekday for i in range(n_days % 7)) + n_days // 7
        factors.append((sold.get(weekday, 0.0) / per_day + PRIOR_WEEKS) / (seen + PRIOR_WEEKS) if per_day else 1.0)
    ahead = F.sequence(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), FORECAST_DAYS))
    rows = products.select("product_id", "mean", F.explode(ahead).alias("forecast_date"))
    factor = F.element_at(F.array(*[F.lit(f) for f in factors]), F.weekday("forecast_date") + 1)
    expected = (F.lit(overall) + F.lit(trust) * (F.col("mean") - F.lit(overall))) * factor
    return rows.select("product_id", "forecast_date", F.greatest(expected, F.lit(0.0)).alias("expected_items"))
