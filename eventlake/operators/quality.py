"""Declarative quality rules and a null-safe split into valid and invalid events.

Each rule is a boolean column that is never NULL, so every row lands on
exactly one side of the split: a row whose plain comparison would be unknown
(for example a NULL event type) counts as a failure and is quarantined, never
silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.schemas import EVENT_TYPES, ITEM_EVENT


@dataclass(frozen=True)
class Rule:
    """A named quality rule; ``check`` is true for rows that pass and is never NULL."""

    name: str
    flag: str
    check: Column


def required_fields_ok() -> Column:
    """event_id, order_id, customer_id and event_timestamp are present (empty text counts)."""
    return (
        F.col("event_id").isNotNull()
        & F.col("order_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("event_timestamp").isNotNull()
    )


def event_type_ok() -> Column:
    """event_type is exactly one of the five order event types; NULL fails."""
    return F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))


def item_fields_ok() -> Column:
    """For item events: product present, quantity and unit price present and positive.

    Other event types, including NULL or unknown ones, pass: the rule does not apply.
    """
    is_item = F.col("event_type").eqNullSafe(F.lit(ITEM_EVENT))
    fields = (
        F.col("product_id").isNotNull()
        & F.coalesce(F.col("quantity") > 0, F.lit(False))
        & F.coalesce(F.col("unit_price") > 0, F.lit(False))
    )
    return F.when(is_item, fields).otherwise(F.lit(True))


def default_rules() -> tuple[Rule, ...]:
    """The order-event rules, in reporting order."""
    return (
        Rule("required_fields", "required_ok", required_fields_ok()),
        Rule("event_type_allowed", "type_ok", event_type_ok()),
        Rule("item_fields", "item_ok", item_fields_ok()),
    )


def all_pass(rules: tuple[Rule, ...] | None = None) -> Column:
    """True when every rule holds; never NULL."""
    rules = rules or default_rules()
    cond = rules[0].check
    for rule in rules[1:]:
        cond = cond & rule.check
    return cond


def with_rule_flag(df: DataFrame, rule: Rule) -> DataFrame:
    """Append one rule's boolean flag column."""
    return df.withColumn(rule.flag, rule.check)


def valid_events(df: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """Rows that pass every rule, unchanged; nothing is deduplicated."""
    return df.filter(all_pass(rules))


def invalid_events(df: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """Rows that fail at least one rule, unchanged: exactly the complement of ``valid_events``."""
    return df.filter(~all_pass(rules))


def failed_rule_names(rules: tuple[Rule, ...] | None = None) -> Column:
    """Array of the names of the rules a row fails, in rule order."""
    rules = rules or default_rules()
    return F.array_compact(F.array(*[F.when(~r.check, F.lit(r.name)) for r in rules]))


def quarantine_with_reasons(df: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """Invalid rows plus ``failed_rules``, the names of every rule each one fails."""
    return invalid_events(df, rules).withColumn("failed_rules", failed_rule_names(rules))


def quality_report(
    df: DataFrame, batch_col: str = "ingest_batch", rules: tuple[Rule, ...] | None = None
) -> DataFrame:
    """Per batch: rows, valid and invalid rows, and the failures of each rule.

    A single aggregation with map-side partial sums, so even a batch holding
    most of the rows only ships one partial row per task to the shuffle.
    """
    rules = rules or default_rules()
    ok = all_pass(rules)
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(ok).alias("n_valid"),
        F.count_if(~ok).alias("n_invalid"),
    ]
    aggs += [F.count_if(~r.check).alias(f"n_{r.flag.removesuffix('_ok')}_failed") for r in rules]
    return df.groupBy(batch_col).agg(*aggs)
