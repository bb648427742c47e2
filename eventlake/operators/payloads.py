"""What the topic's messages really carry, whatever the event schema expects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.codec import json_object
from eventlake.schemas import EVENT_FIELDS

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _json_type(text: Column, value: Column, quoted: Column) -> Column:
    """Name of a JSON value's type, from its text and its variant.

    A message in which a nested object repeats a key has no variants; there the texts tell,
    and ``quoted`` says whether the value stands in quotes.
    """
    told = F.when(quoted, "STRING").when(text.startswith("{"), "OBJECT").when(text.startswith("["), "ARRAY")
    kind = F.coalesce(F.schema_of_variant(value), told, F.schema_of_variant(F.try_parse_json(text)), F.lit("STRING"))
    return (
        F.when(text.isNull(), "null")
        .when(kind.rlike("^(STRING|BOOLEAN|OBJECT|ARRAY)"), F.lower(F.regexp_extract(kind, "^[A-Z]+", 0)))
        .when(text.rlike("^-?[0-9]+$"), "integer")
        .otherwise("decimal")
    )


def payload_fields(messages: DataFrame) -> DataFrame:
    """Per top-level key and type of value: field, json_type, n_messages, first_seen, last_seen, is_expected.

    ``messages`` has value and timestamp. Event fields that a message lacks count as
    'missing'; the first of repeated keys counts; messages that are no JSON object are left out.
    """
    parsed = messages.select("timestamp", json_object(F.col("value")).alias("text")).where("text is not null")
    parsed = parsed.select(
        "timestamp",
        "text",
        F.from_json("text", "map<string,string>", _STRICT).alias("texts"),
        F.from_json("text", "map<string,variant>", _STRICT).alias("values"),
    ).where("texts is not null")
    keys = F.map_keys("texts")
    expected = F.array(*[F.lit(name) for name in EVENT_FIELDS])
    rows = parsed.select("*", F.posexplode(F.concat(keys, F.array_except(expected, keys))).alias("at", "field"))
    rows = rows.where(F.array_position(keys, F.col("field")).isin(F.col("at") + 1, F.lit(0)))
    quoted = F.rlike("text", F.concat(F.lit(r'"\Q'), "field", F.lit(r'\E"\s*:\s*"')))
    found = _json_type(F.get(F.map_values("texts"), F.col("at")), F.get(F.map_values("values"), F.col("at")), quoted)
    rows = rows.withColumn("json_type", F.when(F.col("at") >= F.size("texts"), "missing").otherwise(found))
    counts = rows.groupBy("field", "json_type").agg(
        F.count("*").alias("n_messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    return counts.withColumn("is_expected", F.col("field").isin(*EVENT_FIELDS))
