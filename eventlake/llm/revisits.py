"""Fill in web captures that only say "not modified".

A revisit record has headers but no content. It stands for the latest earlier full
response of the same canonical URL, found by an as-of join, if their validators agree.
The join is cut into periods: inside a period the captures of a URL are put in order,
and the last response of each period is carried into the later ones. A URL captured
very often is so spread over many tasks, and no content is moved before the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.common import saved

# Headers that a 304 response may update.
PERMITTED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
PERIOD_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """The URL without scheme, fragment, default port and closing slash, its host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^https?://|#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^([^/?]*)", 1))
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/+(?=\?|$)", "")
    return F.concat(F.regexp_replace(host, r"^www\.|:(?:80|443)$", ""), rest)


def plain_headers(headers: Column) -> Column:
    """Headers with names in lower case; the first one counts if a name repeats. Empty for NULL."""
    entries = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    return F.map_from_entries(F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == i + 1))


def merge_headers(response: Column, revisit: Column) -> Column:
    """The response's headers, updated by those that a revisit may change."""
    permitted = F.array(*[F.lit(h) for h in PERMITTED_HEADERS])
    updates = F.map_filter(revisit, lambda name, _: F.array_contains(permitted, name))
    return F.map_concat(F.map_filter(response, lambda name, _: ~F.map_contains_key(updates, name)), updates)


def _validators_agree() -> Column:
    """ETags decide if both sides have one (a weak one equals its strong form), else the dates of change."""
    def tag(column: str) -> Column:
        return F.regexp_replace(F.col(column), "^W/", "")

    tags = tag("etag") == tag("source.etag")
    return F.coalesce(tags, F.col("modified") == F.col("source.modified"), F.lit(True))


def resolve_revisits(captures: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """One row per revisit: capture_id, url, captured_at, outcome, source_id, status, headers, content.

    ``captures`` has capture_id, url, captured_at, kind ('response' or 'revisit'), status,
    headers and content. Rows with the same capture_id and kind are copies and count once. The outcome is 'resolved', 'changed' if the validators of
    revisit and response differ, or 'missing' if no response is earlier; only resolved
    revisits have source_id, status and content, the others keep their own headers. A
    revisit without validators is trusted. Of responses at the same time the largest
    capture_id counts. Revisits without url or time are missing; captures of other kinds
    and other columns are ignored.
    """
    headers = plain_headers(F.col("headers"))
    rows = captures.where("kind in ('response', 'revisit')").select(
        "capture_id", "url", canonical_url(F.col("url")).alias("page"), "captured_at", (F.col("kind") == "response").alias("full"),
        headers.alias("headers"),
    )
    rows = rows.withColumn("etag", F.col("headers")["etag"]).withColumn("modified", F.col("headers")["last-modified"])
    rows = rows.withColumn("period", F.floor(F.unix_timestamp("captured_at") / period_seconds))
    usable = rows.where("page is not null and captured_at is not null").drop("url", "headers")
    source = F.when(F.col("full"), F.struct("captured_at", "capture_id", "etag", "modified"))

    lasts = usable.groupBy("page", "period").agg(F.max(source).alias("last"))
    earlier = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select("page", "period", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    # At equal times revisits come first: a response must be earlier.
    before = Window.partitionBy("page", "period").orderBy("captured_at", "full", "capture_id").rowsBetween(Window.unboundedPreceding, -1)
    within = usable.withColumn("within", F.last(source, ignorenulls=True).over(before)).where("not full")
    matched = within.join(carried, ["page", "period"]).withColumn("source", F.coalesce("within", "carried"))
    outcome = F.when(F.col("source").isNull(), "missing").when(_validators_agree(), "resolved").otherwise("changed")
    matched = saved(matched.select("capture_id", outcome.alias("outcome"), F.when(outcome == "resolved", F.col("source.capture_id")).alias("source_id")).dropDuplicates(["capture_id"]), "revisit-matches")

    revisits = rows.where("not full").dropDuplicates(["capture_id"]).select("capture_id", "url", "captured_at", F.col("headers").alias("own")).join(matched, "capture_id", "left")
    responses = captures.where("kind = 'response'").dropDuplicates(["capture_id"]).select(F.col("capture_id").alias("source_id"), "status", headers.alias("theirs"), "content")
    merged = F.when(F.col("theirs").isNotNull(), merge_headers(F.col("theirs"), F.col("own"))).otherwise(F.col("own"))
    return revisits.join(responses, "source_id", "left").select(
        "capture_id", "url", "captured_at", F.coalesce("outcome", F.lit("missing")).alias("outcome"), "source_id", "status", merged.alias("headers"), "content"
    )
