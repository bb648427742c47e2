"""Find benchmark items inside documents.

An item is looked for in windows of its own length. Windows lie around the item's rarest
shingles: it has one more of them than a similar window can lack, so each similar window
holds one, while a phrase that many items share places no window. SimHash fingerprints
of windows and items are cut into one more block than the search radius. Two fingerprints
within the radius agree in a block, so blocks find all pairs within it, which are
then compared exactly, each shingle weighted by how often it occurs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.common import read, saved

SHINGLE_WORDS = 5
SIMILARITY = 0.8
FINGERPRINT_BITS = 64
# Fingerprints of texts with a similarity of 0.8 differ in 10 bits on average, with a deviation of 3.
RADIUS = 24


def plain_words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, and not again for each element of a lambda inside."""
    return F.transform(F.array(value), use)[0]


def shingles(words: Column) -> Column:
    """Hashes of all runs of five words, in order; none if there are fewer words."""
    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - (SHINGLE_WORDS - 1))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))
        return F.when(F.size(words) >= SHINGLE_WORDS, hashes).otherwise(F.array().cast("array<bigint>"))

    return _once(words, runs)


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two lists of shingles, counting repetitions."""
    def times(hashes: Column, wanted: Column) -> Column:
        return F.size(F.filter(hashes, lambda h: h == wanted))

    common = F.aggregate(F.array_distinct(F.array_intersect(a, b)), F.lit(0), lambda n, h: n + F.least(times(a, h), times(b, h)))
    return common / (F.size(a) + F.size(b) - common)


def simhash(shingle: Column) -> Column:
    """Aggregate: 64-bit SimHash, in which a bit is set if more than half of the shingles have it set."""
    ones = [F.sum(F.getbit(shingle, F.lit(bit)).cast("long")) for bit in range(FINGERPRINT_BITS)]
    values = [F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(FINGERPRINT_BITS)]
    return reduce(Column.bitwiseOR, [F.when(n * 2 > F.count(shingle), value).otherwise(F.lit(0)) for n, value in zip(ones, values, strict=True)])


def hamming_blocks(fingerprint: Column, radius: int = RADIUS) -> Column:
    """radius + 1 numbers, each standing for a block of the fingerprint and its bits."""
    edges = [FINGERPRINT_BITS * i // (radius + 1) for i in range(radius + 2)]
    blocks = zip(edges, edges[1:], strict=False)
    return F.array(*[F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << high - low) - 1)) * FINGERPRINT_BITS + low for low, high in blocks])


def rarest_shingles(items: DataFrame, similarity: float) -> DataFrame:
    """(kind, n_words, shingle): of each item one shingle more than a window of that similarity can lack."""
    share = (1 - similarity) / (1 + similarity)
    places = items.select("kind", "n_words", F.posexplode("of_item").alias("offset", "shingle"))
    holders = places.groupBy("shingle").agg(F.count_distinct("kind").alias("holders"))
    by_rarity = Window.partitionBy("kind").orderBy("holders", "shingle", "offset")
    ranked = places.join(holders, "shingle").withColumn("rank", F.row_number().over(by_rarity))
    may_lack = F.floor((F.col("n_words") - (SHINGLE_WORDS - 1)) * share + 1e-9)
    return ranked.where(F.col("rank") <= may_lack + 1).select("kind", "n_words", "shingle").distinct()


def placed_shingles(texts: DataFrame) -> DataFrame:
    """(doc_id, at, shingle): each run of five words, with the hash that ``shingles`` gives it.

    One row for each run, so that Spark compiles the hashing, which it does not do inside a lambda.
    """
    words = texts.select("doc_id", plain_words(F.col("text")).alias("words"))
    last = F.size("words") - SHINGLE_WORDS
    starts = words.select("*", F.explode(F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).alias("at")).where(F.col("at") <= last)
    return starts.select("doc_id", "at", F.xxhash64(*[F.get("words", F.col("at") + i) for i in range(SHINGLE_WORDS)]).alias("shingle"))


def _windows(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Windows of an item's length that hold one of its anchors: window, doc_id, start, n_words, anchors, of_window."""
    lengths = anchors.groupBy("shingle").agg(F.collect_set("n_words").alias("lengths"))
    found = placed_shingles(texts).join(lengths, "shingle").withColumn("n_words", F.explode("lengths"))
    spots = found.groupBy("doc_id", "n_words").agg(F.collect_set("at").alias("spots"), F.collect_set("shingle").alias("anchors"))
    # Gathered by document, so that a text is cut into shingles once for all of its windows.
    by_doc = saved(spots.groupBy("doc_id").agg(F.collect_list(F.struct("n_words", "spots", "anchors")).alias("lengths")), "benchmark-spots")

    cut = texts.join(by_doc, "doc_id").select("doc_id", "lengths", shingles(plain_words(F.col("text"))).alias("of_text"))
    cut = cut.select("doc_id", "of_text", F.inline("lengths")).withColumn("size", F.col("n_words") - (SHINGLE_WORDS - 1))
    last = F.size("of_text") - F.col("size")
    cut = cut.where(last >= 0)

    def around(spot: Column) -> Column:
        first = F.least(F.greatest(spot - F.col("size") + 1, F.lit(0)), last)
        return F.sequence(first, F.greatest(first, F.least(spot, last)))

    cut = cut.withColumn("start", F.explode(F.array_distinct(F.flatten(F.transform("spots", around)))))
    cut = cut.withColumn("of_window", F.slice("of_text", F.col("start") + 1, F.col("size")))
    cut = cut.select("doc_id", "start", "n_words", F.array_intersect("of_window", "anchors").alias("anchors"), "of_window")
    return saved(cut.where(F.size("anchors") > 0).withColumn("window", F.monotonically_increasing_id()), "benchmark-windows")


def find_benchmark_items(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each document and item found in it: doc_id, item_id, start, n_words, similarity.

    ``start`` is the word at which the most similar window begins (the first one in a tie),
    ``n_words`` the item's length. Words are runs of letters and digits, without regard to
    case. Items of fewer than five words are too common to be evidence and are not looked
    for; NULL and empty texts hold nothing, and neither do texts shorter than the item.
    Repeated documents or items give one row. Rows without doc_id or item_id are left out.
    Other columns are ignored.
    """
    items = items.where("item_id is not null").select("item_id", plain_words(F.col("text")).alias("words"))
    items = items.where(F.size("words") >= SHINGLE_WORDS).select("item_id", F.size("words").alias("n_words"), shingles(F.col("words")).alias("of_item"))
    # Items with equal words are one kind.
    members = saved(items.distinct().withColumn("kind", F.min("item_id").over(Window.partitionBy("of_item"))), "benchmark-members")
    kinds = members.select("kind", "n_words", "of_item").distinct()
    anchors = saved(rarest_shingles(kinds, similarity), "benchmark-anchors")
    windows = _windows(docs.where("doc_id is not null and text is not null").select("doc_id", "text"), anchors)

    prints = windows.select("window", F.explode("of_window").alias("shingle")).groupBy("window").agg(simhash(F.col("shingle")).alias("window_print"))
    item_prints = kinds.select("kind", F.explode("of_item").alias("shingle")).groupBy("kind").agg(simhash(F.col("shingle")).alias("item_print"))
    in_windows = windows.select("window", "n_words", F.explode("anchors").alias("shingle")).join(prints, "window")
    in_windows = in_windows.withColumn("block", F.explode(hamming_blocks(F.col("window_print"))))
    in_items = anchors.join(item_prints, "kind").withColumn("block", F.explode(hamming_blocks(F.col("item_print"))))
    near = F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    pairs = in_windows.join(in_items, ["shingle", "n_words", "block"]).where(near).select("window", "kind").distinct()

    candidates = pairs.join(windows, "window").join(kinds.select("kind", "of_item"), "kind")
    scored = candidates.withColumn("similarity", weighted_similarity(F.col("of_window"), F.col("of_item")))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("minus"), "n_words")).alias("best")
    leaks = scored.where(F.col("similarity") >= similarity).groupBy("doc_id", "kind").agg(best)
    leaks = leaks.join(members.select("kind", "item_id").distinct(), "kind")
    # An item_id that stands for several texts counts by the most similar one.
    leaks = leaks.groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
    return leaks.select("doc_id", "item_id", (-F.col("best.minus")).alias("start"), "best.n_words", "best.similarity")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return find_benchmark_items(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
