"""Mix sources to target weights by whole copies and Pareto order sampling.

Each source gets a target number of words. A source whose target is 2.4 times its
size takes every document twice and fills the rest, 0.4 of its words, with a random
sample: documents are ranked by the odds of a random number divided by the odds of
being included (Pareto order sampling) and the first ones that fit are taken. These
odds fall with the square root of a document's length: the mix then holds more different
documents, and a few very long ones cannot use up what a source may give.

Ranks are counted in fine bins first. Only the bin in which a source reaches its
target is sorted, so a source that holds most documents is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.common import count_words, read, saved

RANK_BINS = 1 << 16
LAST_PICKS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: float = 3) -> DataFrame:
    """One row per source: source, number, source_size, mean_size, target.

    Sources in code-point order, NULL last, weigh ``weights``, repeating. Together
    they get as many words as exist. No target exceeds ``most_repeats`` times the
    source's size; the excess goes to the others by weight. With the sources in the
    order in which they reach that limit, the level that shares out the rest is the
    first one that keeps the next source below its limit.
    """
    # One row per source: these windows see no documents.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    sources = sources.withColumn("number", F.row_number().over(by_name) - 1).withColumn("weight", weight)
    sources = sources.withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
    sources = sources.withColumn("reached", F.col("limit") / F.col("weight"))

    rising = Window.orderBy("reached", "number")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - (F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, 0)) - F.col("limit"))
    level = left / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", level)
    first = F.min(F.when(F.col("level") <= F.col("reached"), F.struct("reached", "number", "level"))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(first["level"] * F.col("weight"), F.col("limit")))
    return sources.select("source", "number", "source_size", "mean_size", target.alias("target"))


def _odds(p: Column) -> Column:
    return p / (1 - p)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: float = 3, seed: int = 1) -> DataFrame:
    """One row per row of docs: doc_id, source, size, source_size, target, copies, taken.

    ``size`` counts the words of the text (0 for NULL), ``copies`` says how often the
    mix holds the document, ``taken`` = copies x size. The same documents and seed give
    the same mix. What a source's sample leaves short of its target is filled with up to
    three documents of fitting size. NULL is a source of its own. Documents with no words
    are kept or left by the same draw and take nothing. Repeated rows are sampled as
    separate documents. Other columns of docs are ignored.
    """
    sizes = docs.select("doc_id", F.col("source").cast("string").alias("source"), count_words(F.col("text")).alias("size"))
    sizes = saved(sizes.withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    sources = saved(source_targets(sizes, weights, most_repeats), "mix-sources")

    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sources = sources.withColumn("whole", F.floor(ratio)).withColumn("share", ratio - F.floor(ratio))
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5) / float(1 << 52)
    inclusion = _odds(F.col("share")) * F.sqrt(F.col("mean_size") / F.greatest("size", F.lit(1)))
    rank = _odds(drawn) / inclusion
    ranked = sizes.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    ranked = ranked.withColumn("rank", F.when(F.col("share") > 0, rank))
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_BINS))
    ranked = saved(ranked, "mix-ranks")

    budget = F.col("share") * F.col("source_size")
    open_rows = ranked.where("share > 0")
    bins = open_rows.groupBy("number", "bin").agg(F.sum("size").alias("words"), F.any_value(budget).alias("budget"))
    upto = F.sum("words").over(Window.partitionBy("number").orderBy("bin"))
    bins = bins.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("words")).where("upto > budget and before <= budget")
    edge = bins.groupBy("number").agg(F.min(F.struct("bin", "before")).alias("edge"))
    edge = saved(edge.select("number", F.col("edge.bin").alias("edge_bin"), "edge.before"), "mix-edges")

    placed = ranked.join(edge, "number", "left")
    in_edge = placed.where("share > 0 and bin = edge_bin")
    running = F.sum("size").over(Window.partitionBy("number").orderBy("rank", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, 0))
    fitting = saved(in_edge.withColumn("upto", F.col("before") + running).where(F.col("upto") <= budget).select("row", "number", "upto"), "mix-fitting")

    # What is still missing goes to unused documents, each time the one whose size comes nearest to it.
    taken = fitting.select("row")
    reached = placed.where("share > 0 and edge_bin is not null").select("number", "before").distinct()
    reached = reached.join(fitting.groupBy("number").agg(F.max("upto").alias("upto")), "number", "left")
    reached = reached.select("number", F.coalesce("upto", "before").alias("upto"))
    for _ in range(LAST_PICKS):
        unused = placed.where("share > 0 and bin >= edge_bin").join(taken, "row", "left_anti").join(reached, "number")
        off = F.abs(F.col("size") - (budget - F.col("upto")))
        nearest = unused.where(off < F.abs(budget - F.col("upto"))).groupBy("number").agg(
            F.min(F.struct(off.alias("off"), "rank", "doc_id", "row", (F.col("upto") + F.col("size")).alias("upto"))).alias("best")
        )
        nearest = saved(nearest.select("number", "best.row", F.col("best.upto").alias("picked")), "mix-last-picks")
        taken = taken.union(nearest.select("row"))
        reached = reached.join(nearest, "number", "left").select("number", F.coalesce("picked", "upto").alias("upto"))
    extra = taken.withColumn("extra", F.lit(1))

    sampled = F.when((F.col("share") > 0) & (F.col("edge_bin").isNull() | (F.col("bin") < F.col("edge_bin"))), 1).otherwise(F.coalesce("extra", F.lit(0)))
    mixed = placed.join(extra, "row", "left").withColumn("copies", (F.col("whole") + sampled).cast("int"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each of ``documents`` a mix with weights 1, 2, 3 takes."""
    return mix_sources(read(spark, tables, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")
