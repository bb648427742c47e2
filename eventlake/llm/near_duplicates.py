"""Near-duplicate documents by MinHash with one permutation.

Method: the distinct word shingles of a document are hashed once and dealt into
bins; the smallest hash of each bin is the signature (one-permutation hashing),
and empty bins copy a full bin chosen by a fixed random order (optimal
densification). Eight bins form a band; documents with an equal band share a
bucket. Documents with the same set of shingles are one node from the start.

Inside a bucket, documents are compared with one hub only: the member that
shares most buckets with others, which is the original when copies differ from
it in different places. What a star can miss is found afterwards, for hubs with
members outside their component: two members of which one is not linked to the hub
can only be similar if they share a good part of their differences from the hub.
An index of these differences, rarest first, gives the few pairs left to compare.
Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.common import list_array, mix, read, saved, slices, word_hashes
from eventlake.llm.graph import connected_components

# 50 bands of 8 bins find a pair of similarity 0.8 with probability 0.9999.
BANDS, BINS_PER_BAND = 50, 8
BINS = BANDS * BINS_PER_BAND
FEW_TURNS = 16
NO_SHINGLE = np.uint64(2**64 - 1)


def shingle_sets(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words, one after another, and how many each has.

    A text with fewer words has its whole sequence as its only run.
    """
    hashes, n_words = word_hashes(texts)
    ends = np.cumsum(n_words)
    owner = np.repeat(np.arange(len(texts)), n_words)
    runs = hashes
    for i in range(1, size):
        following = np.append(hashes[i:], np.zeros(min(i, len(hashes)), np.uint64))
        within = np.arange(len(hashes)) + i < ends[owner]
        runs = np.where(within, mix(runs) + following, runs)
    runs = mix(runs)
    last = np.maximum(ends - size, ends - n_words)  # where the last full run of a text starts
    runs[np.arange(len(runs)) > last[owner]] = NO_SHINGLE
    for start, end in zip(ends - n_words, ends, strict=True):
        runs[start:end].sort()
    new = runs != NO_SHINGLE
    new[1:] &= (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return runs[new], np.bincount(owner[new], minlength=len(texts))


@lru_cache(1)
def _lending_order() -> tuple[np.ndarray, np.ndarray]:
    """For each bin, the fixed random order in which it asks other bins, and each bin's place in it."""
    order = np.random.default_rng(20_170_806).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
    return order, np.argsort(order, axis=1).astype(np.uint16)


def signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each set the smallest hash of each bin, empty bins copied from full ones. No set may be empty."""
    owner = np.repeat(np.arange(len(counts)), counts)
    place = owner * BINS + ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    lowest, full = np.zeros(len(counts) * BINS, np.uint64), np.zeros(len(counts) * BINS, bool)
    lowest[place[first]] = shingles[first]
    full[place[first]] = True
    order, rank = _lending_order()
    empty = np.flatnonzero(~full)
    for turn in range(FEW_TURNS):
        lender = empty - empty % BINS + order[empty % BINS, turn]
        found = full[lender]
        lowest[empty[found]] = lowest[lender[found]]
        empty = empty[~found]
    # Sets with few full bins: look up which of them comes first in the bin's order.
    lowest, full = lowest.reshape(-1, BINS), full.reshape(-1, BINS)
    for row in np.unique(empty // BINS):
        wanted, filled = empty[empty // BINS == row] % BINS, np.flatnonzero(full[row])
        lowest[row, wanted] = lowest[row, filled[rank[np.ix_(wanted, filled)].argmin(axis=1)]]
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each set and band."""
    bands = lowest.reshape(-1, BANDS, BINS_PER_BAND)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for i in range(BINS_PER_BAND):
        keys = mix(keys + bands[:, :, i])
    return keys.view(np.int64)


def _features(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            shingles, counts = shingle_sets(part.column(1).to_pylist(), size)
            raw, ends = shingles.tobytes(), np.cumsum(counts) * 8
            keys = [xxhash.xxh3_128_digest(raw[end - 8 * n : end]) if n else None for n, end in zip(counts, ends, strict=True)]
            bands = band_keys(signatures(shingles, counts[counts > 0]))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts), pa.array(keys, pa.binary()), list_array(bands.ravel(), BANDS * (counts > 0))],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            shingles, counts = shingle_sets(part.column(1).to_pylist(), size)
            yield pa.RecordBatch.from_arrays([part.column(0), list_array(shingles.view(np.int64), counts)], ["node", "shingles"])

    return docs.mapInArrow(run, "node long, shingles array<long>")


def _sizes_allow(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    sized = pairs.join(a, "a").join(b, "b").select("a", "b", (F.size("of_a") + F.size("of_b")).alias("sum"), common.alias("common"))
    return sized.where(F.col("common") * 100 >= (F.col("sum") - F.col("common")) * percent).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of docs: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of distinct word shingles have a
    Jaccard similarity of at least ``percent`` / 100. ``component_id`` is the
    smallest doc_id reachable over links, ``kept`` marks it.

    A text shorter than a shingle is one shingle. NULL, empty and blank texts have
    no shingles and are linked with nothing. Repeated doc_ids count as one document
    and give one row each, all with the component of their texts. Rows without a
    doc_id are left out. Other columns of docs are ignored.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = saved(_features(docs, shingle_words), "near-duplicate-features")
    classes = features.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.any_value("n_shingles").alias("n"), F.any_value("bands").alias("bands")
    )
    classes = saved(classes, "near-duplicate-classes")
    members = classes.select("node", "n", F.explode("bands").alias("bucket"))
    crowds = saved(members.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1"), "near-duplicate-crowds")
    shared = saved(members.join(crowds, "bucket"), "near-duplicate-buckets")
    company = shared.groupBy("node").agg(F.sum("crowd").alias("company"))

    wanted = company.select(F.col("node").alias("doc_id"))
    texts = docs.join(wanted, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
    sets = saved(_full_sets(texts, shingle_words), "near-duplicate-sets")

    hubs = shared.join(company, "node").groupBy("bucket").agg(
        F.max(F.struct("company", (-F.col("node")).alias("minus"), "n")).alias("hub")
    )
    hubs = saved(hubs.select("bucket", (-F.col("hub.minus")).alias("hub"), F.col("hub.n").alias("hub_n")), "near-duplicate-hubs")
    stars = shared.join(hubs, "bucket").where("node <> hub").select("node", "n", "hub", "hub_n").distinct()
    stars = saved(stars, "near-duplicate-stars")
    sized = stars.where(_sizes_allow(F.col("n"), F.col("hub_n"), percent))
    sized = sized.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    links = saved(_confirmed(sized, sets, percent), "near-duplicate-links")
    rest = saved(_confirmed(_pairs_between_components(stars, links, sets, percent), sets, percent), "near-duplicate-rest")

    # Documents of one class are linked by definition; so are repeated ids with different texts.
    same = features.join(classes.select("set_key", "node"), "set_key").where("doc_id <> node").select(
        F.col("doc_id").alias("a"), F.col("node").alias("b")
    )
    components = connected_components(links.union(rest).union(same))
    found = features.select("doc_id", "n_shingles").join(components, F.col("doc_id") == F.col("node"), "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def _differences(stars: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """For hubs with members outside their component, each member's shingles that only it or only the hub has.

    One row per shingle, with ``n_apart``, the number of them that the member has.
    """
    components = saved(connected_components(links), "near-duplicate-components")
    of_hubs = components.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    placed = stars.join(components, "node", "left").join(of_hubs, "hub", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    placed = placed.withColumn("outside", F.col("component") != F.coalesce("hub_component", "hub")).drop("hub_component")
    placed = saved(placed, "near-duplicate-placed")
    unsettled = placed.where("outside").select("hub").distinct()
    members = placed.join(unsettled, "hub", "left_semi").join(sets, "node")
    both = members.join(sets.select(F.col("node").alias("hub"), F.col("shingles").alias("of_hub")), "hub")
    apart = F.concat(F.array_except("shingles", "of_hub"), F.array_except("of_hub", "shingles"))
    both = both.select("hub", "hub_n", "node", "n", "component", "outside", apart.alias("apart"))
    return both.withColumn("n_apart", F.size("apart")).withColumn("shingle", F.explode("apart")).drop("apart")


def _pairs_between_components(stars: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of one hub that may be similar though the links so far leave them in different components.

    With c = (100 - percent) / (100 + percent), sets of n and m shingles are similar if
    they differ in at most c * (n + m). They differ in what each differs from the hub, less
    twice what these differences share; so similar sets share at least half of the sum of
    their differences less c * (n + m). ``left`` counts a member's differences from one
    on, in an order that all members have in common: the first that two members share
    can only be followed by enough others if both have as many left.
    """
    apart = saved(_differences(stars, links, sets), "near-duplicate-differences")
    # A difference that no member outside the hub's component shares with another member links nothing.
    uses = apart.groupBy("hub", "shingle").agg(F.count("*").alias("uses"), F.count_if("outside").alias("outsiders"))
    apart = apart.join(uses.where("uses > 1 and outsiders > 0").drop("outsiders"), ["hub", "shingle"])
    backwards = Window.partitionBy("hub", "node").orderBy(F.desc("uses"), "shingle")
    apart = apart.withColumn("left", F.row_number().over(backwards))
    more, less = 100 + percent, 100 - percent
    # The least that a member shares with any similar one: members inside are similar only to ones outside.
    least_inside = F.col("n_apart") * more + (F.col("hub_n") - F.col("n")) * less
    least_outside = F.col("n_apart") * more - (F.col("hub_n") + F.col("n")) * less
    apart = apart.where(F.col("left") * 2 * more >= F.when(F.col("outside"), least_outside).otherwise(least_inside))
    apart = saved(apart, "near-duplicate-index")
    x, y = apart.where("outside").alias("x"), apart.alias("y")
    once = ~F.col("y.outside") | (F.col("x.node") < F.col("y.node"))
    needed = (F.col("x.n_apart") + F.col("y.n_apart")) * more - (F.col("x.n") + F.col("y.n")) * less
    enough = F.least("x.left", "y.left") * 2 * more >= needed
    same = (F.col("x.hub") == F.col("y.hub")) & (F.col("x.shingle") == F.col("y.shingle"))
    pairs = x.join(y, same & (F.col("x.component") != F.col("y.component")) & once & enough)
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate ``documents`` on shingles of two words."""
    return near_duplicates(read(spark, tables, "documents"), shingle_words=2)
