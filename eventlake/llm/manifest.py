"""Merkle manifest of a dataset: one root digest, and for each document the proof that it belongs to it.

Documents are leaves. The leaves of a source form a tree, and the roots of the sources
form the top tree. A node is the digest of up to three nodes below it, in order.

Proofs are gathered by pointer jumping. At first every node knows its siblings and points
to its parent. A round joins the nodes to the ones they point to, appends what those know
and takes over their pointer, so the distance doubles: 16 levels take four rounds. Only
nodes at multiples of the distance are still pointed to, so that side of the join shrinks
faster than the distance grows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.common import read, saved

ARITY = 3
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def _field(value: Column) -> Column:
    """A value as its number of UTF-8 bytes, a colon and its text; ``-`` for NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document's columns, in hex; ``changed`` replaces some of them."""
    return F.sha2(F.concat(*[_field(changed.get(name, F.col(name))) for name in LEAF_COLUMNS]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _joined(run: Column) -> Column:
    """The digests of a run one after the other, as bytes."""
    return F.aggregate(run, F.lit(b""), lambda before, node: F.concat(before, node["digest"]))


def with_positions(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with ``position``, counted from 0 in each ``tree`` in the given order.

    Rows are dealt by range, so a tree with most of the rows is spread over many tasks.
    Each task numbers its own rows; where it starts follows from the totals of the tasks,
    one row for each task and tree.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = saved(dealt.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)), "manifest-order")
    parts = dealt.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part")) - F.col("n")
    starts = parts.select("tree", "part", (before - F.col("first")).alias("shift"))
    return dealt.join(starts, ["tree", "part"]).withColumn("position", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _jump(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Append to each node's path that of the node it points to, and point where that one does.

    Nodes that point to the root stay as they are.
    """
    above = above.select("tree", F.col("level").alias("up_level"), F.col("position").alias("up"), F.struct("path", "up_level", "up").alias("next"))
    farther = F.concat("path", F.coalesce(F.col("next.path"), F.array().cast(nodes.schema["path"].dataType)))
    return nodes.join(above, ["tree", "up_level", "up"], "left").withColumns({
        "path": farther, "up_level": F.coalesce("next.up_level", "up_level"), "up": F.coalesce("next.up", "up"),
    }).drop("next")


def merkle_proofs(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of leaves with their proof, ``path``, and the ``root`` of each ``tree``.

    ``leaves`` has tree (not NULL), position (from 0 without gaps in each tree) and digest
    (bytes); its other columns stay and must not be named like those used here. ``path``
    has an entry for each level, from the leaf upwards, with the digests of the siblings on
    the ``left`` and on the ``right``. A tree's only leaf is its own root, its path is empty.
    """
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("n"))
    largest, height = sizes.agg(F.max("n")).first()[0] or 0, 0
    while ARITY**height < largest:
        height += 1
    levels = sum((F.when(F.col("n") > ARITY**level, 1).otherwise(0) for level in range(height)), F.lit(0))
    sizes = saved(sizes.select("tree", levels.alias("height")), "manifest-trees")

    nodes, runs, roots = leaves.select("tree", "position", "digest").join(sizes, "tree"), [], []
    for level in range(height + 1):
        roots.append(nodes.where(F.col("height") == level).select("tree", F.col("digest").alias("root")))
        if level < height:
            run = F.array_sort(F.collect_list(F.struct("position", "digest")))  # three nodes at most
            parent = F.floor(F.col("position") / ARITY).alias("up")
            grouped = nodes.where(F.col("height") > level).groupBy("tree", "height", parent).agg(run.alias("run"))
            runs.append(saved(grouped.withColumn("level", F.lit(level)), "manifest-runs"))
            nodes = runs[-1].select("tree", "height", F.col("up").alias("position"), F.unhex(F.sha2(_hex(_joined(F.col("run"))), 256)).alias("digest"))
    tree_roots = saved(reduce(DataFrame.union, roots), "manifest-roots")
    found = leaves.withColumn("up", F.floor(F.col("position") / ARITY)).withColumn("up_level", F.lit(1))
    no_path = F.array().cast("array<struct<left:binary,right:binary>>")
    if not runs:
        return found.withColumn("path", no_path).drop("up", "up_level"), tree_roots

    def siblings(keep) -> Column:
        return _joined(F.filter("run", keep))

    path = F.array(F.struct(
        siblings(lambda node: node["position"] < F.col("position")).alias("left"),
        siblings(lambda node: node["position"] > F.col("position")).alias("right"),
    )).alias("path")
    found = found.join(runs[0].select("tree", "up", "run"), ["tree", "up"], "left")
    found = found.withColumn("path", F.when(F.col("run").isNull(), no_path).otherwise(path)).drop("run")
    if height > 1:
        above = reduce(DataFrame.union, runs[1:]).withColumn("position", F.explode(F.col("run.position")))
        above = saved(above.select("tree", "level", "position", "up", (F.col("level") + 1).alias("up_level"), path), "manifest-nodes")
        distance = 1
        while distance < height:
            found = _jump(found, above)
            distance *= 2
            if distance < height:
                above = saved(_jump(above.where(F.col("level") % distance == 0), above), "manifest-nodes")
    return found.drop("up", "up_level"), tree_roots


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest (hex) and its proof lead to."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(_hex(level["left"]), digest, _hex(level["right"])), 256))


def build_manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """One row per row of docs: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``leaf`` is the digest of doc_id, source, lang, n_chars and text, ``subroot`` that of the
    source and ``root`` that of the dataset; ``proof_sha256`` is the digest of the proof's
    siblings. ``received`` is the text to verify, by default the document's own: its leaf and the
    proof give ``folded_root``, and the document is ``verified`` if that is the root.

    NULLs are values of their own and come first, also as a source; a NULL doc_id is
    ordered before all others. Repeated rows and rows with the same doc_id are leaves of
    their own, ordered by their digest. An empty table gives no rows. Columns other than
    the five named ones are ignored.
    """
    received = F.col("text") if received is None else received
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaf, seen = leaf_digest(), leaf_digest(text=received)
    leaves = docs.select(tree.alias("tree"), "doc_id", F.unhex(leaf).alias("digest"), F.when(received.eqNullSafe(F.col("text")), None).otherwise(F.unhex(seen)).alias("seen"))
    found, subroots = merkle_proofs(with_positions(saved(leaves, "manifest-leaves"), "doc_id", "digest"))

    top = with_positions(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")), "name")
    top, root = merkle_proofs(top)
    top = top.join(root, "tree").select(F.col("name").alias("tree"), F.col("digest").alias("root"), F.col("path").alias("top_path"), F.col("root").alias("top_root"))
    top = saved(top, "manifest-top")
    whole = found.join(top, "tree").withColumn("path", F.concat("path", "top_path"))
    siblings = F.array_join(F.transform("path", lambda level: F.concat(_hex(level["left"]), _hex(level["right"]))), "")
    proved = whole.select(
        "doc_id", _hex("digest").alias("leaf"), _hex("root").alias("subroot"), _hex("top_root").alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"), fold(_hex(F.coalesce("seen", "digest")), F.col("path")).alias("folded_root"),
    )
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Manifest of all ``documents``, verified against copies of which every second one lost its line breaks."""
    docs = read(spark, tables, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    return build_manifest(docs, F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
