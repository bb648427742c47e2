"""The Merkle manifest against a plain model of the trees."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from eventlake.llm.manifest import build_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, position int, tree string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple, text: str | None = None) -> str:
    values = [*row[:4], row[4] if text is None else text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, for each leaf, the joined siblings on its left and right at each level."""
    nodes, under, paths = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for start in runs:
            for i in range(start, min(start + 3, len(nodes))):
                for leaf in under[i]:
                    paths[leaf].append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + 3])))
        under = [sum(under[s : s + 3], []) for s in runs]
        nodes = [digest(*nodes[s : s + 3]) for s in runs]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    by_source: dict = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        trees[source] = ordered = sorted(by_source[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        by_source[source] = (ordered, *grow([leaf_of(r) for r in ordered]))
    root, top_paths = grow([by_source[s][1] for s in sources])
    out = []
    for source, top_path in zip(sources, top_paths, strict=True):
        ordered, subroot, paths = by_source[source]
        for row, path in zip(ordered, paths, strict=True):
            whole = path + top_path
            folded = leaf_of(row, None if row[4] is None else row[4].replace("\n", ""))
            for left, right in whole:
                folded = digest(left, folded, right)
            out.append((row[0], leaf_of(row), subroot, root, digest(*(left + right for left, right in whole)), folded, folded == root))
    return out


def check(spark, rows: list[tuple]) -> None:
    docs = spark.createDataFrame([(*row, 7, "x") for row in rows], SCHEMA)
    found = [tuple(r) for r in build_manifest(docs, F.replace("text", F.lit("\n"), F.lit(""))).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected(rows)))


def test_equals_plain_model(spark):
    rows = [(i * 7 % 1000, f"s{i % 3}" if i % 3 else "s0", "en", i, f"text {i}" + "\nmore" * (i % 2)) for i in range(150)]
    rows += [(5000 + i, "ünd", None, None, "a\nb" * i) for i in range(1, 29)]
    rows += [(1, "alone", "en", 3, "one\n"), (2, None, "de", None, None), (None, None, None, None, ""), (None, None, None, None, "")]
    rows += [(9, "s1", "fr", 1, "same"), (9, "s1", "fr", 1, "same"), (9, "s1", "fr", 1, "other"), (4, "", "fr", 1, "x" * 300_000)]
    check(spark, rows)


def test_single_document_is_its_own_root(spark):
    check(spark, [(1, None, None, None, None)])


def test_empty_table(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
