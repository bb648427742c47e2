"""Stages of the corpus pipeline on small tables. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = {"en": "the and of house water with tree from which other", "de": "der und das haus wasser mit baum von welche andere", "fr": "le et de maison eau avec arbre depuis quelle autre"}
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, copies string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """60 clean documents in three languages, then a copy, a near copy, a benchmark leak and rows without text."""
    rng, folder = random.Random(1), tmp_path_factory.mktemp("tables")

    def text(lang, n=80):
        return " ".join(rng.choice(WORDS[lang].split()) + rng.choice(["", "s", "e", "n"]) for _ in range(n))

    rows = [(i, "ab"[i % 2], lang, text(lang)) for i in range(60) for lang in [sorted(WORDS)[i % 3]]]
    item = text("en", 30)
    rows += [(100, "a", "en", rows[1][3]), (101, None, None, rows[2][3] + " end"), (102, "b", "en", f"{text('en', 20)} {item} {text('en', 20)}"),
             (103, "a", "en", None), (104, "a", None, ""), (105, None, "fr", "12 34")]
    spark.createDataFrame([(i, s, lang, len(t or ""), t, "x") for i, s, lang, t in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_removes_only_what_it_is_for(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    clean = set(range(60))
    left = [clean | {100, 101, 102}, clean | {102}, clean]
    for (name, stage), want in zip(corpus_pipeline.STAGES, left, strict=False):
        docs = corpus_pipeline.saved(stage(spark, docs, tables), "pipeline-test")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        assert sorted(r.doc_id for r in docs.select("doc_id").collect()) == sorted(want), name


def test_run_returns_the_mix(spark, tables):
    rows = corpus_pipeline.run(spark, tables).collect()
    ids = [r.doc_id for r in rows]
    assert len(ids) == len(set(ids)) and set(ids) < set(range(60))
    assert all(1 <= r.copies <= 3 for r in rows)
    assert {r.source for r in rows} == {"a", "b"}


def test_stages_take_empty_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
