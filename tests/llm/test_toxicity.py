"""Toxicity scores on held-out texts. All texts and words are made up for the tests."""

from __future__ import annotations

import random

import pytest

from eventlake.llm.toxicity import FEATURES, WordKinds, features, score_toxicity, stems

DOCS = "doc_id long, text string, label int, score string, margin int"
BAD = ["grumbak", "flossnit", "drekhol"]


def made_up(rng: random.Random, toxic: bool) -> str:
    words = [rng.choice(["lamo", "tiru", "venda", "soli", "You", "pareto", "mink", "orta"]) for _ in range(rng.randint(20, 120))]
    for _ in range(len(words) // 15 * toxic):
        words[rng.randrange(len(words))] = rng.choice(BAD) + rng.choice(["", "s", "ig", "!"])
    return " ".join(words)


def test_held_out_texts(spark):
    rng = random.Random(4)
    learned = [(2000 + i, made_up(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(500)]
    texts = [(i, made_up(rng, i % 2 == 0)) for i in range(200)]
    odd = [(1000, None), (1001, ""), (1002, " \t"), (1003, "lamo " * 200_000), (1004, "you grumb4k " * 9), (None, "tiru"), (7, texts[7][1]), (7, texts[7][1])]
    docs = spark.createDataFrame([(*row[:2], None, "x", 1) for row in texts + odd + learned], DOCS)
    labels = spark.createDataFrame([(i, label, "x") for i, _, label in learned] + [(1000, 1, "x"), (None, 1, "x"), (3, None, "x")], "doc_id long, label int, text string")
    found = [row for row in score_toxicity(docs, labels).collect() if (row.doc_id or 0) < 2000]
    assert sorted(str(row.doc_id) for row in found) == sorted(str(i) for i, _ in texts + odd)
    assert all(0 <= row.score <= 1 and row.predicted == int(row.score >= 0.7) for row in found)
    by_id = {row.doc_id: row for row in found}
    assert sum(by_id[i].predicted == (i % 2 == 0) for i, _ in texts) >= 195
    assert by_id[1000].score == by_id[1001].score == by_id[1002].score
    assert by_id[1003].predicted == 0 and by_id[1004].predicted == 1
    assert len({row.score for row in found if row.doc_id == 7}) == 1


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([0, 0], 0.0), ([1], 1.0), ([None], 0.0)])
def test_without_both_labels(spark, labels, score):
    labels = spark.createDataFrame([(i, "lamo", label, "x", 1) for i, label in enumerate(labels)], DOCS)
    found = score_toxicity(spark.createDataFrame([(1, "a", None, "x", 1)], DOCS), labels).collect()
    assert [(row.doc_id, row.score, row.predicted) for row in found] == [(1, score, int(score))]


def test_features():
    row = dict(zip(FEATURES, features("Lamo YOU gr@mbak, tiru sooo grumbaks!", WordKinds(frozenset(["gramb", "=grumbaks"]))), strict=True))
    assert row["lexicon_rate"] == 2 / 6 and row["lexicon_kinds"] == 2 and row["near_you"] == 2 / 6
    assert row["shouted"] == 1 / 6 and row["capitals"] == 2 / 6 and row["disguised"] == 1 / 6 and row["repeated"] == 1 / 6 and row["exclaimed"] == 1 / 6
    assert stems("abcde") == ["abcd", "abcde", "=abcde"] and stems("") == []
