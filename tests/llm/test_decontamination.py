"""Benchmark items in documents, against a comparison of all windows. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from eventlake.llm.decontamination import find_benchmark_items, placed_shingles, plain_words, rarest_shingles
from eventlake.llm.decontamination import shingles as shingle_hashes


def shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def most_similar(words, item):
    """Similarity and start of the best of all windows that have the item's length."""
    wanted, best = shingles(item), (0.0, 0)
    for start in range(len(words) - len(item) + 1):
        window = shingles(words[start : start + len(item)])
        common = (window & wanted).total()
        best = max(best, (common / (window.total() + wanted.total() - common), -start))
    return best[0], -best[1]


def edited(rng, words):
    words = list(words)
    for _ in range(rng.randint(0, 2)):
        at = rng.randrange(len(words))
        words[at : at + rng.randint(0, 1)] = [f"new{rng.randrange(99)}"] * rng.randint(0, 2)
    if rng.random() < 0.3:  # its parts in another order
        cut = rng.randrange(len(words))
        words = words[cut:] + words[:cut]
    return words


def test_all_windows_are_covered(spark):
    rng = random.Random(8)
    opening = "please read the text below and choose the best answer".split()
    items = [opening * (i % 3 == 0) + [f"w{rng.randrange(60)}" for _ in range(rng.choice([5, 9, 13, 14, 40, 60]))] for i in range(40)]
    items += [items[3], [*items[4][:-1], "other"], ["la"] * 30, opening]
    texts = []
    for i in range(150):
        around = [[f"w{rng.randrange(60)}" for _ in range(rng.randint(0, 12))] for _ in range(3)]
        texts.append([*around[0], *edited(rng, rng.choice(items)), *around[1], *edited(rng, rng.choice(items)), *around[2]])
    want = {}
    for d, words in enumerate(texts):
        for i, item in enumerate(items):
            similarity, start = most_similar(words, item)
            if similarity >= 0.8:
                want[d, i] = (start, len(item), round(similarity, 9))
    docs = spark.createDataFrame([(d, " ".join(words)) for d, words in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start, r.n_words, round(r.similarity, 9)) for r in find_benchmark_items(docs, table).collect()}
    assert len(want) > 150
    assert found == want


def test_shared_phrase_places_no_windows(spark):
    phrase = list(range(6))
    items = spark.createDataFrame([(i, 30, phrase + [100 * i + j for j in range(20)]) for i in range(1, 50)], "kind long, n_words int, of_item array<long>")
    rarest = rarest_shingles(items, 0.8)
    assert rarest.where("shingle < 6").count() == 0
    assert rarest.count() == 49 * 3


def test_placed_shingles_have_the_hashes_of_the_items_and_are_compiled(spark):
    texts = ["one two three four five", "One, two; THREE four five six seven", "la " * 40, "Grüße aus Köln, 東京 und Łódź 2024", "one two three four", "", " ... ", None]
    docs = spark.createDataFrame([*enumerate(texts), (1, texts[0])], "doc_id long, text string")
    placed = placed_shingles(docs)
    expected = docs.select("doc_id", F.posexplode(shingle_hashes(plain_words(F.col("text")))))
    assert sorted(map(tuple, placed.collect())) == sorted(map(tuple, expected.collect()))
    assert {r.doc_id for r in placed.collect()} == {0, 1, 2, 3}
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert "lambdafunction" not in plan and plan.count("regexp_replace") == 1
