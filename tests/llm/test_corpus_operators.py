"""Operators over whole corpora, against brute force. All texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import decontamination, language_model, licences, mixing, near_duplicates, revisits
from eventlake.llm.common import word_hashes
from eventlake.llm.graph import connected_components

DOCS = "doc_id long, text string, source string, size string, component_id int"


def documents(spark, texts, source=lambda i: "s"):
    return spark.createDataFrame([(i, text, source(i), "x", 1) for i, text in texts], DOCS)


def test_word_hashes_follow_ascii_words():
    texts = ["The the\x0bTHE", None, "", " \t", "a b a", "x" * 2_000_000 + " a"]
    hashes, counts = word_hashes(texts)
    assert counts.tolist() == [3, 0, 0, 0, 2, 2]
    assert hashes[0] == hashes[1] == hashes[2]
    assert hashes[4] == hashes[6] and len(set(hashes.tolist())) == 4


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(5, 120))]
        texts.append(" ".join(base))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 12))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy).upper())
    rows = [*enumerate(texts), (200, None), (201, ""), (202, " "), (203, "alone"), (204, "Alone"), (205, "alone two"), (0, texts[0])]

    def shingles(text):
        found = (text or "").lower().split()
        return {tuple(found[i : i + 2]) for i in range(max(1, len(found) - 1))} if found else set()

    sets = {i: shingles(text) for i, text in rows}
    component = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(component)
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
        if before == component:
            break
    found = near_duplicates.near_duplicates(documents(spark, rows), shingle_words=2).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(i, len(sets[i]), component[i], component[i] == i) for i in sets}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {50: 50, 60: 50}


def test_mix_reaches_targets(spark):
    rng = random.Random(5)
    sources = ["a", "b", "c", "tiny", None]
    rows = [(i, " ".join("w" * rng.randint(1, 40)), sources[i % 4] if i % 4 < 3 or i < 40 else "a") for i in range(2000)]
    rows += [(3000, None, "a"), (3001, "", None), (3002, "x y", None), (3002, "x y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs)
    found = mixed.collect()
    assert len(found) == len(rows)
    assert all(r.taken <= 3 * r["size"] and r.taken == r.copies * r["size"] for r in found)
    totals = {r.source: r for r in mixed.groupBy("source").agg(F.sum("size").alias("words"), F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    assert math.isclose(sum(r.target for r in totals.values()), sum(r.words for r in totals.values()))
    for r in totals.values():
        assert r.target <= 3 * r.words + 1e-6 and abs(r.taken - r.target) <= 0.02 * r.target + 2
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_prefers_shorter_documents(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('w ', if(id % 2 = 0, 10, 90)) as text", "if(id < 2000, 'a', 'b') as source")
    taken = mixing.mix_sources(docs).where("source = 'a'").groupBy("size").agg(F.avg("copies").alias("share")).collect()
    share = {r["size"]: r["share"] for r in taken}
    assert 0.5 < share[90] < 0.8 < share[10] < 1


def test_decontamination_finds_items_in_any_case(spark):
    item = "Which of these seven planets has the largest number of known moons today"
    other = "A train leaves the old station at noon and travels north for two hours"
    near = item.replace("today", "now")
    texts = [(1, "intro. " + item.upper() + "!!! the end"), (2, f"x {near} y"), (3, "of these seven planets has nothing else"), (4, None), (5, ""), (6, item + " " + item), (6, item)]
    items = spark.createDataFrame([(1, item, "x"), (2, other, "x"), (2, other, "y"), (3, "too short", ""), (4, None, "")], "item_id long, text string, doc_id string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_benchmark_items(documents(spark, texts), items).collect()}
    assert set(found) == {(1, 1), (2, 1), (6, 1)}
    assert (found[1, 1].start, found[1, 1].n_words, found[1, 1].similarity) == (1, 13, 1.0)
    assert 0.8 <= found[2, 1].similarity < 1 and found[6, 1].start == 0
    assert decontamination.find_benchmark_items(documents(spark, []), items).count() == 0


def test_decontamination_finds_items_at_the_least_similarity(spark):
    rng = random.Random(4)
    items = [[f"w{rng.randrange(10**6)}" for _ in range(49)] for _ in range(300)]
    # One other word in the middle changes 5 of 45 shingles: 40 of 50 are common.
    texts = [(i, " ".join([*words[:24], "changed", *words[25:]])) for i, words in enumerate(items)]
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.similarity) for r in decontamination.find_benchmark_items(documents(spark, texts), table).collect()}
    assert found == {(i, i, 0.8) for i in range(300)}


def test_licence_rules_need_their_order(spark):
    grant, source, binary, names = (licences.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"))
    texts = [(1, f"Code.\n{grant}\n{source}\n{binary}\n{names}"), (2, f"{grant} {source} {binary}"), (3, f"{binary} {source} {grant}"),
             (4, "Text. RELEASED under the MIT license. More."), (5, None), (6, ""), (4, "Text. RELEASED under the MIT license. More.")]
    found = {(r.doc_id, r.licence, r.first_sentence, r.last_sentence) for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert found == {(1, "BSD-3-Clause", 1, 4), (2, "BSD-2-Clause", 0, 2), (4, "MIT", 1, 1)}


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// ", "dnl "])
def test_wrapped_licences(spark, mark):
    def wrapped(*paragraphs):
        return "\n".join(mark + line for p in paragraphs for line in [*textwrap.wrap(p, 72 - len(mark)), ""])

    known = licences.SENTENCES
    apache = "\n".join(mark + line for line in ["Copyright 2020 A. Writer", *textwrap.wrap(known["apache-2-header"], 70), "You may obtain a copy of the License at", "", "    http://www.apache.org/licenses/LICENSE-2.0", "", "Unless"])
    texts = [(1, wrapped("MIT License", "Copyright (c) 2020 A. Writer", known["mit-grant"], known["mit-notice"])),
             (2, wrapped(known["bsd-grant"], "1. " + known["bsd-source"], "2. " + known["bsd-binary"])),
             (6, wrapped(known["bsd-grant"], "* " + known["bsd-source"], "* " + known["bsd-binary"])),
             (3, apache), (4, f"{mark}A title\n{mark}Released under the MIT License\n{mark}More text"), (5, wrapped("Software may be used by any person. " * 9))]
    found = {(r.doc_id, r.licence) for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert found == {(1, "MIT"), (2, "BSD-2-Clause"), (6, "BSD-2-Clause"), (3, "Apache-2.0"), (4, "MIT")}


def test_common_licences_and_identifiers(spark):
    texts = [(1, "// SPDX-License-Identifier: (GPL-2.0 WITH Linux-syscall-note) OR MIT\n// Copyright A. Writer"),
             (2, "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright"),
             (3, "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n   TERMS"),
             (4, "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"),
             (5, "This is free and unencumbered software released into the public domain.\n\nAnyone"), (6, "CC0 1.0 Universal\n\nStatement")]
    found = {(r.doc_id, r.licence) for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert found == {(1, "GPL-2.0-only"), (1, "MIT"), (2, "GPL-3.0-only"), (3, "Apache-2.0"), (4, "MPL-2.0"), (5, "Unlicense"), (6, "CC0-1.0")}


def test_revisits_take_the_latest_earlier_response(spark):
    def capture(number, url, minute, kind, headers, content=None):
        time = None if minute is None else dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minute)
        return number, url, time, kind, 200 if kind == "response" else 304, headers, content, "x"

    rows = [
        capture(1, "http://www.A.com/x/", 0, "response", {"ETag": '"1"', "Type": "t", "Date": "d1"}, "old"),
        capture(2, "https://a.com/x#top", 10, "response", {"ETag": '"2"', "Type": "t", "Date": "d2"}, "new"),
        capture(3, "http://a.com/x", 10, "revisit", {"etag": '"1"', "date": "d3", "type": "no"}),
        capture(4, "http://a.com/x", 5000, "revisit", {"Etag": 'W/"2"', "DATE": "d4"}),
        capture(5, "http://a.com/x", 5001, "revisit", {"etag": '"9"'}),
        capture(6, "http://b.com/", 1, "revisit", None),
        capture(7, None, None, "revisit", None),
    ]
    captures = spark.createDataFrame(rows, "capture_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, content string, outcome string")
    found = {r.capture_id: (r.outcome, r.source_id, r.content) for r in revisits.resolve_revisits(captures).collect()}
    assert found == {3: ("resolved", 1, "old"), 4: ("resolved", 2, "new"), 5: ("changed", None, None), 6: ("missing", None, None), 7: ("missing", None, None)}
    headers = {r.capture_id: r.headers for r in revisits.resolve_revisits(captures).collect()}
    assert headers[3] == {"etag": '"1"', "type": "t", "date": "d3"}
    assert revisits.resolve_revisits(captures.union(captures)).count() == len(found)
    assert revisits.resolve_revisits(captures.limit(0)).count() == 0


def test_monotone_code_round_trip():
    rng = np.random.default_rng(1)
    for n, bits in ((0, 40), (1, 1), (1000, 12), (1000, 40), (5, 63)):
        values = np.sort(rng.integers(0, 1 << bits, n, dtype=np.uint64))
        assert (language_model.unpack_monotone(language_model.pack_monotone(values, bits)) == values).all()


@pytest.mark.parametrize("order", [1, 2, 3])
def test_model_counts_and_probabilities(spark, order):
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choice(["the", "cat", "Dog", "sat", "on", f"w{i}"]) for _ in range(rng.randint(0, 30)))) for i in range(60)]
    texts += [(60, None), (61, ""), (61, "the cat")]
    scored = language_model.score_texts(documents(spark, texts), F.col("doc_id") % 3 != 0, order).collect()
    tokens = {(i, t): [*(t or "").lower().split(), None] for i, t in texts}
    counts = Counter(w for (i, _), found in tokens.items() if i % 3 for w in found)
    total, types = sum(counts.values()), len(counts)
    want = sorted((i, len(f), sum(counts[w] > 0 for w in f), total, round(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in f), 6)) for (i, _), f in tokens.items())
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in scored) == want
    assert all(r.score < 0 for r in scored)
    assert language_model.score_texts(documents(spark, []), F.lit(True)).count() == 0


def test_two_words_before_a_word_count(spark):
    texts = [(i, text) for i, text in enumerate(["red fox runs", "old fox sleeps"] * 20)] + [(100, "red fox runs"), (101, "red fox sleeps")]
    scores = {r.doc_id: r.score for r in language_model.score_texts(documents(spark, texts), F.col("doc_id") < 100).collect()}
    assert scores[100] > scores[101] + 0.5
