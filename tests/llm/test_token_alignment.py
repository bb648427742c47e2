"""Token alignment against a plain model that encodes whole texts and compares all tokens. Texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from eventlake.llm.token_alignment import align_tokens, pack_planes, unpack_planes

SCHEMA = "doc_id long, text string, a int, block string"


@pytest.fixture(scope="module")
def models() -> tuple[bytes, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    return tuple(open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    out, at = [], 0
    for token in tokens:
        out.append((at, at + len(token)))
        at += len(token)
    return out


def expected(rows: list[tuple], models: tuple[bytes, bytes]) -> list[tuple]:
    import sentencepiece
    from tokenizers import Tokenizer

    one = Tokenizer.from_str(models[0].decode())
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_proto=models[1])
    spare = iter(range(256, 600))
    characters = {chr(b) if 33 <= b < 127 or 161 <= b < 173 or b > 173 else chr(next(spare)): b for b in range(256)}
    docs, counts = [], Counter()
    for doc_id, text, *_ in rows:
        a, b, links, groups = [], [], [], []
        if text:
            a, b = one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)
            a_bytes = [bytes(characters[c] for c in one.id_to_token(i)) for i in a]
            b_bytes = [bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode() for i in b]
            if b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
                a, b = [], []
            else:
                a_spans, b_spans = spans(a_bytes), spans(b_bytes)
                first = 0
                for i, (start, end) in enumerate(a_spans):
                    while b_spans[first][1] <= start:
                        first += 1
                    j = first
                    while j < len(b) and b_spans[j][0] < end:
                        links.append((a[i], b[j]))
                        j += 1
                ends = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
                before = 0
                for end in ends:
                    inside = [",".join(str(i) for i, (s, e) in zip(ids, where, strict=True) if s >= before and e <= end) for ids, where in ((a, a_spans), (b, b_spans))]
                    groups.append("|".join(inside))
                    before = end
        counts.update(links)
        docs.append((doc_id, a, b, links, groups))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (doc_id, len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
        for doc_id, a, b, links, groups in docs
    ]


def check(spark, texts, models) -> None:
    rows = [(i, text, 5, "x") for i, text in texts]
    found = [tuple(row) for row in align_tokens(spark.createDataFrame(rows, SCHEMA), *models).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected(rows, models)))


def test_equals_plain_model(spark, models):
    rng = random.Random(5)
    words = ["the", "Tokenization", "über", "don't", "naïve", "  ", "\n", "\t", "日本語", "123456", "é", "🙂", "...", "x" * 70, "\r\n", "　", "<0x41>"]
    texts = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(1, 60)))) for i in range(60)]
    odd = [None, "", " ", "  ", "x ", " x", "<|endoftext|> a <s></s><unk>", "a▁b c", "▁", "a \x00", "same text", "same text", "the " * 3000]
    check(spark, [*texts, *((100 + i, text) for i, text in enumerate(odd)), (None, "no id"), (110, "repeated id")], models)


def test_empty_table(spark, models):
    assert align_tokens(spark.createDataFrame([], SCHEMA), *models).count() == 0


def test_planes_round_trip():
    rng = np.random.default_rng(2)
    pairs = np.sort(rng.integers(0, 50, 2000)).astype(np.uint64)
    key = np.unique(pairs * np.uint64(1 << 20) + rng.integers(0, 5000, 2000).astype(np.uint64))
    pairs, places, times = key >> np.uint64(20), (key & np.uint64((1 << 20) - 1)).astype(np.int64), rng.integers(1, 5000, len(key))
    distinct, starts, entries = pack_planes(pairs, places, times)
    entry, found, value = unpack_planes(entries)
    owner = np.repeat(distinct, np.diff(starts))[entry]
    totals = Counter()
    for pair, place, n in zip(owner.tolist(), found.tolist(), value.tolist(), strict=True):
        totals[pair, place] += n
    assert totals == dict(zip(zip(pairs.tolist(), places.tolist(), strict=True), times.tolist(), strict=True))
