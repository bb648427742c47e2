"""Score texts with an n-gram language model learned from the corpus.

Documents are packed into blocks of bounded size. Each block lists its distinct n-grams
as sorted hashes, coded by Elias and Fano's scheme, with their counts in the training
documents; the lists are dealt by hash over shards, which add the counts up and send each
block the totals of its own n-grams. No block, shard or machine ever holds the whole
model, a very common word costs one entry per block, and no n-gram is left out.

A block then builds a trie of the n-grams it can ask for. A level stores, for every node of
the level above, a pointer to its successors and their sorted words, both Elias-Fano coded,
and probabilities quantised to 16 bits. Levels lie in a memory-mapped file. A word is
searched among the successors of its context, and only these are decoded.

A chance after a context is mixed with the chance after the next shorter one. How much the
shorter one counts depends on how often the context was seen; the weight is the one that
best predicts training tokens, each left out of the counts of its own block. Single words
have an absolute discount, whose mass goes to one unknown word.
"""

from __future__ import annotations

import struct
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.common import mix, read, saved, slices, word_hashes

ORDER = 3
# Weights of the shorter context to choose from, one for each power of two of the context's count.
WEIGHTS = np.array([0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.97, 0.999])
COUNT_CLASSES = 40
# A task holds a block or a shard at a time, in some twenty arrays of its size. Larger ones make
# fewer rows to shuffle: there is one for each block and shard.
BLOCK_WORDS = 500_000
SHARD_BYTES = 8_000_000
KEY_BITS = 44  # of a hash inside its shard
STEP_BYTES = 64
SEARCHED_AT_ONCE = 1 << 16
END = np.uint64(0x5DEECE66D)
LOG_STEP = 1 / 2048


def pack_monotone(values: np.ndarray, bits: int) -> bytes:
    """Elias-Fano code of non-decreasing values below 2^bits: low bytes plain, the rest in unary steps."""
    low_bytes = max(0, (bits - max(1, len(values)).bit_length() + 4) // 8)
    low = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :low_bytes] if len(values) else values
    high = (values >> np.uint64(8 * low_bytes)).astype(np.int64)
    steps = np.zeros(len(values) + (int(high[-1]) if len(high) else 0) + 1, np.uint8)
    steps[high + np.arange(len(high))] = 1
    return struct.pack("<qb", len(values), low_bytes) + low.tobytes() + np.packbits(steps).tobytes()


def unpack_monotone(packed: bytes) -> np.ndarray:
    n, low_bytes = struct.unpack_from("<qb", packed)
    values = np.zeros((n, 8), np.uint8)
    values[:, :low_bytes] = np.frombuffer(packed, np.uint8, n * low_bytes, 9).reshape(n, low_bytes)
    steps = np.unpackbits(np.frombuffer(packed, np.uint8, offset=9 + n * low_bytes))
    high = np.flatnonzero(steps)[:n] - np.arange(n)
    return values.view(np.uint64).ravel() | (high.astype(np.uint64) << np.uint64(8 * low_bytes))


class MonotoneList:
    """Reads parts of an Elias-Fano code without decoding the rest."""

    def __init__(self, packed: np.ndarray):
        self._n, self._low_bytes = struct.unpack_from("<qb", packed[:9].tobytes())
        self._low = packed[9 : 9 + self._n * self._low_bytes].reshape(self._n, self._low_bytes)
        self._steps = packed[9 + self._n * self._low_bytes :]
        self._before = np.zeros(-(-len(self._steps) // STEP_BYTES) + 1, np.int64)  # values that begin before each stretch of steps
        np.cumsum(np.add.reduceat(np.bitwise_count(self._steps).astype(np.int64), np.arange(0, len(self._steps), STEP_BYTES)), out=self._before[1:])

    def part(self, start: int, stop: int) -> np.ndarray:
        """The values from one place up to another."""
        if stop <= start:
            return np.zeros(0, np.uint64)
        first, last = np.searchsorted(self._before, start, "right") - 1, np.searchsorted(self._before, stop, "left")
        ones = np.flatnonzero(np.unpackbits(self._steps[first * STEP_BYTES : last * STEP_BYTES]))
        high = ones[start - self._before[first] :][: stop - start] + first * STEP_BYTES * 8 - np.arange(start, stop)
        values = np.zeros((stop - start, 8), np.uint8)
        values[:, : self._low_bytes] = self._low[start:stop]
        return values.view(np.uint64).ravel() | (high.astype(np.uint64) << np.uint64(8 * self._low_bytes))


class Level:
    """One level of the trie: for each context, a node of the level above, the words that follow it.

    ``pointers`` say where the successors of each context begin. The successors of a context
    are sorted by word and lie behind those of the context before, so that both lists are
    monotone. Each successor has a quantised log probability and back-off weight.
    """

    def __init__(self, contexts: np.ndarray, words: np.ndarray, n_contexts: int, n_words: int, logs: np.ndarray, backoffs: np.ndarray):
        self._size, self._width = len(contexts), np.uint64(n_words)
        pointers = np.searchsorted(contexts, np.arange(n_contexts + 1)).astype(np.uint64)
        lists = [pack_monotone(pointers, self._size.bit_length() + 1), pack_monotone(contexts.astype(np.uint64) * self._width + words.astype(np.uint64), max(1, (n_contexts * n_words).bit_length()))]
        numbers = np.concatenate([np.rint(-part / LOG_STEP).clip(0, 65535).astype(np.uint16) for part in (logs, backoffs)])
        with tempfile.TemporaryFile() as file:  # has no name and goes with the mapping
            file.write(numbers.tobytes() + lists[0] + lists[1])
            file.flush()
            mapped = np.memmap(file, np.uint8, "r")
        at = 4 * self._size
        self._numbers = mapped[:at].view(np.uint16).reshape(2, -1)
        self._pointers, self._successors = MonotoneList(mapped[at : at + len(lists[0])]), MonotoneList(mapped[at + len(lists[0]) :])

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Nodes of the words after their contexts, both in order of context and word; -1 where a context has no such successor."""
        found = np.full(len(contexts), -1)
        for start in range(0, len(contexts), SEARCHED_AT_ONCE):
            context, word = contexts[start : start + SEARCHED_AT_ONCE], words[start : start + SEARCHED_AT_ONCE]
            bounds = self._pointers.part(int(context[0]), int(context[-1]) + 2).astype(np.int64)
            successors = self._successors.part(int(bounds[0]), int(bounds[-1]))  # of these contexts alone
            at = np.searchsorted(successors, context.astype(np.uint64) * self._width + word.astype(np.uint64))
            # The first successor from this word on, if it still belongs to the context and is the word itself.
            inside = np.flatnonzero(at + bounds[0] < bounds[context - context[0] + 1])
            same = successors[at[inside]] - context[inside].astype(np.uint64) * self._width == word[inside].astype(np.uint64)
            found[start + inside[same]] = at[inside[same]] + bounds[0]
        return found

    def numbers(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability and back-off weight of nodes; 0 where there is none."""
        return tuple(np.where(at >= 0, part[at] * -LOG_STEP, 0.0) if self._size else np.zeros(len(at)) for part in self._numbers)


def _ngram_hashes(tokens: np.ndarray, starts: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length, the hash of the n-gram that ends at each token; 0 where the document is too short.

    Each document's tokens are its words and one end; the end also stands before the first word.
    """
    place = np.arange(len(tokens)) - np.repeat(starts, np.diff(np.append(starts, len(tokens))))
    grams = [tokens]
    for n in range(2, order + 1):
        shorter = np.roll(grams[-1], 1)
        if n == 2:
            shorter = np.where(place == 0, END, shorter)
        grams.append(np.where(place >= n - 2, mix(mix(shorter) + tokens + np.uint64(n)) | np.uint64(1), np.uint64(0)))
    return grams


def _blocks(docs: DataFrame) -> DataFrame:
    """Rows of many documents: ids, numbers of tokens, whether they train, and their word hashes."""
    def packed(parts: list[tuple]) -> pa.RecordBatch:
        ids, trains, counts, hashes = (np.concatenate(column) for column in zip(*parts, strict=True))
        known, local = np.unique(hashes, return_inverse=True)
        columns = [
            pa.array([uuid.uuid4().hex]), pa.array([ids.tobytes()]), pa.array([trains.tobytes()]), pa.array([counts.astype(np.int64).tobytes()]),
            pa.array([pack_monotone(known, 64)], pa.binary()), pa.array([pa.compress(local.astype(np.uint32).tobytes(), "zstd", asbytes=True)], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["block", "ids", "trains", "counts", "known", "words"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for part in slices(batches):
            hashes, counts = word_hashes(part.column(2).to_pylist())
            parts.append((part.column(0).to_numpy(), part.column(1).to_numpy(zero_copy_only=False), counts, hashes))
            size += len(hashes)
            if size >= BLOCK_WORDS:
                yield packed(parts)
                parts, size = [], 0
        if parts:
            yield packed(parts)

    return docs.mapInArrow(run, "block string, ids binary, trains binary, counts binary, known binary, words binary")


class _Block:
    """A block's documents and tokens; ``words`` are the sorted distinct hashes, ``word`` each token's place among them."""

    def __init__(self, row: dict):
        self.ids, self.trains, counts = (np.frombuffer(row[c], t) for c, t in (("ids", np.int64), ("trains", bool), ("counts", np.int64)))
        local = np.frombuffer(pa.decompress(row["words"], int(counts.sum()) * 4, "zstd", asbytes=True), np.uint32)
        known = unpack_monotone(row["known"])
        self.end = int(np.searchsorted(known, END))
        self.words = np.insert(known, self.end, END)
        ends = np.cumsum(counts + 1)
        self.starts, self.lengths = ends - counts - 1, counts + 1
        is_word = np.ones(int(ends[-1]), bool)
        is_word[ends - 1] = False
        self.word = np.full(len(is_word), self.end)
        self.word[is_word] = local + (local >= self.end)

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: sorted distinct n-grams, each token's place among them (-1 for none), a token of each."""
        tokens = self.words[self.word]
        first = np.empty(len(self.words), np.int64)
        first[self.word] = np.arange(len(tokens))
        yield self.words, self.word, first
        for grams in _ngram_hashes(tokens, self.starts, order)[1:]:
            yield _distinct(grams)


def _distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(grams)
    ordered = grams[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    at = np.empty(len(grams), np.int64)
    at[order] = np.cumsum(new) - 1
    keys, first = ordered[new], order[new]
    return (keys[1:], at - 1, first[1:]) if keys[0] == 0 else (keys, at, first)


def _count_class(counts: np.ndarray) -> np.ndarray:
    """The power of two below a count; counts below 1 are with 1."""
    return np.frexp(np.maximum(counts, 1).astype(np.float64))[1] - 1


def _contexts(shorter: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """Where the n-gram before each token stands; ``end`` at the start of a document."""
    before = np.roll(shorter, 1)
    before[starts] = end
    return before


def _weight_evidence(low: np.ndarray, high: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Log-likelihood of tokens for each class of context counts and each weight."""
    return np.array([np.bincount(classes, np.log(w * low + (1 - w) * high), COUNT_CLASSES) for w in WEIGHTS]).T


def _shard_lists(blocks: DataFrame, order: int, shard_bits: int) -> DataFrame:
    """For each block, length and shard: its n-grams and their training counts.

    Rows with a negative length hold the block's evidence on weights.
    """
    bounds = np.arange(1, 1 << shard_bits, dtype=np.uint64) << np.uint64(64 - shard_bits) if shard_bits else np.zeros(0, np.uint64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            block = _Block(row)
            training = np.repeat(block.trains, block.lengths)
            shorter, seen, low = np.zeros(0, np.int64), np.zeros(0), np.zeros(0)
            for n, (keys, at, _) in enumerate(block.ngrams(order), 1):
                counts = np.bincount(at[training & (at >= 0)], minlength=len(keys)).astype(np.uint32)
                cuts = [0, *np.searchsorted(keys, bounds), len(keys)]
                rows = []
                for shard, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    if end > start:
                        inside = (keys[start:end] << np.uint64(shard_bits)) >> np.uint64(64 - KEY_BITS)
                        rows.append((n, shard, row["block"], pack_monotone(inside, KEY_BITS), pa.compress(counts[start:end].tobytes(), "zstd", asbytes=True)))
                left = np.append(counts, 1)[at].astype(np.float64) - 1
                if n == 1:
                    low = np.where(left > 0, left, max(1, np.count_nonzero(counts == 1))) / max(1, counts.sum())
                else:
                    context = _contexts(shorter, block.starts, block.end if n == 2 else -1)
                    of_context = np.append(seen, 0)[context].astype(np.float64) - 1
                    usable = np.flatnonzero(training & (at >= 0) & (of_context > 0))
                    high, classes = left[usable] / of_context[usable], _count_class(of_context[usable])
                    evidence = _weight_evidence(low[usable], high, classes)
                    best = WEIGHTS[evidence.argmax(axis=1)][classes]
                    low[usable] = best * low[usable] + (1 - best) * high
                    rows.append((-n, 0, None, evidence.tobytes(), b""))
                shorter, seen = at, counts
                types = (pa.int32(), pa.int32(), pa.string(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["n", "shard", "block", "keys", "counts"])

    return blocks.mapInArrow(run, "n int, shard int, block string, keys binary, counts binary")


def _add_up(lists: pd.DataFrame) -> pd.DataFrame:
    """The total counts of one shard, for each block in the order of its own n-grams."""
    if lists["n"].iloc[0] < 0:
        evidence = sum(np.frombuffer(e) for e in lists["keys"])
        return lists[["n", "shard", "block"]].head(1).assign(totals=[evidence.tobytes()], sizes=0, tokens=0, types=0, once=0, twice=0)
    keys = [unpack_monotone(k) for k in lists["keys"]]
    counts = [np.frombuffer(pa.decompress(c, 4 * len(k), "zstd", asbytes=True), np.uint32) for c, k in zip(lists["counts"], keys, strict=True)]
    distinct, at, _ = _distinct(np.concatenate(keys) + np.uint64(1))
    totals = np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    out = lists[["n", "shard", "block"]].copy()
    out["totals"] = [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in np.split(totals[at], cuts)]
    out["sizes"] = [len(k) for k in keys]
    first = np.zeros(len(out), bool)
    first[0] = True  # the shard's own statistics stand once in its rows
    for name, value in (("tokens", totals.sum()), ("types", (totals > 0).sum()), ("once", (totals == 1).sum()), ("twice", (totals == 2).sum())):
        out[name] = np.where(first, value, 0)
    return out


def _chosen_weights(evidence: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """For each length the best weight of each class; classes without evidence are like the one below."""
    chosen = {}
    for n, table in evidence.items():
        table = table.reshape(COUNT_CLASSES, len(WEIGHTS))
        known = np.flatnonzero(table.any(axis=1))
        like = np.maximum(np.searchsorted(known, np.arange(COUNT_CLASSES), "right") - 1, 0)
        chosen[n] = WEIGHTS[table.argmax(axis=1)][known[like]] if len(known) else np.full(COUNT_CLASSES, WEIGHTS[-1])
    return chosen


def _scores(row: dict, order: int, tokens_seen: int, types: int, discount: float, weights: dict[int, np.ndarray]) -> dict[str, np.ndarray]:
    block = _Block(row)
    totals = {n: [np.zeros(0, np.int64)] for n in range(1, order + 1)}
    for part in sorted(row["parts"], key=lambda p: (p["n"], p["shard"])):
        totals[part["n"]].append(np.frombuffer(pa.decompress(part["totals"], 8 * part["sizes"], "zstd", asbytes=True), np.int64))

    def backoff(n: int, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, np.log10(weights[n][_count_class(counts)]), 0.0) if n in weights else np.zeros(len(counts))

    word, starts = block.word, block.starts
    for n, (_, at, first) in enumerate(block.ngrams(order), 1):
        counts = np.concatenate(totals[n])
        if n == 1:
            seen = counts
            chance = np.where(seen > 0, seen - discount, discount * types) / tokens_seen if tokens_seen else np.ones(len(seen))
            level = Level(np.zeros(len(seen), np.int64), np.arange(len(seen)), 1, len(seen), np.log10(chance), backoff(2, seen))
            size = len(seen)
            node, count = word, seen[word]
            log, back = level.numbers(word)
            at_start = block.end, seen[block.end], level.numbers(np.array([block.end]))[1][0]
            continue
        context, of_context, back = (_contexts(values, starts, start) for values, start in zip((node, count, back), at_start, strict=True))
        at_start = -1, 0, 0.0  # no longer context stands before a document
        # Each distinct n-gram that has a context is looked up once for all of its tokens.
        asked = np.flatnonzero(context[first] >= 0)
        asked = asked[np.lexsort((word[first[asked]], context[first[asked]]))]
        stored = asked[counts[asked] > 0]
        tokens = first[stored]
        shorter = 10.0 ** back[tokens]
        mixed = shorter * 10.0 ** log[tokens] + (1 - shorter) * counts[stored] / of_context[tokens]
        level = Level(context[tokens], word[tokens], size, len(seen), np.log10(mixed), backoff(n + 1, counts[stored]))
        size = len(stored)
        nodes = np.full(len(first) + 1, -1)
        nodes[asked] = level.find(context[first[asked]], word[first[asked]])
        node, count = nodes[at], np.append(counts, 0)[at]
        found, next_back = level.numbers(node)
        log, back = np.where(node >= 0, found, back + log), next_back
    base = np.log10((seen + 1) / (tokens_seen + types + 1))
    sums = {name: np.add.reduceat(values, starts) for name, values in (("n_known", (seen > 0).astype(np.int64)[word]), ("base_score", base[word]), ("score", log))}
    return {"doc_id": block.ids, "n_tokens": block.lengths, **sums}


def score_texts(docs: DataFrame, learn_from: Column, order: int = ORDER) -> DataFrame:
    """One row per row of docs: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are words, A-Z in lower case, and one end for each text. The model learns from the
    rows for which ``learn_from`` holds. ``score`` is the log10 probability of the text,
    ``base_score`` that of single words with one added to each count, ``n_known`` the tokens
    seen in training. Words not seen count as one unknown word in both. NULL texts are
    empty and consist of the end alone. Repeated rows count and are scored each time. Rows
    without doc_id are left out. Without any training text all scores are 0. Other columns
    are ignored.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learn_from, F.lit(False)).alias("trains"), F.col("text").cast("string").alias("text"))
    blocks = saved(_blocks(docs), "language-model-blocks")
    size = blocks.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    shard_bits = min(30, max(0, (size // SHARD_BYTES).bit_length()))
    lists = _shard_lists(blocks, order, shard_bits)
    totals = saved(lists.groupBy("n", "shard").applyInPandas(_add_up, "n int, shard int, block string, totals binary, sizes long, tokens long, types long, once long, twice long"), "language-model-totals")
    tokens, types, once, twice = (x or 0 for x in totals.where("n = 1").agg(*[F.sum(c) for c in ("tokens", "types", "once", "twice")]).first())
    discount = once / (once + 2 * twice) if once and twice else 0.5

    weights = _chosen_weights({-row.n: np.frombuffer(row.totals) for row in totals.where("n < 0").collect()})  # one row per length

    parts = totals.where("n > 0").groupBy("block").agg(F.collect_list(F.struct("n", "shard", "totals", "sizes")).alias("parts"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            yield pa.RecordBatch.from_pydict(_scores(batch.to_pylist()[0], order, tokens, types, discount, weights))

    scored = blocks.join(parts, "block").mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all ``documents`` under a model of those that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(read(spark, tables, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
