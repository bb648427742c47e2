"""Align the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, a group
of tokens that stand for each other is complete; tokens whose bytes overlap are linked.

For each pair of token ids there is an inverted list of the documents that link them, kept
as compressed bitmaps: the places of the bytes that are not zero, and these bytes. A link
may occur many times in a document, so the list has planes, one for each binary digit of
that number. Documents are numbered inside blocks of bounded size. Slices of a block are
merged by OR, counting bits gives the numbers of documents and links of a pair, and the
totals travel back along the bitmaps to the documents.
"""

from __future__ import annotations

import gc
import hashlib
import os
import re
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.common import read, saved, slices

BLOCK_LINKS = 4_000_000
BLOCK_DOCUMENTS = 1 << 19  # as many as two bytes can place, eight to a byte
WORDS_REMEMBERED = 400_000
LONGEST_REMEMBERED = 60

# A space after text and before more of it: no token of either tokenizer runs across its left side.
_WORD_START = re.compile(r"(?<=[^\s▁])(?= .)", re.DOTALL)

# One plane of a pair in a block: plane number, place of a byte in the bitmap, the byte.
_PLANE, _PLACE = 24, 8


def _byte_characters() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Tokens of single words under both tokenizers, and how they overlap. Words are remembered."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already

        self._a = Tokenizer.from_str(byte_level.decode())
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        characters = _byte_characters()
        self._a_bytes = [b""] * self._a.get_vocab_size()
        for token, i in self._a.get_vocab().items():
            self._a_bytes[i] = bytes(characters[c] for c in token) if all(c in characters for c in token) else token.encode()
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self._b_bytes = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self._b.id_to_piece(i) for i in range(self._b.get_piece_size()))
        ]
        self._known: dict[str, tuple | None] = {}
        # Words can be encoded one by one if no piece runs from one into the next.
        self._by_word = not any(re.search("[^▁]▁", self._b.id_to_piece(i)) for i in range(self._b.get_piece_size()))

    def _align(self, words: list[str]) -> list[tuple | None]:
        """For each word, which begins with a space: numbers of tokens and groups, links, groups as text."""
        found, a_of, b_of = [], self._a_bytes.__getitem__, self._b_bytes.__getitem__
        encoded = self._a.encode_batch_fast(words, add_special_tokens=False)
        for word, a, b in zip(words, (e.ids for e in encoded), self._b.encode([word[1:] for word in words], num_threads=1), strict=True):
            a_bytes, b_bytes = [*map(a_of, a)], [*map(b_of, b)]
            same = b"".join(a_bytes) == word.encode("utf-8", "replace") == b"".join(b_bytes)
            found.append(_aligned(a, b, [*map(len, a_bytes)], [*map(len, b_bytes)]) if same else None)
        return found

    def words(self, texts: list[str]) -> list[list[tuple | None]]:
        """The aligned words of each text."""
        if len(self._known) > WORDS_REMEMBERED:
            self._known.clear()
        split = [_WORD_START.split(" " + text) if self._by_word else [" " + text] for text in texts]
        known, now = self._known, {}
        missing = [word for word in dict.fromkeys(word for words in split for word in words) if word not in known]
        for start in range(0, len(missing), 1024):
            part = missing[start : start + 1024]
            for word, aligned in zip(part, self._align(part), strict=True):
                (known if len(word) <= LONGEST_REMEMBERED else now)[word] = aligned
        return [[known[word] if word in known else now[word] for word in words] for words in split]


def _aligned(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> tuple[int, int, int, bytes, str]:
    """Numbers of tokens and groups, the linked id pairs (A in the upper half) and the groups as text.

    Every stretch between two neighbouring token ends, of either kind, lies in one token of
    each, and every overlap is one such stretch.
    """
    links, groups, n = array("Q"), [], len(a)
    i = j = a_start = b_start = 0
    ahead = a_sizes[0] - b_sizes[0]  # bytes by which A's token ends later than B's
    while True:
        links.append(a[i] << 32 | b[j])
        if ahead == 0:
            i, j = i + 1, j + 1
            if i - a_start == j - b_start == 1:
                groups.append(f"{a[a_start]}|{b[b_start]}")
            else:
                groups.append(f"{str(a[a_start:i])[1:-1]}|{str(b[b_start:j])[1:-1]}")
            if i == n:
                return i, j, len(groups), links.tobytes(), ";".join(groups).replace(" ", "")
            a_start, b_start = i, j
            ahead = a_sizes[i] - b_sizes[j]
        elif ahead < 0:
            i += 1
            ahead += a_sizes[i]
        else:
            j += 1
            ahead -= b_sizes[j]


@lru_cache(1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _counted(pairs: np.ndarray, places: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (pair, place) in order, with the sum of their times."""
    order = np.lexsort((places, pairs))
    pairs, places, times = pairs[order], places[order], times[order]
    first = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (places[1:] != places[:-1]))) if len(pairs) else np.zeros(0, np.int64)
    return pairs[first], places[first], np.add.reduceat(times, first) if len(first) else times


def pack_planes(pairs: np.ndarray, places: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bitmaps of distinct (pair, place) in order: distinct pairs, where the bitmaps of each begin, all bitmap entries."""
    rows, planes = [], []
    for plane in range(int(times.max()).bit_length() if len(times) else 0):
        has = np.flatnonzero(times >> plane & 1)
        rows.append(has)
        planes.append(np.full(len(has), plane))
    row, plane = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (rows, planes))
    entry = plane.astype(np.uint32) << np.uint32(_PLANE) | (places[row] >> 3).astype(np.uint32) << np.uint32(_PLACE)
    bits = (1 << (places[row] & 7)).astype(np.uint32)
    order = np.lexsort((entry, pairs[row]))
    pair, entry, bits = pairs[row][order], entry[order], bits[order]
    first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (entry[1:] != entry[:-1]))) if len(pair) else np.zeros(0, np.int64)
    merged = entry[first] | np.bitwise_or.reduceat(bits, first) if len(first) else entry
    distinct, starts = np.unique(pair[first], return_index=True)
    return distinct, np.append(starts, len(merged)), merged


def unpack_planes(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each set bit: the entry it stands in, the document's place, and what the bit counts for."""
    bits = np.unpackbits((entries & np.uint32(255)).astype(np.uint8)[:, None], axis=1, bitorder="little")
    entry, bit = np.nonzero(bits)
    places = (entries[entry] >> np.uint32(_PLACE) & np.uint32(0xFFFF)).astype(np.int64) * 8 + bit
    return entry, places, np.int64(1) << (entries[entry] >> np.uint32(_PLANE)).astype(np.int64)


_DOCUMENT = {"place": pa.int32(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string()}
_LIST = {"a": pa.int32(), "b": pa.int32(), "n_docs": pa.int64(), "n_times": pa.int64(), "planes": pa.binary()}
_ROWS = "block string, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a int, b int, n_docs long, n_times long, planes binary"


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _batch(block: str, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    types = _DOCUMENT | _LIST
    return pa.RecordBatch.from_arrays([pa.array([block] * n), *(columns.get(name, pa.nulls(n, kind)) for name, kind in types.items())], ["block", *types])


class _Block:
    """Gathers the documents and links of a block."""

    def __init__(self) -> None:
        self.name, self.documents, self.parts, self.size = uuid.uuid4().hex, 0, [], 0

    def add(self, ids: pa.Array, aligned: list[list[tuple | None]]) -> pa.RecordBatch:
        rows, links = [], []
        for words in aligned:
            if not words or None in words:
                rows.append((0, 0, 0, 0, ""))
                links.append(b"")
                continue
            counts_a, counts_b, groups, linked, texts = zip(*words, strict=True)
            links.append(b"".join(linked))
            rows.append((sum(counts_a), sum(counts_b), sum(groups), len(links[-1]) // 8, hashlib.sha256(";".join(texts).encode()).hexdigest()))
        sizes = np.array([len(x) // 8 for x in links], np.int64)
        places = np.arange(self.documents, self.documents + len(rows))
        pairs = np.frombuffer(b"".join(links), np.uint64)
        self.parts.append(_counted(pairs, np.repeat(places, sizes), np.ones(len(pairs), np.int64)))
        self.documents += len(rows)
        self.size += len(self.parts[-1][0])
        columns = [pa.array(places, pa.int32()), ids, *(pa.array(column) for column in zip(*rows, strict=True))]
        return _batch(self.name, dict(zip(_DOCUMENT, columns, strict=True)))

    def lists(self) -> pa.RecordBatch:
        pairs, places, times = _counted(*(np.concatenate(column) for column in zip(*self.parts, strict=True)))
        distinct, starts, entries = pack_planes(pairs, places, times)
        firsts = np.searchsorted(pairs, distinct)
        n_docs = np.diff(np.append(firsts, len(pairs)))
        values = np.bitwise_count(entries & np.uint32(255)).astype(np.int64) << (entries >> np.uint32(_PLANE)).astype(np.int64)
        n_times = np.add.reduceat(values, starts[:-1]) if len(distinct) else values
        planes = pa.Array.from_buffers(pa.binary(), len(distinct), [None, pa.py_buffer((starts * 4).astype(np.int32)), pa.py_buffer(entries.tobytes())])
        columns = [pa.array((distinct >> np.uint64(32)).astype(np.int32)), pa.array((distinct & np.uint64(0xFFFFFFFF)).astype(np.int32)), pa.array(n_docs), pa.array(n_times), planes]
        return _batch(self.name, dict(zip(_LIST, columns, strict=True)))


def _aligned_blocks(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """A row for each document and, for each block, one for each pair of linked ids."""
    models = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))  # two vocabulary files

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # nothing here refers to itself, and a collection would walk through all remembered words
        try:
            yield from aligned(batches)
        finally:
            gc.enable()

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(*models.value), _Block()
        for part in slices(batches):
            texts = part.column(1).to_pylist()
            start = 0
            while start < len(texts):  # long texts are taken in smaller steps
                end, size = start, 0
                while end < len(texts) and (end == start or size < 1_000_000):
                    size += len(texts[end] or "")
                    end += 1
                aligned = [words if text else [] for text, words in zip(texts[start:end], aligner.words([t or "" for t in texts[start:end]]), strict=True)]
                yield block.add(part.column(0).slice(start, end - start), aligned)
                start = end
            if block.size >= BLOCK_LINKS or block.documents + len(texts) > BLOCK_DOCUMENTS - 1024:
                yield block.lists()
                block = _Block()
        if block.documents:
            yield block.lists()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, _ROWS)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """For each pair of linked ids: a, b, documents and links that have it, and the most links of any pair with that b."""
    counts = blocks.where("a is not null").groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_times").alias("links"))
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(most, "b")


def _returned(rows: pa.Table) -> pa.Table:
    """The documents of one block with what the counts of their links add up to."""
    lists, documents, scores = (rows.filter(pc.is_valid(rows.column(name))) for name in ("planes", "place", "links"))
    lists, scores = (part.sort_by([("a", "ascending"), ("b", "ascending")]) for part in (lists, scores))  # the same pairs
    n_best, count_sum = np.zeros(len(documents), np.int64), np.zeros(len(documents), np.int64)
    if len(lists):
        planes = pa.concat_arrays(lists.column("planes").chunks)
        offsets = np.frombuffer(planes.buffers()[1], np.int32)[planes.offset : planes.offset + len(planes) + 1]
        entries = np.frombuffer(planes.buffers()[2], np.uint32, (offsets[-1] - offsets[0]) // 4, offsets[0])
        links, most = (scores.column(name).to_numpy() for name in ("links", "most"))
        owner = np.repeat(np.arange(len(lists)), np.diff(offsets) // 4)
        for start in range(0, len(entries), 1 << 20):
            entry, places, times = unpack_planes(entries[start : start + (1 << 20)])
            of = owner[start + entry]
            np.add.at(count_sum, places, times * links[of])
            np.add.at(n_best, places, times * (links[of] == most[of]))
    at = documents.column("place").to_numpy()
    sums = {"n_best": pa.array(n_best[at]), "count_sum": pa.array(count_sum[at])}
    names = [field.strip().split()[0] for field in _ALIGNED.split(",")]
    return pa.table([sums[name] if name in sums else documents.column(name) for name in names], names)


def align_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """One row per row of docs: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    A encodes a space and the text with the byte-level vocabulary ``byte_level`` (the bytes of
    a .json file), B the text with the sentencepiece model ``pieces``, which adds the space;
    both without special tokens, whose strings are plain text. ``count_sum`` adds up, over
    the document's links, how many links of the whole corpus join the same two ids;
    ``n_best`` counts the links whose pair is the most frequent one of its B id (or as
    frequent). ``groups_sha256`` is the digest of all groups.

    A text that is NULL or empty, or that the tokens of A or B do not give back byte for
    byte, has no tokens: all its numbers are 0 and the digest is the empty text. Repeated
    rows count each time and keep their own rows, also with equal or NULL doc_ids. An empty
    table gives no rows. Other columns are ignored.
    """
    blocks = saved(_aligned_blocks(docs, byte_level, pieces), "aligned-blocks")
    counts = saved(pair_counts(blocks), "aligned-pairs").select("a", "b", "links", "most")
    lists = blocks.where("a is not null").select("block", "a", "b", "planes")
    scores = lists.select("block", "a", "b").join(counts, ["a", "b"])
    documents = blocks.where("a is null").select("block", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    everything = documents.unionByName(lists, allowMissingColumns=True).unionByName(scores, allowMissingColumns=True)
    return everything.groupBy("block").applyInArrow(_returned, _ALIGNED)


def document_token_alignments(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Token alignments of all ``documents`` between byte_bpe_50k.json and piece_bpe_32k.model in a folder (default: TOKENIZER_DIR)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    models = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            models.append(file.read())
    return align_tokens(read(spark, tables, "documents"), *models)
