"""Document fingerprints as threshold-scaled sketches.

A text's shingles are its runs of 16 bytes. The sketch keeps every shingle hash
below a fixed fraction of the hash range, so two sketches of very different texts
stay comparable and the sketch of several texts is the union of theirs. Only very short
texts, of about 500 bytes or less, have too few hashes below the threshold. They keep their
64 smallest instead; the largest of these is then the text's threshold. Likeness and containment compare two sketches below
the lower of their thresholds.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.common import mix, read, saved, slices

SHINGLE_BYTES = 16
KEPT_FRACTION = 8  # one hash in so many
THRESHOLD = (1 << 32) // KEPT_FRACTION
LEAST_KEPT = 64
BYTES_AT_ONCE = 1 << 18

_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))


def _shingle_hashes(data: np.ndarray) -> np.ndarray:
    """32-bit hashes of all runs of 16 bytes, by doubling runs of 1, 2, 4 and 8."""
    runs, length = _BYTE_HASHES.take(data), 1
    while length < SHINGLE_BYTES:
        factor = np.uint64(pow(0x9E3779B97F4A7C15, length, 1 << 64))
        runs = runs[:-length] * factor + runs[length:]
        length *= 2
    runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return runs.view(np.uint32)[1::2]  # the upper halves


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def sketch(text: str) -> np.ndarray:
    """The sorted distinct hashes that the sketch of a text keeps; none for an empty text."""
    raw = text.encode("utf-8", "replace")
    if not raw:
        return np.zeros(0, np.uint32)
    data = np.frombuffer(raw.ljust(SHINGLE_BYTES, b"\0"), np.uint8)
    kept = []
    for start in range(0, len(data) - SHINGLE_BYTES + 1, BYTES_AT_ONCE):
        hashes = _shingle_hashes(data[start : start + BYTES_AT_ONCE + SHINGLE_BYTES - 1])
        below = _distinct(hashes[hashes < THRESHOLD])
        kept.append(below if len(below) >= LEAST_KEPT else _distinct(hashes)[:LEAST_KEPT])
    return _trimmed(_distinct(np.concatenate(kept)) if len(kept) > 1 else kept[0])


def _trimmed(hashes: np.ndarray) -> np.ndarray:
    return hashes[: max(LEAST_KEPT, int(np.searchsorted(hashes, THRESHOLD)))]


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts taken together."""
    return _trimmed(np.union1d(a, b))


def _limit(hashes: np.ndarray) -> int:
    """Below or at this value the sketch holds every hash of its text."""
    if len(hashes) < LEAST_KEPT:
        return 1 << 32
    return max(int(hashes[-1]), THRESHOLD - 1)


def _common(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    limit = min(_limit(a), _limit(b))
    a, b = a[: np.searchsorted(a, limit, "right")], b[: np.searchsorted(b, limit, "right")]
    both = np.concatenate([a, b])
    both.sort()
    return int(np.count_nonzero(both[1:] == both[:-1])), len(a), len(b)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles among all of both texts; 1 for two empty texts."""
    common, in_a, in_b = _common(a, b)
    return common / (in_a + in_b - common) if in_a + in_b else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the shingles of a that b holds; 1 for an empty a."""
    common, in_a, _ = _common(a, b)
    return common / in_a if in_a else 1.0


def as_text(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def _beside_next(docs: DataFrame) -> DataFrame:
    """Rows (block, guest, doc_id, text) in which each document is followed by the next one.

    Blocks are ranges of doc_id. The first document of a block is also a guest at the
    end of the block before, the very first one at the end of the last, so that one
    shuffle brings every pair of neighbours together.
    """
    blocks = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)], 10_000)).first()[0] or []
    bounds = F.array(*[F.lit(b).cast("long") for b in sorted(set(bounds))])
    block = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(bounds, lambda b: b < F.col("doc_id"))))
    docs = docs.withColumn("block", block)

    by_block = Window.orderBy("block")  # one row per block
    firsts = docs.groupBy("block").agg(F.min(F.coalesce("doc_id", F.lit(-(1 << 63)))).alias("first"))
    host = F.coalesce(F.lag("block").over(by_block), F.max("block").over(Window.partitionBy()))
    firsts = saved(firsts.withColumn("host", host), "fingerprint-blocks")
    hosts = F.broadcast(firsts.select("block", "first", "host"))  # as many rows as blocks
    is_first = F.coalesce("doc_id", F.lit(-(1 << 63))) == F.col("first")
    here = F.struct(F.col("block").alias("block"), F.lit(False).alias("guest"))
    there = F.struct(F.col("host").alias("block"), F.lit(True).alias("guest"))
    placed = docs.join(hosts, "block").withColumn("place", F.explode(F.when(is_first, F.array(here, there)).otherwise(F.array(here))))
    return placed.select("place.block", "place.guest", "doc_id", "text")


def edited_text(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before = None  # block, doc_id, text and sketch of the document just read
    for part in slices(batches):
        rows = []
        for block, guest, doc_id, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
            own = sketch(text)
            if before is not None and before[0] == block:
                rows.append(_compared(*before[1:], text, own))
            before = None if guest else (block, doc_id, text, own)
        columns = list(zip(*rows, strict=True)) or [()] * len(_COMPARED)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _COMPARED.values(), strict=True)], list(_COMPARED))


def _compared(doc_id: int | None, text: str, own: np.ndarray, following: str, next_own: np.ndarray) -> tuple:
    edited = edited_text(text, following)
    changed = sketch(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
    return doc_id, len(text), digest, as_text(own), as_text(changed), likeness(own, changed), likeness(own, next_own)


_COMPARED = {
    "doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
    "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64(),
}


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited copy of it, and compare it with both that and the next document.

    One row per row of docs: doc_id, n_chars (code points), edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next. The edited copy has the last half of the
    text replaced by the start of the next document in order of doc_id; the last document
    is followed by the first. NULL texts count as empty; empty texts have an empty
    fingerprint and are alike to each other only. Repeated doc_ids follow each other in
    order of their text; rows without a doc_id come first. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = _beside_next(docs).repartition("block").sortWithinPartitions("block", "guest", "doc_id", "text")
    return rows.mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all ``documents`` and their edited copies."""
    return compare_fingerprints(read(spark, tables, "documents"))
