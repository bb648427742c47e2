"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import new_work_dir
from eventlake.sources.tables import table_path

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts handled at once inside a task, so that memory follows a few texts and not a whole Arrow batch.
ROWS_AT_ONCE = 256

MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a frame under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    and a result with random or unordered parts stays as it was written.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


# Maps A-Z to lower case and all white space that separates words to a space.
_PLAIN = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_FACTOR = 0x9E3779B97F4A7C15
BYTES_AT_ONCE = 1 << 20


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd factor and of its inverse, modulo 2^64."""
    up, down = np.full(size, _FACTOR, np.uint64), np.full(size, pow(_FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _hash_words(plain: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of each word of a text that has only spaces between words."""
    data = np.frombuffer(plain, np.uint8)
    space = np.ones(len(data) + 2, bool)
    np.equal(data, 32, out=space[1:-1])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(20, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES.take(data) * up[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, in order, and the number of words of each text.

    A-Z counts as lower case. Texts are joined by spaces and hashed up to a space near
    every 1 MB, so memory does not follow the longest text but its longest word.
    """
    raw = [(text or "").encode("utf-8", "replace") for text in texts]
    plain = b" ".join(raw).translate(_PLAIN)
    starts, hashes, begin = [], [], 0
    while begin < len(plain):
        end = len(plain) if len(plain) - begin <= BYTES_AT_ONCE else plain.rfind(b" ", begin, begin + BYTES_AT_ONCE) + 1
        if end == 0:  # one word is longer than that
            end = plain.find(b" ", begin + BYTES_AT_ONCE) + 1 or len(plain)
        at, found = _hash_words(plain[begin:end])
        starts.append(at + begin)
        hashes.append(found)
        begin = end
    ends = np.cumsum([len(r) + 1 for r in raw])
    before = np.searchsorted(np.concatenate([*starts, np.zeros(0, np.int64)]), ends)
    return np.concatenate([*hashes, np.zeros(0, np.uint64)]), np.diff(before, prepend=0)


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """One list per length, cut from the flat values in order."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
