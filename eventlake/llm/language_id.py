"""Language identification with a string kernel.

A passage is described by the runs of one to four characters that occur in it
(blended spectrum, presence only). The kernel of two passages is the number of runs
they share, divided by the root of the product of their numbers of runs. Ridge
regression in that kernel, one target per language against the rest, is fitted on a
bounded sample with some of its passages as Nyström landmarks.

The kernel is a dot product, so landmarks and weights multiply into one matrix of
runs by languages. Texts are cut into passages, which are scored in batches by one
matrix product; a text's score is the mean over all of its passages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.common import read, slices

LONGEST_RUN = 4
COLUMN_BITS = 14
COLUMNS = 1 << COLUMN_BITS
PASSAGE_CHARS = 1024
PASSAGES_AT_ONCE = 128
SAMPLE_PER_LANGUAGE = 400  # labelled documents that the fit may use, of each language
LANDMARKS = 400
RIDGE = 0.01
UNKNOWN = "und"
LEAST_SCORE = 0.2


@lru_cache(1)
def _lower_letters() -> np.ndarray:
    """For each code point its lower case if it is a letter, else a space."""
    return np.array([ord(chr(code).lower()[0]) if chr(code).isalpha() else 32 for code in range(0x110000)], np.uint64)


def _characters(text: str) -> np.ndarray:
    """Letters of the text in lower case, anything else as spaces; none if there is no letter."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<i4")
    letters = _lower_letters().take(codes)
    return letters if (letters != 32).any() else letters[:0]


def _mark_runs(characters: np.ndarray, presence: np.ndarray) -> None:
    """Set the columns of all runs of one passage."""
    runs, columns = characters, []
    for length in range(1, min(LONGEST_RUN, len(characters)) + 1):
        if length > 1:
            runs = runs[:-1] * np.uint64(0x9E3779B97F4A7C15) + characters[length - 1 :]
        columns.append((runs * np.uint64(0xD6E8FEB86659FD93 + 2 * length)) >> np.uint64(64 - COLUMN_BITS))
    presence[np.concatenate(columns).view(np.int64)] = 1


def _passages(characters: np.ndarray) -> list[np.ndarray]:
    """Passages of nearly equal length."""
    return np.array_split(characters, -(-len(characters) // PASSAGE_CHARS)) if len(characters) else []


def _sampled_passages(docs: DataFrame) -> DataFrame:
    """One passage of each document as a bit set of its runs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            bits, langs = [], []
            for text, lang in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                passages = _passages(_characters(text))
                if passages:
                    presence = np.zeros(COLUMNS, np.uint8)
                    _mark_runs(passages[len(text) % len(passages)], presence)
                    bits.append(np.packbits(presence).tobytes())
                    langs.append(lang)
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(bits, pa.binary())], ["lang", "runs"])

    return docs.select("text", "lang").mapInArrow(run, "lang string, runs binary")


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and the matrix (runs x languages), from rows with doc_id, text and lang.

    Only the sample reaches the Spark driver: at most ``per_language`` bit sets of 2 KB
    for each language, chosen by a hash of doc_id and text.
    """
    usable = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("doc_id", "text").alias("draw"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = usable.withColumn("place", place).where(F.col("place") <= per_language)
    rows = sorted(_sampled_passages(sample).collect(), key=lambda row: (bytes(row.runs), row.lang))
    languages = sorted({row.lang for row in rows})
    if not rows:
        return [], np.zeros((COLUMNS, 0), np.float32)
    runs = np.unpackbits(np.array([np.frombuffer(row.runs, np.uint8) for row in rows]), axis=1).astype(np.float32)
    runs /= np.sqrt(runs.sum(axis=1, keepdims=True))
    targets = np.array([[row.lang == lang for lang in languages] for row in rows], np.float64)
    chosen = np.random.default_rng(7).permutation(len(rows))[:LANDMARKS]
    landmarks = runs[chosen]
    against = (runs @ landmarks.T).astype(np.float64)
    among = (landmarks @ landmarks.T).astype(np.float64)
    system = against.T @ against + RIDGE * len(rows) * among / len(chosen) + 1e-6 * np.eye(len(chosen))
    weights = np.linalg.solve(system, against.T @ targets)
    return languages, (landmarks.T @ weights).astype(np.float32)


def _scored(presence: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    rows = presence.astype(np.float32)
    return rows @ matrix / np.sqrt(rows.sum(axis=1, keepdims=True))


def text_scores(texts: list[str | None], matrix: np.ndarray) -> list[np.ndarray | None]:
    """For each text the mean score of its passages per language; None if it has no letter."""
    totals, counts = np.zeros((len(texts), matrix.shape[1])), np.zeros(len(texts))
    presence, owners = np.zeros((PASSAGES_AT_ONCE, COLUMNS), np.uint8), []

    def flush() -> None:
        np.add.at(totals, owners, _scored(presence[: len(owners)], matrix))
        presence[:] = 0
        owners.clear()

    for i, text in enumerate(texts):
        for passage in _passages(_characters(text or "")):
            _mark_runs(passage, presence[len(owners)])
            owners.append(i)
            counts[i] += 1
            if len(owners) == PASSAGES_AT_ONCE:
                flush()
    if owners:
        flush()
    return [total / n if n else None for total, n in zip(totals, counts, strict=True)]


def identify_languages(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """One row per row of docs: doc_id, lang_pred, score.

    The model learns from the rows of docs for which ``learn_from`` holds and lang is not
    NULL; a prediction uses the text alone. ``score`` is between 0 and 1. Texts that are
    NULL or have no letter, and all texts if nothing could be learned, are ``und`` with
    score 0. Equal texts get equal results; the first language by name wins a tie. Other
    columns of docs are ignored.
    """
    languages, matrix = fit(docs.where(learn_from if learn_from is not None else F.lit(True)))
    model = docs.sparkSession.sparkContext.broadcast(matrix)  # 64 KB for each language

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            names, scores = [], []
            for found in text_scores(part.column(1).to_pylist(), model.value):
                best = int(found.argmax()) if found is not None and len(languages) else None
                names.append(UNKNOWN if best is None else languages[best])
                scores.append(0.0 if best is None else float(min(1.0, max(0.0, found[best]))))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of docs whose language can be told, unchanged and with all their columns.

    The model learns from all rows with a lang. Rows are dropped if the text is NULL or has no
    letter, or if no language reaches ``least_score``, which takes a text unlike all of them.
    Without any labelled row nothing can be told and nothing is dropped.
    """
    languages, matrix = fit(docs)
    if not languages:
        return docs
    model = docs.sparkSession.sparkContext.broadcast(matrix)  # 64 KB for each language

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            scores = text_scores(part.column("text").to_pylist(), model.value)
            yield part.filter(pa.array([found is not None and bool(found.max() >= least_score) for found in scores], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of all ``documents``, learned from those that are not held out."""
    docs = read(spark, tables, "documents")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    found = identify_languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
