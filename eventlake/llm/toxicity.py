"""Score texts for toxicity with gradient-boosted trees over a few dense features.

A lexicon is learned from labelled texts: words and beginnings of words that stand almost
only in toxic ones. A text is then described by the density of lexicon words and how near
they are to a second person, and by its rates of capitals, punctuation and words whose
spelling hides them. Boosted trees turn the features into a margin; an isotonic fit on
texts that the trees have not seen turns the margin into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.common import WORD_PATTERN, read, saved, slices

# Labelled texts that the fit may use: at most so many of each label, chosen by a hash.
SAMPLE_PER_LABEL = 10_000
SHORTEST_STEM = 4
LONGEST_STEM = 12
# A stem is in the lexicon if at least this share of the texts with it is toxic, even after
# allowing for chance in small numbers (lower end of Wilson's interval, this many deviations).
LEAST_TOXIC = 0.5
DEVIATIONS = 2.5
NEAR_WORDS = 4
TREES, DEPTH = 20, 3
TOXIC_SCORE = 0.7

# Words for a second person in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti tuyo usted "
    "ustedes vosotros os su".split()
)
# Signs written for letters, and their letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

FEATURES = [
    "lexicon_rate", "lexicon_kinds", "densest", "near_you", "you_rate", "shouted", "capitals", "exclaimed", "punctuation",
    "disguised", "repeated", "length",
]

OPENING = "\"'([{<*_-¡¿«„“‘"

_REPEATED = re.compile(r"(\w)\1\1")
_NO_LETTERS = re.compile(r"[\W\d_]+")
_MIXED = re.compile(r"[^\W\d_][0-9@$!*]+[^\W\d_]")
IN_LEXICON, SECOND, SHOUTED, CAPITAL, DISGUISED, REPEATED = (1 << i for i in range(6))


def plain_word(word: str) -> str:
    """Letters of a word in lower case, with signs that stand for letters inside it read as these."""
    if _MIXED.search(word):
        word = word.rstrip("!").translate(DISGUISES)
    return _NO_LETTERS.sub("", word.lower())


def stems(word: str) -> list[str]:
    """Beginnings of a plain word, and after a ``=`` the whole word."""
    return [word[:n] for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1)] + ([f"={word}"] if word else [])


class WordKinds(dict):
    """The kinds of each word as bits; words are remembered."""

    def __init__(self, lexicon: frozenset[str]):
        super().__init__()
        self.lexicon = lexicon
        self._heads = {stem.lstrip("=")[:SHORTEST_STEM] for stem in lexicon}

    def __missing__(self, word: str) -> int:
        plain = word.lower() if word.isalpha() else plain_word(word)
        kinds = (
            IN_LEXICON * (plain[:SHORTEST_STEM] in self._heads and not self.lexicon.isdisjoint(stems(plain)))
            | SECOND * (plain in SECOND_PERSON) | SHOUTED * (word.isupper() and len(plain) > 1) | CAPITAL * (word.lstrip(OPENING)[:1].isupper())
            | DISGUISED * (not word.isalpha() and bool(_MIXED.search(word))) | REPEATED * bool(_REPEATED.search(word))
        )
        if len(word) < 60:
            if len(self) > 300_000:
                self.clear()
            self[word] = kinds
        return kinds


def features(text: str | None, kinds: WordKinds) -> list[float]:
    """The dense features of a whole text; all 0 if it has no word."""
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    if not words:
        return [0.0] * len(FEATURES)
    found = np.fromiter(map(kinds.__getitem__, words), np.uint8, len(words))
    hits, seconds = np.flatnonzero(found & IN_LEXICON), np.flatnonzero(found & SECOND)
    n = len(words)
    near = 0
    if len(hits) and len(seconds):
        at = np.searchsorted(seconds, hits)
        gap = np.minimum(np.abs(hits - seconds[np.minimum(at, len(seconds) - 1)]), np.abs(hits - seconds[np.maximum(at - 1, 0)]))
        near = np.count_nonzero(gap <= NEAR_WORDS)
    window = np.searchsorted(hits, hits + 50) - np.arange(len(hits))
    rates = [np.count_nonzero(found & kind) / n for kind in (SHOUTED, CAPITAL, DISGUISED, REPEATED)]
    marks = sum(text.count(mark) for mark in "!?")
    return [
        len(hits) / n, float(len({words[i].lower() for i in hits})), float(window.max(initial=0)), near / n, len(seconds) / n, rates[0], rates[1],
        marks / n, sum(text.count(mark) for mark in ".,;:") / n, rates[2], rates[3], float(np.log1p(n)),
    ]


def learn_lexicon(sample: DataFrame) -> frozenset[str]:
    """Stems that stand almost only in toxic texts; ``sample`` has text and label and is bounded."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for text, label in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                words = {plain_word(word) for word in set(re.findall(WORD_PATTERN, text or ""))}
                found = sorted({stem for word in words for stem in stems(word)})
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([label] * len(found), pa.int32())], ["stem", "toxic"])

    seen = sample.select("text", "label").mapInArrow(run, "stem string, toxic int").groupBy("stem").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    share, z = F.col("toxic") / F.col("n"), DEVIATIONS
    spread = F.sqrt(share * (1 - share) / F.col("n") + z * z / (4 * F.col("n") ** 2))
    least = (share + z * z / (2 * F.col("n")) - z * spread) / (1 + z * z / F.col("n"))
    found = {row.stem for row in seen.where(least >= LEAST_TOXIC).select("stem").collect()}  # follows the bounded sample
    # A longer stem adds nothing if its beginning is there.
    return frozenset(stem for stem in found if not found.intersection(stems(stem.lstrip("="))) - {stem, f"={stem}"})


def text_features(texts: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """The features of the last column of texts, which is named text; the other columns stay."""
    others = texts.columns[:-1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = WordKinds(lexicon)
        for part in slices(batches):
            table = np.array([features(text, kinds) for text in part.column(len(others)).to_pylist()]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *(pa.array(column) for column in table.T)], [*others, *FEATURES])

    kept = ", ".join(f"{name} {kind}" for name, kind in texts.dtypes[:-1])
    return texts.mapInArrow(run, ", ".join([kept, *(f"{name} double" for name in FEATURES)]))


def _with_margin(rows: DataFrame, trees: Model) -> DataFrame:
    scored = trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    return scored.withColumn("margin", vector_to_array("rawPrediction")[1])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of docs: doc_id, score (0 to 1) and predicted (1 from a score of 0.7).

    ``labels`` has the doc_id and label (1 toxic, 0 not; other rows are left out) of texts
    to learn from; at most SAMPLE_PER_LABEL of each label are used. Equal texts get equal scores, and
    so do all texts without a word, NULL included. If only one label occurs it is the score
    of all texts, and without any labels the score is 0. Repeated rows of docs keep their own
    rows, an empty table gives none. Other columns are ignored.
    """
    rows = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    counts = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if len(counts) < 2:
        score = F.lit(float(max(counts, default=0)))
        return texts.select("doc_id", score.alias("score"), (score >= TOXIC_SCORE).cast("int").alias("predicted"))

    # Drawn by a hash of the id, with room for chance, so that only ids are looked at and only
    # drawn texts are moved.
    chance = {label: min(1.0, 0.95 * SAMPLE_PER_LABEL / n) for label, n in counts.items()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.where(place < F.when(F.col("label") == 1, chance[1]).otherwise(chance[0]))
    sample = texts.where("text is not null").join(F.broadcast(drawn), "doc_id").select("text", "label", F.xxhash64("text").alias("draw"))
    sample = saved(sample, "toxicity-sample")
    lexicon = learn_lexicon(sample)
    described = saved(text_features(sample.select("label", "draw", "text"), lexicon).coalesce(4), "toxicity-features")

    calibrates = F.pmod("draw", F.lit(4)) == 0
    trees = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described.where(~calibrates)))
    margins = _with_margin(described.where(calibrates), trees)
    curve = IsotonicRegression(labelCol="label", featuresCol="margin", predictionCol="score").fit(margins.select("label", "margin"))
    # The curve's steps, at most one for each text of the sample.
    bounds, chances = (np.array(list(values)) for values in (curve.boundaries, curve.predictions))

    @F.pandas_udf("double")
    def calibrated(margin: pd.Series) -> pd.Series:
        return pd.Series(np.interp(margin, bounds, chances))

    scored = _with_margin(text_features(texts, lexicon), trees).withColumn("score", calibrated("margin"))
    return scored.select("doc_id", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from those with ``labels`` that are not held out."""
    docs = read(spark, tables, "documents")
    held_out: Column = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read(spark, tables, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(docs, labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
