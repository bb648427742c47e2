"""Token counts from a cache keyed by content and tokenizer.

The cache is a Parquet table of (content digest, tokenizer digest, count). A run
joins the digests of its texts to it, encodes each text that is missing once, however
many documents share it, appends the new counts and reads all counts from the cache.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.common import read, slices
from eventlake.session import new_work_dir
from eventlake.sources.fs import FileSystem

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"
TOKEN_LIMIT = 4096
WORDS_REMEMBERED = 300_000

# A space after anything but a space (or the mark that stands for one) and before more text.
_WORD_START = re.compile("(?<=[^ ▁]) (?=.)", re.DOTALL)


def _piece_counter(model: bytes) -> Callable[[list[str]], list[int]]:
    """Counts for a sentencepiece model.

    If no piece of the vocabulary runs from one word into the next, words are encoded
    one by one and their counts remembered; the sum is the count of the text.
    """
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (encoder.id_to_piece(i) for i in range(encoder.get_piece_size()))
    probe = "a  b　c½\n d "
    plain = encoder.normalize(probe) == "▁" + probe.replace(" ", "▁")
    if not plain or any(re.search("[^▁]▁", piece) for piece in pieces):
        return lambda texts: [len(ids) for ids in encoder.encode(texts, num_threads=1)]

    known: dict[str, int] = {}

    def count(text: str) -> int:
        total = 0
        for word in _WORD_START.split(text):
            n = known.get(word)
            if n is None:
                n = len(encoder.encode(word))
                if len(word) < 100:
                    if len(known) >= WORDS_REMEMBERED:
                        known.clear()
                    known[word] = n
            total += n
        return total

    return lambda texts: [count(text) for text in texts]


def _json_counter(model: bytes) -> Callable[[list[str]], list[int]]:
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_str(model.decode())
    encoder.no_truncation()
    encoder.no_padding()
    return lambda texts: [len(e.ids) for e in encoder.encode_batch(texts, add_special_tokens=False)]


@lru_cache(2)
def token_counter(model: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts, for the bytes of a .json or .model file."""
    return _json_counter(model) if model.lstrip()[:1] == b"{" else _piece_counter(model)


def _encoded(misses: DataFrame, model: bytes) -> DataFrame:
    shared = misses.sparkSession.sparkContext.broadcast(model)  # one vocabulary file

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(shared.value)
        for part in slices(batches):
            counts = count(part.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    return misses.select("content", "text").mapInArrow(run, "content binary, n_tokens long")


def count_tokens(docs: DataFrame, model: bytes, cache: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per row of docs: doc_id, n_bytes, n_tokens, over_limit.

    ``model`` holds the bytes of the tokenizer's file, ``cache`` names the folder of the
    cache table, which is made if it is missing. Counts are those of the tokenizer's
    library for the whole text without added tokens. NULL counts as the empty text.
    Repeated rows and equal texts are encoded once and keep their own rows. Two runs that
    append the same text at once do no harm. Other columns of docs are ignored.
    """
    spark = docs.sparkSession
    tokenizer = hashlib.sha256(model).hexdigest()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"))

    def counts() -> DataFrame:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == tokenizer)
        return stored.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    misses = keyed.select("content", "text")
    if FileSystem(spark, cache).exists(cache):
        misses = misses.join(counts(), "content", "left_anti")
    misses = misses.groupBy("content").agg(F.any_value("text").alias("text"))
    _encoded(misses, model).withColumn("tokenizer", F.lit(tokenizer)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    sized = keyed.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
    counted = sized.join(counts(), "content")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all ``documents``; the tokenizer is piece_bpe_32k.model in TOKENIZER_DIR unless named."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(tokenizer, "rb") as file:
        model = file.read()
    return count_tokens(read(spark, tables, "documents"), model, new_work_dir(spark, "token-counts"))
