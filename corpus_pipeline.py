"""Prepare a training corpus: keep known languages, drop near-duplicates and benchmark leaks, mix the sources.

Each stage takes (spark, docs, folder of tables) and works on what the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.common import read, saved
from eventlake.llm.decontamination import find_benchmark_items
from eventlake.llm.language_id import keep_identified
from eventlake.llm.mixing import mix_sources
from eventlake.llm.near_duplicates import near_duplicates


def known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language can be told."""
    return keep_identified(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates, on shingles of five words; one row of each doc_id."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    leaks = find_benchmark_items(docs, read(spark, tables, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of the mix, with the number of times it repeats each in ``copies``, which replaces a column of that name."""
    copies = mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    return docs.drop("copies").join(copies, "doc_id")


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The table ``documents`` after all stages; each stage's result is written and read again."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
