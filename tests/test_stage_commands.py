"""The stage and loader commands, and what happens when two loaders write at once."""

from __future__ import annotations

import pytest

from eventlake.schemas import GOLD_SCHEMA, LEDGER_SCHEMA, SERVING_SCHEMA
from eventlake.sources.layers import read_gold_files
from tests.helpers import bronze


def test_gold_file_paths_are_relative(spark, workdir):
    gold = f"{workdir}/_temporary/gold"
    spark.createDataFrame([], GOLD_SCHEMA).union(spark.range(1).selectExpr("'o'", "'c'", "1L", "1.0", "0L")).selectExpr(
        "*", "0 AS gold_batch").write.partitionBy("gold_batch").parquet(gold)
    assert [r.source_file.split("/")[0] for r in read_gold_files(spark, gold).collect()] == ["gold_batch=0"]
