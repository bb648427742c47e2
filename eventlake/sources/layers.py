"""Reading the layer folders (Bronze, Silver, Quarantine, Gold) as tables or streams.

Every read declares the layer's schema. Layers written by the pipeline hold
one ``micro_batch=N`` folder per published micro-batch; that partition
column is dropped from reads, since the batch columns inside the rows
(``ingest_batch``, ``batch_id``) are what the stages key on.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.schemas import GOLD_SCHEMA, columns, schema_text
from eventlake.sources.fs import FileSystem
from eventlake.sources.tables import read_parquet_stream


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A layer folder as a batch table under its fixed schema (the publish column left out)."""
    return spark.read.schema(schema).parquet(path).select(*columns(schema))


def read_layer_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Tail a layer folder as a stream under its fixed schema (no inference)."""
    return read_parquet_stream(spark, path, schema, max_files_per_trigger).select(*columns(schema))


# Scheme and host of a file's URI; local paths occur both as file:/ and as file:///.
_SCHEME_AND_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"

# Partition column of the Gold folder: a ``gold_batch=N`` folder per Gold batch, in that of its micro-batch.
GOLD_PARTITION = "gold_batch"


def read_gold_files(spark: SparkSession, gold_path: str, batches: list[int] | None = None) -> DataFrame:
    """Gold rows with ``source_file``, the holding file's path relative to the Gold folder.

    Only ``*.parquet`` files are read, and Spark's listing already skips
    ``_temporary`` attempts and names starting with ``_`` or ``.``. With
    ``batches``, only those ``gold_batch=N`` folders are read (partition
    pruning, no other file is opened).
    """
    prefix = re.sub(_SCHEME_AND_HOST, "", FileSystem(spark, gold_path).qualify(gold_path)).rstrip("/") + "/"
    df = spark.read.schema(GOLD_SCHEMA).option("pathGlobFilter", "*.parquet").parquet(gold_path)
    if batches is not None:
        df = df.filter(F.col(GOLD_PARTITION).isin([int(b) for b in batches]))
    rel = F.substring(F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, ""), len(prefix) + 1, 2**31 - 1)
    return df.select(*columns(GOLD_SCHEMA), rel.alias("source_file"))


def gold_batches_on_disk(spark: SparkSession, gold_path: str) -> DataFrame:
    """``batch_id`` of every Gold batch with a finished data file, from the file listing; no file is opened."""
    listed = None
    if FileSystem(spark, gold_path).exists(gold_path):
        listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(gold_path)
    if listed is None or GOLD_PARTITION not in listed.columns:
        return spark.createDataFrame([], "batch_id bigint")
    return listed.select(F.col(GOLD_PARTITION).cast("bigint").alias("batch_id")).distinct()


def profile(df: DataFrame, layer: str) -> DataFrame:
    """Row count and schema text of one layer as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(layer).alias("layer"), "n_rows", F.lit(schema_text(df.schema)).alias("schema_text")
    )


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows of a layer; with ``order_by`` a repeatable top-n, planned without a full sort."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
