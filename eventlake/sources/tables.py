"""Readers for tables kept as Parquet under one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlake import schemas
from eventlake.sources.fs import FileSystem

# Fixed schemas of the pipeline's own tables, declared instead of inferred.
PIPELINE_TABLE_SCHEMAS: dict[str, StructType] = {
    "order_event_messages": schemas.TOPIC_SCHEMA,
    "bronze_order_events": schemas.BRONZE_SCHEMA,
    "silver_order_events": schemas.SILVER_SCHEMA,
    "gold_order_deltas": schemas.GOLD_FILE_SCHEMA,
    "order_summary_served": schemas.SERVING_SCHEMA,
    "merged_batches": schemas.LEDGER_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, under its fixed schema when it is a pipeline table."""
    reader = spark.read
    schema = PIPELINE_TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_parquet_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Tail Parquet files as a stream: a folder, or one file, which Spark reads only by way of its folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    if FileSystem(spark, path).is_file(path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
