"""Shared pieces of the streaming jobs: file sources with declared schemas and per-batch folders.

Each micro-batch writes its outputs under ``batch=<id>``, overwriting that folder, so a batch that is
retried after a failure replaces its own earlier attempt instead of adding to it. Readers take, per
key, the row of the highest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.session import configure
from sokoflow.sources.schemas import TABLES


def file_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream with the declared schema of ``table``."""
    configure(spark)
    reader = spark.readStream.schema(TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch={batch_id:09d}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, name, batch_id))


def read_batches(spark: SparkSession, root: str, name: str, schema: str | None = None, upto: int | None = None) -> DataFrame:
    """All batch folders of ``name`` (optionally those up to ``upto``), with a ``batch`` column."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch int")
    df = reader.option("basePath", f"{root}/{name}").parquet(f"{root}/{name}/batch=*")
    return df.filter(F.col("batch") <= upto) if upto is not None else df


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the highest batch."""
    cols = [c for c in df.columns if c not in keys and c != "batch"]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("__r")).select(*keys, "__r.*")


def run_available(query_builder, checkpoint: str):
    """Start a query that processes everything available, then stops; wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
