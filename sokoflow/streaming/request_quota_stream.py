"""API requests counted per client and 15-minute window from the live request stream.

The event-time watermark lag must be at least the feed's largest lateness, so no row is dropped as
late; repeated log lines (same seq) are dropped within the watermark. Windows are emitted in append
mode once the watermark passes their end; only windows over the quota are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.operators.requests import QUOTA_LIMIT, QUOTA_WINDOW_MINUTES, is_api
from sokoflow.streaming.common import file_stream, read_batches, run_available, write_batch

OUTPUT_SCHEMA = "client string, window_start timestamp, requests bigint, excess bigint"


def over_quota(requests: DataFrame, watermark: str) -> DataFrame:
    counted = requests.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(["seq"]).filter(is_api(F.col("path")))
    per_window = counted.groupBy(F.window("ts", f"{QUOTA_WINDOW_MINUTES} minutes"), "client").agg(F.count(F.lit(1)).alias("requests"))
    return per_window.filter(F.col("requests") > QUOTA_LIMIT).select(
        "client", F.col("window.start").alias("window_start"), "requests", (F.col("requests") - QUOTA_LIMIT).alias("excess")
    )


def start(spark: SparkSession, source_dir: str, state_root: str, checkpoint: str, watermark: str, max_files_per_trigger: int | None = None):
    stream = file_stream(spark, source_dir, "api_requests", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, state_root, "over_quota", batch_id)

    return run_available(over_quota(stream, watermark).writeStream.outputMode("append").foreachBatch(sink), checkpoint)


def emitted(spark: SparkSession, state_root: str) -> DataFrame:
    return read_batches(spark, state_root, "over_quota", OUTPUT_SCHEMA).drop("batch")

# Windows over the quota after all input, stated over the whole request table.
REQUEST_QUOTA_STREAM_SQL = """
WITH c AS (SELECT DISTINCT seq, ts, client FROM (SELECT DISTINCT ON (seq) * FROM api_requests) WHERE starts_with(path, '/api/')),
w AS (SELECT client, make_timestamp((floor(epoch_us(ts) / 900000000) * 900000000)::BIGINT) AS window_start FROM c)
SELECT client, window_start, count(*) AS requests, count(*) - 100 AS excess FROM w GROUP BY 1, 2 HAVING count(*) > 100
"""
