"""Webhook deliveries classified as they arrive, with each order's latest callback outcome kept current.

A delivery logged twice keeps its ``seq``, and the repeat is dropped however late either arrives. For that
the state holds every seq, a few bytes each; a watermark would bound it but lose late deliveries. The per-reference summary is a streaming aggregation in update mode,
checkpointed; each batch writes only the references it changed, and readers take each reference's
latest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.operators.payments import callback_columns
from sokoflow.streaming.common import file_stream, latest_per_key, read_batches, run_available, write_batch

SUMMARY_SCHEMA = "external_reference string, callbacks bigint, successes bigint, last_class string, last_seq bigint, last_success_receipt string"


def summary(classified: DataFrame) -> DataFrame:
    key = F.struct(F.col("ts"), F.col("seq"))
    ok = F.col("class") == "success"
    return classified.filter(F.col("class") != "invalid").groupBy("external_reference").agg(
        F.count(F.lit(1)).alias("callbacks"),
        F.count_if(ok).alias("successes"),
        F.max_by(F.struct(F.col("class"), F.col("seq")), key).alias("__last"),
        F.max_by(F.struct(F.col("receipt")), F.when(ok, key)).alias("__receipt"),
    ).select(
        "external_reference", "callbacks", "successes", F.col("__last.class").alias("last_class"),
        F.col("__last.seq").alias("last_seq"), F.col("__receipt.receipt").alias("last_success_receipt"),
    )


def start(spark: SparkSession, source_dir: str, state_root: str, checkpoint: str, max_files_per_trigger: int | None = None):
    stream = file_stream(spark, source_dir, "payment_callbacks", max_files_per_trigger)
    deduped = stream.dropDuplicates(["seq"])
    agg = summary(callback_columns(deduped))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, state_root, "callback_summary", batch_id)

    return run_available(agg.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def current_summary(spark: SparkSession, state_root: str) -> DataFrame:
    return latest_per_key(read_batches(spark, state_root, "callback_summary", SUMMARY_SCHEMA), ["external_reference"])


def _summary_sql() -> str:
    from sokoflow.operators.payments import CALLBACK_CLASSIFY_SQL

    return f"""
WITH cls AS ({CALLBACK_CLASSIFY_SQL}),
k AS (SELECT * FROM cls WHERE class <> 'invalid'),
lastc AS (SELECT external_reference, class AS last_class, seq AS last_seq FROM
          (SELECT *, row_number() OVER (PARTITION BY external_reference ORDER BY ts DESC, seq DESC) AS n FROM k) WHERE n = 1),
lasts AS (SELECT external_reference, receipt AS last_success_receipt FROM
          (SELECT *, row_number() OVER (PARTITION BY external_reference ORDER BY ts DESC, seq DESC) AS n FROM k WHERE class = 'success') WHERE n = 1),
cnt AS (SELECT external_reference, count(*) AS callbacks, count(*) FILTER (WHERE class = 'success') AS successes FROM k GROUP BY 1)
SELECT cnt.external_reference, callbacks, successes, last_class, last_seq, last_success_receipt
FROM cnt JOIN lastc USING (external_reference) LEFT JOIN lasts USING (external_reference)
"""


# Final summary after all input, stated over the whole callback table.
CALLBACK_STREAM_SQL = _summary_sql()
