"""Checkouts accepted continuously as request files arrive.

Each micro-batch appends its rows to a checkout log, then re-decides every checkout whose
``external_reference`` the batch touched, from the whole log of that reference. The log and the
stored order ids are keyed by reference, so a batch reads only the rows of the references it touches,
however long the history is (see ``streaming.key_log``). A late checkout with a smaller ``(ts, seq)`` therefore takes over its reference from the one accepted before, exactly as
the batch job would decide over the whole feed. Decisions are written per batch and the current one
per checkout is that of the highest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.operators.checkout import checkout_outcomes, decide_checkouts, new_orders
from sokoflow.sources.schemas import CHECKOUTS
from sokoflow.streaming.common import file_stream, latest_per_key, read_batches, run_available, write_batch
from sokoflow.streaming.key_log import KeyLog

OUTCOME_SCHEMA = "seq bigint, external_reference string, outcome string, reason string, canonical_phone string"
_LOG_SCHEMA = CHECKOUTS.simpleString()[len("struct<") : -1].replace(":", " ") + ", key string"


def _log(spark: SparkSession, state_root: str) -> KeyLog:
    return KeyLog(spark, f"{state_root}/checkout_log", _LOG_SCHEMA)


def _stored_ids(spark: SparkSession, state_root: str) -> KeyLog:
    return KeyLog(spark, f"{state_root}/stored_ids", "key string")


def process_batch(state_root: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = _log(spark, state_root)
        keyed = batch.withColumn("key", F.col("external_reference")).persist()
        log.append(keyed, batch_id)
        touched = keyed.select("key").filter(F.col("key").isNotNull()).distinct()
        # A checkout without a reference is decided by itself.
        subset = log.lookup(touched, batch_id).unionByName(keyed.filter(F.col("key").isNull())).drop("key")
        stored = _stored_ids(spark, state_root).lookup(touched, batch_id).select(F.col("key").alias("order_id"))
        write_batch(checkout_outcomes(decide_checkouts(subset, stored)), state_root, "checkout_decisions", batch_id)
        log.merge(batch_id)
        keyed.unpersist()

    return process


def start(
    spark: SparkSession, source_dir: str, stored_orders: DataFrame, state_root: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Process every checkout file available now (resuming from ``checkpoint``), then stop."""
    _stored_ids(spark, state_root).load(stored_orders.select(F.col("order_id").alias("key")))
    stream = file_stream(spark, source_dir, "checkouts", max_files_per_trigger)
    return run_available(stream.writeStream.foreachBatch(process_batch(state_root)), checkpoint)


def current_outcomes(spark: SparkSession, state_root: str) -> DataFrame:
    return latest_per_key(read_batches(spark, state_root, "checkout_decisions", OUTCOME_SCHEMA), ["seq"]).select(
        "seq", "external_reference", "outcome", "reason", "canonical_phone"
    )


def current_orders(spark: SparkSession, state_root: str, stored_orders: DataFrame) -> DataFrame:
    """Stored orders plus the currently accepted checkouts as pending orders."""
    accepted = current_outcomes(spark, state_root).filter(F.col("outcome") == "accepted").select("seq")
    log = _log(spark, state_root).appended().drop("key").dropDuplicates(["seq"])
    rows = decide_checkouts(log.join(accepted, "seq", "left_semi"), stored_orders).filter(F.col("outcome") == "accepted")
    return stored_orders.unionByName(new_orders(rows, stored_orders))


def _final_sql() -> str:
    from sokoflow.operators.checkout import CHECKOUT_INGEST_SQL

    return CHECKOUT_INGEST_SQL


# Decisions after all input equal the batch decisions over the whole checkout table.
CHECKOUT_STREAM_SQL = _final_sql()
