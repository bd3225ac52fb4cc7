"""Live unread count per phone from a stream of new messages and inbox fetches.

The only state is the last fetch of each phone that ever fetches, kept by a built-in aggregate; phones
that never fetch have none. New unread messages are appended to a log. A count joins the two when it is
read, so it is right for any batching and any order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.operators.notifications import inbox_read_rows
from sokoflow.streaming.common import file_stream, read_batches, run_available, write_batch

MESSAGE_SCHEMA = "customer_phone string, created_at timestamp, unread boolean"
FETCH_SCHEMA = "customer_phone string, last_fetch timestamp"


def start(spark: SparkSession, messages_dir: str, requests_dir: str, state_root: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Take in all messages and fetches that have arrived; a restart goes on from the checkpoint."""
    messages = file_stream(spark, messages_dir, "notifications", max_files_per_trigger).select(
        "customer_phone", "created_at", (F.col("read") == F.lit(False)).alias("unread")
    )
    fetches = inbox_read_rows(file_stream(spark, requests_dir, "api_requests", max_files_per_trigger)).filter(F.col("kind") == "fetch")
    last = fetches.groupBy("customer_phone").agg(F.max("ts").alias("last_fetch"))

    def append_messages(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, state_root, "messages", batch_id)

    def append_fetches(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, state_root, "last_fetches", batch_id)

    run_available(messages.writeStream.foreachBatch(append_messages), f"{checkpoint}/messages")
    return run_available(last.writeStream.outputMode("update").foreachBatch(append_fetches), f"{checkpoint}/fetches")


def current_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """Per phone with a message: its unread messages without a time or after its last fetch."""
    messages = read_batches(spark, state_root, "messages", MESSAGE_SCHEMA)
    last = read_batches(spark, state_root, "last_fetches", FETCH_SCHEMA).groupBy("customer_phone").agg(F.max("last_fetch").alias("last_fetch"))
    unseen = F.col("created_at").isNull() | F.col("last_fetch").isNull() | (F.col("created_at") > F.col("last_fetch"))
    return messages.join(last, "customer_phone", "left").groupBy("customer_phone").agg(F.count_if(F.col("unread") & unseen).alias("unread"))


def _final_sql() -> str:
    from sokoflow.operators.notifications import INBOX_READS_CTE

    return f"""
WITH {INBOX_READS_CTE},
lf AS (SELECT customer_phone, max(ts) AS last_fetch FROM r WHERE kind = 'fetch' GROUP BY 1)
SELECT n.customer_phone,
       count(*) FILTER (WHERE n.read = false AND (n.created_at IS NULL OR lf.last_fetch IS NULL OR n.created_at > lf.last_fetch)) AS unread
FROM notifications n LEFT JOIN lf USING (customer_phone) GROUP BY n.customer_phone
"""


# Counts after all input, stated over the whole message and request tables.
UNREAD_COUNT_STREAM_SQL = _final_sql()
