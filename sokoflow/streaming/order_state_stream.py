"""Orders kept current as checkout, reply, poll, callback and confirmation files arrive.

The six feeds are read as file streams and unioned into one envelope stream, so each micro-batch
sees all the events that arrived together. A batch appends its rows to per-feed logs and then replays
the orders it touched from those logs (see ``plans.replay``): a late event re-derives its order
instead of being dropped. The touched set is closed over shared payment references, because a poll
resolves to the lowest-id order carrying its reference. Logs are keyed by the order they name (polls by
reference), and stored orders and references are kept the same way, so a batch reads the rows of the keys
it touches, however long the history is (see ``streaming.key_log``). Order states and messages
are written per batch for the touched orders. The messages to show are those of each order's latest
batch: each appears once, and a late event withdraws or changes the ones it disproves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.functions import jsonx as J
from sokoflow.operators.payments import classify_replies
from sokoflow.plans.replay import ShopFeeds, build_replay, final_orders, messages, replay_result
from sokoflow.plans.materialize import materialize, temporary_stages
from sokoflow.sources.schemas import TABLES
from sokoflow.streaming.common import file_stream, latest_per_key, read_batches, run_available, write_batch
from sokoflow.streaming.key_log import KeyLog

FEEDS = {
    "checkouts": "checkouts",
    "gateway_replies": "gateway_replies",
    "payment_polls": "payment_polls",
    "payment_callbacks": "payment_callbacks",
    "order_confirmations": "order_confirmations",
}
ENVELOPE_COLUMNS = {
    "seq": "bigint", "ts": "timestamp", "order_id": "string", "reference": "string", "body": "string",
    "external_reference": "string", "customer_name": "string", "phone_number": "string", "amount": "string",
    "items": "string", "delivery_address": "string", "estimated_delivery": "timestamp",
}
STATE_SCHEMA = "order_id string, payment_reference string, payment_status string, order_status string, mpesa_receipt string, receipt_number string, estimated_delivery timestamp, events_applied bigint"
MESSAGE_SCHEMA = "source string, seq bigint, customer_phone string, order_id string, message string, type string, created_at timestamp"


def envelope(feed: str, df: DataFrame) -> DataFrame:
    cols = [F.lit(feed).alias("feed")]
    for name, dtype in ENVELOPE_COLUMNS.items():
        cols.append((F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name))
    return df.select(*cols)


def _schema_ddl(table: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES[table].fields)


def log_key(table: str) -> Column:
    """The key of a row in a feed's log: the order it names (polls: the payment reference)."""
    if table == "checkouts":
        return F.col("external_reference")
    if table == "payment_callbacks":
        return J.string_member(J.parse(F.col("body")), "ExternalReference")
    if table == "payment_polls":
        return F.col("reference")
    return F.col("order_id")


def _as_keys(df: DataFrame) -> DataFrame:
    return df.select(F.col(df.columns[0]).alias("key"))


class _Store:
    """The stream's logs as of one batch: feeds and stored orders by order, and carried references by reference."""

    def __init__(self, spark: SparkSession, root: str, upto: int):
        self._spark, self._root, self._upto = spark, root, upto

    def log(self, table: str) -> KeyLog:
        return KeyLog(self._spark, f"{self._root}/log_{table}", _schema_ddl(table) + ", key string")

    def references(self) -> KeyLog:
        """Every reference an order has carried, stored with it or written by a reply."""
        return KeyLog(self._spark, f"{self._root}/log_refs", "order_id string, key string")

    def rows(self, table: str, keys: DataFrame) -> DataFrame:
        return self.log(table).lookup(_as_keys(keys), self._upto).drop("key")

    def carriers(self, references: DataFrame) -> DataFrame:
        return self.references().lookup(_as_keys(references), self._upto).select("order_id")

    def references_of(self, ids: DataFrame) -> DataFrame:
        """References the orders ``ids`` have carried: stored ones and those replies wrote."""
        stored = self.rows("shop_orders", ids).select(F.col("payment_reference").alias("reference"))
        written = classify_replies(self.rows("gateway_replies", ids)).select("reference")
        return stored.unionByName(written).filter(F.col("reference").isNotNull()).distinct()

    def load(self, stored: DataFrame) -> None:
        """Index the stored orders once: by order id, and their references by reference."""
        self.log("shop_orders").load(stored.withColumn("key", F.col("order_id")))
        self.references().load(stored.filter(F.col("payment_reference").isNotNull()).select("order_id", F.col("payment_reference").alias("key")))

    def append(self, batch: DataFrame) -> None:
        for feed, table in FEEDS.items():
            rows = batch.filter(F.col("feed") == feed).select(*(f.name for f in TABLES[table].fields))
            self.log(table).append(rows.withColumn("key", log_key(table).cast("string")), self._upto)
        written = classify_replies(batch.filter(F.col("feed") == "gateway_replies").select("seq", "ts", "order_id", "body"))
        self.references().append(written.filter(F.col("reference").isNotNull()).select("order_id", F.col("reference").alias("key")), self._upto)

    def merge(self) -> None:
        for log in (*map(self.log, FEEDS.values()), self.references()):
            log.merge(self._upto)


def _named_orders(batch: DataFrame) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [
            batch.filter(F.col("feed") == "checkouts").select(F.col("external_reference").alias("order_id")),
            batch.filter(F.col("feed").isin("gateway_replies", "order_confirmations")).select("order_id"),
            batch.filter(F.col("feed") == "payment_callbacks").select(log_key("payment_callbacks").alias("order_id")),
        ],
    ).filter(F.col("order_id").isNotNull()).distinct()


def touched_orders(batch: DataFrame, store: _Store) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Orders a batch can change, and what replaying them needs.

    Returns (changed, universe, references): ``changed`` are the orders the batch names plus every
    order carrying a reference that a named order carries or a batch poll names; ``references`` are
    all references the changed orders ever carry, whose polls must be replayed; ``universe`` adds every
    other carrier of those references, needed to resolve each poll to its lowest-id order.
    """
    named = materialize(_named_orders(batch), "named")
    polled = batch.filter(F.col("feed") == "payment_polls").select("reference").filter(F.col("reference").isNotNull())
    first_refs = materialize(store.references_of(named).unionByName(polled).distinct(), "first_refs")
    changed = materialize(named.unionByName(store.carriers(first_refs)).distinct(), "changed")
    refs = materialize(store.references_of(changed).unionByName(first_refs).distinct(), "refs")
    universe = materialize(changed.unionByName(store.carriers(refs)).distinct(), "universe")
    return changed, universe, refs


def process_batch(root: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        with temporary_stages(batch.sparkSession):
            replay_touched(batch, batch_id)

    def replay_touched(batch: DataFrame, batch_id: int) -> None:
        store = _Store(batch.sparkSession, root, batch_id)
        batch = batch.persist()
        store.append(batch)
        changed, ids, refs = touched_orders(batch, store)
        by_order = {table: store.rows(table, ids) for table in ("shop_orders", "checkouts", "gateway_replies", "payment_callbacks", "order_confirmations")}
        r = build_replay(ShopFeeds(
            by_order["shop_orders"], by_order["checkouts"], by_order["gateway_replies"], store.rows("payment_polls", refs),
            by_order["payment_callbacks"], by_order["order_confirmations"],
        ))
        write_batch(replay_result(final_orders(r)).join(changed, "order_id", "left_semi"), root, "order_states", batch_id)
        write_batch(messages(r).join(changed, "order_id", "left_semi"), root, "messages", batch_id)
        store.merge()
        batch.unpersist()

    return process


def start(
    spark: SparkSession, feed_dirs: dict[str, str], stored_orders: DataFrame, root: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Process all files available in the feed folders (keyed by table name), then stop."""
    _Store(spark, root, 0).load(stored_orders)
    streams = [envelope(feed, file_stream(spark, feed_dirs[table], table, max_files_per_trigger)) for feed, table in FEEDS.items()]
    unioned = reduce(DataFrame.unionByName, streams)
    return run_available(unioned.writeStream.foreachBatch(process_batch(root)), checkpoint)


def current_states(spark: SparkSession, root: str, stored_orders: DataFrame) -> DataFrame:
    """Latest state of every order: replayed ones from their latest batch, untouched stored ones as stored."""
    replayed = latest_per_key(read_batches(spark, root, "order_states", STATE_SCHEMA), ["order_id"])
    untouched = stored_orders.join(replayed.select("order_id"), "order_id", "left_anti").select(
        "order_id", "payment_reference", "payment_status", "order_status", "mpesa_receipt", "receipt_number",
        "estimated_delivery", F.lit(0).cast("bigint").alias("events_applied"),
    )
    return replayed.unionByName(untouched)


def current_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages as of the latest replay of each order (a replay that yields none clears the order's)."""
    last_batch = read_batches(spark, root, "order_states", STATE_SCHEMA).groupBy("order_id").agg(F.max("batch").alias("batch"))
    all_msgs = read_batches(spark, root, "messages", MESSAGE_SCHEMA)
    return all_msgs.join(last_batch, ["order_id", "batch"]).drop("batch")
