"""The nightly batch: ingest every feed, replay orders, append and mark notifications, publish snapshots.

Every output is written as a new version folder under ``publish_root``; nothing that is read is
overwritten. The run summary is written last and lists the version of each output. It is the only
mark of a finished run: a run that fails part-way leaves the previous summary, and with it the
previous tables, current. The next night starts from the tables of the last summary.

Orders and messages are published by the day they were created (see ``plans.day_tables``): a night writes
the days it changed, and the summary names where every day is.

Splitting the feeds over several nights does not change the final orders. Events that name an order
not yet known wait, and are replayed on later nights at their own time. Each phone's last inbox fetch is
carried on too, so a message that such an event creates late is read if it would have been.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sokoflow.operators.catalogue import apply_commands
from sokoflow.operators.checkout import checkout_outcomes, payment_request_documents, payment_requests
from sokoflow.operators.notifications import append_messages, inbox_reads, mark_read, newly_read
from sokoflow.operators.payments import classify_callbacks
from sokoflow.plans.day_tables import Days, read_days, write_days
from sokoflow.plans.replay import Replay, ShopFeeds, build_replay, final_orders, messages, next_orders_snapshot
from sokoflow.plans.numbering import max_or_zero
from sokoflow.plans.snapshots import current_version_path, write_snapshot
from sokoflow.plans.materialize import materialize, temporary_stages
from sokoflow.session import configure, new_output_dir
from sokoflow.sources.schemas import TABLES
from sokoflow.sources.tables import read_table

CONTINUED_TABLES = ("products", "shop_orders", "notifications")  # each night starts from those of the night before
# Feeds whose events can name an order that is not known yet, with the kind of event the replay makes of them.
WAITING_FEEDS = {"gateway_replies": "reply", "payment_polls": "poll", "payment_callbacks": "callback", "order_confirmations": "confirmation"}
REPORTED_OUTPUTS = ("products", "shop_orders", "notifications", "product_rejects", "checkout_rejects", "payment_requests")

DEFAULT_CALLBACK_URL = "https://shop.example/api/payments/callback"
SUMMARY_SCHEMA = "output string, rows bigint, path string, last_product_id bigint, night string, continued string, days map<string, string>"
FETCHES = "inbox_fetches"
FETCHES_SCHEMA = "customer_phone string, kind string, ts timestamp"
DEFAULT_CUT = datetime(2025, 3, 10, tzinfo=timezone.utc)

ReadFeed = Callable[[str], DataFrame]


@dataclass
class Opening:
    """What a night starts from: stored tables and where their days are, waiting events, each phone's last inbox fetch, the
    last product id given, and the summary they come from."""

    tables: dict[str, DataFrame]
    waiting: dict[str, DataFrame] = field(default_factory=dict)
    days: dict[str, Days] = field(default_factory=dict)
    fetches: DataFrame | None = None
    last_product_id: int = 0
    summary: str | None = None


def run_daily_batch(spark: SparkSession, base_dir: str, publish_root: str, callback_url: str = DEFAULT_CALLBACK_URL) -> DataFrame:
    """Run the whole nightly batch over the tables and feeds in ``base_dir``; return (output, rows) per output.

    A rerun over the same tables and feeds writes the same outputs.
    """
    return run_night(spark, lambda name: read_table(spark, base_dir, name), publish_root, None, callback_url)


def run_night(
    spark: SparkSession, read: ReadFeed, publish_root: str, opening: Opening | None, callback_url: str = DEFAULT_CALLBACK_URL, night: str | None = None
) -> DataFrame:
    """Apply the feeds that ``read`` gives by name to ``opening`` (None: to the stored tables it gives too)."""
    with temporary_stages(spark):
        return _run(spark, read, publish_root, opening or Opening({name: read(name) for name in CONTINUED_TABLES}), callback_url, night)


def _run(spark: SparkSession, read: ReadFeed, publish_root: str, opening: Opening, callback_url: str, night: str | None) -> DataFrame:
    stored = opening.tables
    next_products, product_outcomes = apply_commands(stored["products"], read("product_changes"), opening.last_product_id)
    product_outcomes = materialize(product_outcomes)
    last_product_id = max(opening.last_product_id, max_or_zero(stored["products"], "id"), max_or_zero(product_outcomes, "id"))

    feeds = {name: read(name) for name in WAITING_FEEDS}
    both = {name: feed.unionByName(opening.waiting[name]) if name in opening.waiting else feed for name, feed in feeds.items()}
    shop = ShopFeeds(
        stored["shop_orders"], read("checkouts"), both["gateway_replies"], feeds["payment_polls"], both["payment_callbacks"],
        both["order_confirmations"], opening.waiting.get("payment_polls"),
    )
    r = build_replay(shop)
    r.events = materialize(r.events)
    final = materialize(final_orders(r))
    accepted = r.decisions.filter(F.col("outcome") == "accepted")

    fetches = inbox_reads(read("api_requests")).filter(F.col("kind") == "fetch").select("customer_phone", "kind", "ts")
    if opening.fetches is not None:
        fetches = fetches.unionByName(opening.fetches)
    fetches = materialize(fetches.groupBy("customer_phone", "kind").agg(F.max("ts").alias("ts")), "fetches")
    added = materialize(messages(r), "messages")
    appended, _ = append_messages(stored["notifications"], added)
    by_day = {
        "shop_orders": (next_orders_snapshot(final, shop.orders, r.new_orders), final.filter("is_new or events_applied > 0").select("created_at")),
        "notifications": (mark_read(appended, fetches), newly_read(stored["notifications"], fetches).select("created_at").unionByName(added.select("created_at"))),
    }
    outputs = {
        "products": next_products,
        FETCHES: fetches,
        "product_rejects": product_outcomes.filter(F.col("outcome") == "rejected"),
        "checkout_rejects": checkout_outcomes(r.decisions.filter(F.col("outcome") == "rejected")),
        "payment_requests": payment_request_documents(payment_requests(accepted, callback_url)),
    } | {_waiting_name(name): rows for name, rows in _still_waiting(both, r).items()}
    summary = []
    for name, df in outputs.items():
        path = write_snapshot(df, publish_root, name)
        summary.append((name, spark.read.parquet(path).count(), path, last_product_id, night, opening.summary, None))
    for name, (df, changed) in by_day.items():
        days = write_days(df, changed, opening.days.get(name), publish_root, name)
        summary.append((name, read_days(spark, TABLES[name], days).count(), None, last_product_id, night, opening.summary, days))
    result = spark.createDataFrame(summary, SUMMARY_SCHEMA)
    write_snapshot(result.coalesce(1), publish_root, "run_summary")
    return result.filter(F.col("output").isin(*REPORTED_OUTPUTS)).select("output", "rows")


def _waiting_name(feed: str) -> str:
    return f"waiting_{feed}"


def _still_waiting(feeds: dict[str, DataFrame], r: Replay) -> dict[str, DataFrame]:
    """The rows of each feed that the replay could tie to no order; unreadable webhooks never will be."""
    used = r.events.select("source", "seq")
    waiting = {name: feed.join(used.filter(F.col("source") == WAITING_FEEDS[name]), "seq", "left_anti").distinct() for name, feed in feeds.items()}
    valid = classify_callbacks(waiting["payment_callbacks"]).filter(F.col("class") != "invalid").select("seq")
    return waiting | {"payment_callbacks": waiting["payment_callbacks"].join(valid, "seq", "left_semi")}


def _opening(spark: SparkSession, summary_path: str) -> Opening:
    rows = {r.output: r for r in spark.read.parquet(summary_path).collect()}  # one row per output

    def table(schema: StructType | str, output: str) -> DataFrame:
        days = rows[output].days
        return configure(spark).read.schema(schema).parquet(rows[output].path) if days is None else read_days(configure(spark), schema, days)

    return Opening(
        {name: table(TABLES[name], name) for name in CONTINUED_TABLES},
        {name: table(TABLES[name], _waiting_name(name)) for name in WAITING_FEEDS},
        {name: rows[name].days for name in CONTINUED_TABLES if rows[name].days is not None},
        table(FETCHES_SCHEMA, FETCHES), rows["products"].last_product_id, summary_path,
    )


def last_published(spark: SparkSession, publish_root: str, repeated_night: str | None = None) -> Opening | None:
    """What the last complete run left for the next night (None before the first).

    If that run was ``repeated_night`` itself, it is what that night started from, so repeating it changes nothing.
    """
    path = current_version_path(spark, publish_root, "run_summary")
    if path is None:
        return None
    last = spark.read.parquet(path).first()
    if repeated_night is not None and last.night == repeated_night:
        path = last.continued
    return _opening(spark, path) if path else None


def published_tables(spark: SparkSession, publish_root: str) -> dict[str, DataFrame] | None:
    """The stored tables as the last complete run left them (None before the first)."""
    opening = last_published(spark, publish_root)
    return opening.tables if opening else None


def run_next_night(spark: SparkSession, feeds_dir: str, publish_root: str, callback_url: str = DEFAULT_CALLBACK_URL, night: str | None = None) -> DataFrame:
    """Apply a night's new feeds to the last published tables (the first night: to those in ``feeds_dir``).

    ``night`` names the night, such as its date. Running the last named night again replaces its results.
    """
    return run_night(spark, lambda name: read_table(spark, feeds_dir, name), publish_root, last_published(spark, publish_root, night), callback_url, night)


def run_daily_batch_run(spark: SparkSession, base_dir: str, publish_root: str | None = None) -> DataFrame:
    return run_daily_batch(spark, base_dir, publish_root or new_output_dir(spark, "daily_batch"))


def run_nightly_batch_chain(spark: SparkSession, base_dir: str, cut: datetime = DEFAULT_CUT, publish_root: str | None = None) -> DataFrame:
    """Run two nights, the feeds split at ``cut``; return the orders after the second with their states after the first."""
    root = publish_root or new_output_dir(spark, "nightly_chain")

    def part(keep: Callable) -> ReadFeed:
        def read(name: str) -> DataFrame:
            table = read_table(spark, base_dir, name)
            return table if name in CONTINUED_TABLES else table.filter(keep(F.col("ts"), F.lit(cut)))

        return read

    run_night(spark, part(lambda ts, t: ts < t), root, last_published(spark, root, "first"), night="first")
    first = published_tables(spark, root)["shop_orders"]
    run_night(spark, part(lambda ts, t: ts >= t), root, last_published(spark, root, "second"), night="second")
    second = published_tables(spark, root)["shop_orders"]
    before = first.select("order_id", F.col("payment_status").alias("night1_payment_status"), F.col("order_status").alias("night1_order_status"))
    return second.join(before, "order_id", "left").select(
        "id", "order_id", "payment_reference", "payment_status", "order_status", "mpesa_receipt", "receipt_number", "estimated_delivery",
        "night1_payment_status", "night1_order_status",
    )
