"""Order replay: checkouts, gateway replies, status polls, webhooks and staff confirmations over orders.

The order universe is the stored orders plus the orders that accepted checkouts create. Each event is
turned into the column values it would write. Events are ordered per order by
``(ts, kind, seq)`` with kinds ranked checkout, reply, poll, callback, confirmation.

Only one rule is stateful: a successful poll settles an order only when its payment status just before
is not already ``success``. Because such a poll leaves the status at ``success`` either way, the status
before every event is a ``last(..., ignorenulls)`` over the preceding rows of one window; no
row-by-row fold is needed. Final values are then per-order ``max_by`` aggregates over the events that
write each column, which keeps deliberate null writes (a webhook without a receipt, a confirmation
without an estimate).

Polls name a payment reference, not an order. References change when replies arrive, so each order's
references are kept as intervals of replay time and a poll resolves to the lowest-id order whose
reference equals the poll's at that moment (see ``plans.open_intervals``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sokoflow.functions.templates import fill
from sokoflow.operators.checkout import INITIATED_TEMPLATE, decide_checkouts, new_orders
from sokoflow.operators.payments import (
    RECEIPT_PREFIX,
    classify_callbacks,
    classify_polls,
    classify_replies,
    is_synthetic,
    stamped,
)
from sokoflow.sources.tables import read_table
from sokoflow.plans.materialize import materialize
from sokoflow.plans.open_intervals import lowest_open

KINDS = ["checkout", "reply", "poll", "callback", "confirmation"]
STATE_COLUMNS = ["payment_reference", "payment_status", "order_status", "mpesa_receipt", "receipt_number", "estimated_delivery"]

# Customer messages the order events produce.
SUCCESS_EMOJI = "\U0001F389"
POLL_SUCCESS_TEMPLATE = SUCCESS_EMOJI + " Payment successful for order #{order_id}! Receipt: {receipt}. Your order is being processed."
CALLBACK_SUCCESS_TEMPLATE = SUCCESS_EMOJI + " Payment successful for order #{order_id}! Receipt: {receipt}. Thank you for your order!"
CONFIRMED_TEMPLATE = "Your order #{order_id} has been confirmed! Estimated delivery: {eta}"
ETA_FORMAT = "M/d/yyyy, h:mm:ss a"
INVALID_DATE = "Invalid Date"


def s(value: str) -> Column:
    return F.lit(value).cast("string")


def _rank(kind: str) -> Column:
    return F.lit(KINDS.index(kind))


def event_key() -> Column:
    return F.struct(F.col("ts"), F.col("rank"), F.col("seq"))


@dataclass
class ShopFeeds:
    """The stored orders and the five order-event feeds.

    ``waiting_polls`` are polls of earlier runs that met no order with their reference. They can only
    concern orders accepted since: at their time no stored order had that reference.
    """

    orders: DataFrame
    checkouts: DataFrame
    replies: DataFrame
    polls: DataFrame
    callbacks: DataFrame
    confirmations: DataFrame
    waiting_polls: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str, orders: DataFrame | None = None) -> "ShopFeeds":
        """The feeds in ``base_dir``, with the stored orders from there too unless ``orders`` gives them."""
        names = ["checkouts", "gateway_replies", "payment_polls", "payment_callbacks", "order_confirmations"]
        if orders is None:
            orders = read_table(spark, base_dir, "shop_orders")
        return cls(orders, *[read_table(spark, base_dir, n) for n in names])


@dataclass
class Replay:
    """Intermediate tables of one replay; ``events`` holds every event of a known order."""

    universe: DataFrame
    decisions: DataFrame
    new_orders: DataFrame
    events: DataFrame
    intervals: DataFrame
    polls: DataFrame
    replies: DataFrame
    callbacks: DataFrame
    confirmations: DataFrame


def _universe(orders: DataFrame, fresh: DataFrame) -> DataFrame:
    cols = ["id", "order_id", "customer_phone", "total_amount", "created_at"] + STATE_COLUMNS
    return orders.select(*cols, F.lit(False).alias("is_new")).unionByName(fresh.select(*cols, F.lit(True).alias("is_new")))


def _resolve_polls(polls: DataFrame, intervals: DataFrame) -> DataFrame:
    """(seq, order_id): the lowest-id order that carries the poll's reference when it comes.

    Replies rank before polls, so at equal times a reply has already changed its order's reference.
    """
    held = intervals.select("reference", "is_new", "id", "order_id", F.col("start.ts").alias("start"), F.col("end.ts").alias("end"))
    shared = held.groupBy("reference").agg((F.count(F.lit(1)) > 1).alias("shared"))
    held, asked = materialize(held.join(shared, "reference"), "reference_intervals"), polls.select("reference", "seq", "ts", "waited").distinct()
    own = asked.join(held.filter(~F.col("shared")), "reference").filter(
        (~F.col("waited") | F.col("is_new")) & (F.col("start").isNull() | (F.col("start") <= F.col("ts"))) & (F.col("end").isNull() | (F.col("ts") < F.col("end")))
    )
    # Some references are shared by very many orders. Waited polls see only new orders, so these are listed apart too.
    several = held.filter("shared")
    key = lambda waited: F.struct("reference", waited.alias("waited"))
    listed = several.withColumn("key", key(F.lit(False))).unionByName(several.filter("is_new").withColumn("key", key(F.lit(True))))
    points = asked.join(several.select("reference").distinct(), "reference", "left_semi").select(key(F.col("waited")).alias("key"), F.col("seq").alias("point"), F.col("ts").alias("at"))
    found = lowest_open(points, listed.select("key", "id", F.col("order_id").alias("value"), "start", "end"))
    return own.select("seq", "order_id").unionByName(found.select(F.col("point").alias("seq"), F.col("value").alias("order_id")))


def build_replay(feeds: ShopFeeds) -> Replay:
    decisions = materialize(decide_checkouts(feeds.checkouts, feeds.orders))
    accepted = decisions.filter(F.col("outcome") == "accepted")
    fresh = new_orders(accepted, feeds.orders)
    # Every feed is classified once (JSON parsed once) and written as a stage, since several steps read it.
    universe = materialize(_universe(feeds.orders, fresh), "order_universe")
    known = universe.select("order_id", "id", "is_new")

    replies = materialize(classify_replies(feeds.replies).drop("body"), "replies").withColumn("rank", _rank("reply"))
    known_replies = replies.join(known, "order_id")
    # Reference intervals: the stored reference holds from the start, each reference-writing reply from its key.
    writes = universe.filter(F.col("payment_reference").isNotNull()).select(
        "order_id", "id", "is_new", F.col("payment_reference").alias("reference"), F.lit(None).cast("struct<ts:timestamp,rank:int,seq:bigint>").alias("start")
    ).unionByName(
        known_replies.filter(F.col("reference").isNotNull()).select("order_id", "id", "is_new", "reference", event_key().alias("start"))
    )
    w = Window.partitionBy("order_id").orderBy(F.col("start").asc_nulls_first())
    intervals = writes.withColumn("end", F.lead("start").over(w))

    classified = classify_polls(feeds.polls).withColumn("waited", F.lit(False))
    if feeds.waiting_polls is not None:
        classified = classified.unionByName(classify_polls(feeds.waiting_polls).withColumn("waited", F.lit(True)))
    polls = materialize(classified.drop("body"), "polls").withColumn("rank", _rank("poll"))
    resolved = materialize(_resolve_polls(polls, intervals), "resolved_polls")
    known_polls = polls.join(resolved, "seq")

    callbacks = materialize(classify_callbacks(feeds.callbacks).filter(F.col("class") != "invalid"), "callbacks").withColumn("rank", _rank("callback"))
    known_callbacks = callbacks.join(known.select(F.col("order_id").alias("external_reference")), "external_reference", "left_semi")
    confirmations = materialize(feeds.confirmations.distinct(), "confirmations").withColumn("rank", _rank("confirmation"))
    known_confirmations = confirmations.join(known.select("order_id"), "order_id", "left_semi")

    none_s = F.lit(None).cast("string")
    none_t = F.lit(None).cast("timestamp")
    no = F.lit(False)
    yes = F.lit(True)

    def ev(df: DataFrame, kind: str, order_id, **w) -> DataFrame:
        base = {
            "order_id": order_id, "source": s(kind), "seq": F.col("seq"), "ts": F.col("ts"), "rank": _rank(kind),
            "w_reference": none_s, "writes_reference": no,
            "w_pstatus": none_s, "w_ostatus": none_s,
            "w_receipt": none_s, "writes_receipt": no, "w_receipt_number": none_s,
            "w_eta": none_t, "writes_eta": no,
            "eligible_success": no, "message_detail": none_s,
        }
        base.update(w)
        return df.select(*[v.alias(k) if isinstance(v, Column) else F.col(v).alias(k) for k, v in base.items()])

    verdict = F.col("verdict")
    events = (
        ev(accepted, "checkout", F.col("external_reference"), message_detail=F.col("amount"))
        .unionByName(ev(
            known_replies, "reply", F.col("order_id"),
            w_reference=F.col("reference"), writes_reference=F.col("reference").isNotNull(),
            w_pstatus=F.when(verdict == "rejected", s("failed")), w_ostatus=F.when(verdict == "rejected", s("payment_failed")),
        ))
        .unionByName(ev(
            known_polls, "poll", F.col("order_id"),
            eligible_success=F.col("is_success") & ~is_synthetic(F.col("reference")),
            w_receipt=F.coalesce(F.col("poll_receipt"), s("N/A")),
            w_receipt_number=stamped(RECEIPT_PREFIX, F.col("ts")),
        ))
        .unionByName(ev(
            known_callbacks, "callback", F.col("external_reference"),
            w_pstatus=F.when(F.col("class") == "success", s("success")).otherwise(s("failed")),
            w_ostatus=F.when(F.col("class") == "success", s("paid")),
            w_receipt=F.col("receipt"), writes_receipt=F.col("class") == "success",
            w_receipt_number=F.when(F.col("class") == "success", stamped(RECEIPT_PREFIX, F.col("ts"))),
        ))
        .unionByName(ev(
            known_confirmations, "confirmation", F.col("order_id"),
            w_ostatus=s("confirmed"), w_eta=F.col("estimated_delivery"), writes_eta=yes,
        ))
    )

    initial = universe.select("order_id", F.col("payment_status").alias("initial_pstatus"), F.col("order_status").alias("initial_ostatus"))
    events = events.join(initial, "order_id")
    status_written = F.when(F.col("eligible_success"), s("success")).otherwise(F.col("w_pstatus"))
    # By the columns of the event key themselves: one sort then serves all windows.
    order_w = Window.partitionBy("order_id").orderBy("ts", "rank", "seq")
    before = order_w.rowsBetween(Window.unboundedPreceding, -1)
    upto = order_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("__status_w", status_written).withColumn(
        "status_before", F.coalesce(F.last("__status_w", ignorenulls=True).over(before), F.col("initial_pstatus"))
    )
    poll_applies = F.col("eligible_success") & ~F.coalesce(F.col("status_before") == "success", F.lit(False))
    applied = F.when(F.col("source") == "poll", poll_applies).otherwise(yes)
    events = events.withColumn("applied", applied)
    poll_settles = (F.col("source") == "poll") & F.col("applied")
    events = (
        events.withColumn("w_pstatus", F.when(poll_settles, s("success")).otherwise(F.col("w_pstatus")))
        .withColumn("w_ostatus", F.when(poll_settles, s("confirmed")).otherwise(F.col("w_ostatus")))
        .withColumn("writes_receipt", F.col("writes_receipt") | poll_settles)
        .withColumn("w_receipt_number", F.when((F.col("source") != "poll") | poll_settles, F.col("w_receipt_number")))
        .withColumn("step", F.row_number().over(order_w).cast("bigint"))
        .withColumn("payment_status_after", F.coalesce(F.last("__status_w", ignorenulls=True).over(upto), F.col("initial_pstatus")))
        .withColumn("order_status_after", F.coalesce(F.last("w_ostatus", ignorenulls=True).over(upto), F.col("initial_ostatus")))
        .drop("__status_w")
    )
    return Replay(universe, decisions, fresh, events, intervals, polls, replies, callbacks, confirmations)


def final_orders(r: Replay) -> DataFrame:
    """Every known order with its state after all applied events, and the applied-event count."""
    e = r.events.filter("applied")
    k = event_key()

    def last_write(value: Column, writes: Column) -> Column:
        return F.max_by(F.struct(value.alias("v")), F.when(writes, k))

    agg = e.groupBy("order_id").agg(
        last_write(F.col("w_reference"), F.col("writes_reference")).alias("payment_reference"),
        last_write(F.col("w_pstatus"), F.col("w_pstatus").isNotNull()).alias("payment_status"),
        last_write(F.col("w_ostatus"), F.col("w_ostatus").isNotNull()).alias("order_status"),
        last_write(F.col("w_receipt"), F.col("writes_receipt")).alias("mpesa_receipt"),
        last_write(F.col("w_receipt_number"), F.col("writes_receipt")).alias("receipt_number"),
        last_write(F.col("w_eta"), F.col("writes_eta")).alias("estimated_delivery"),
        F.count(F.lit(1)).alias("events_applied"),
    )
    u = r.universe.alias("u").join(agg.alias("a"), "order_id", "left")
    cols = [
        F.when(F.col(f"a.{c}").isNotNull(), F.col(f"a.{c}.v")).otherwise(F.col(f"u.{c}")).alias(c) for c in STATE_COLUMNS
    ]
    return u.select(
        "order_id", *cols, F.coalesce(F.col("a.events_applied"), F.lit(0)).cast("bigint").alias("events_applied"),
        F.col("u.id").alias("id"), F.col("u.customer_phone").alias("customer_phone"),
        F.col("u.total_amount").alias("total_amount"), F.col("u.created_at").alias("created_at"), F.col("u.is_new").alias("is_new"),
    )


def replay_result(final: DataFrame) -> DataFrame:
    return final.select("order_id", "payment_reference", "payment_status", "order_status", "mpesa_receipt", "receipt_number", "estimated_delivery", "events_applied")


def next_orders_snapshot(final: DataFrame, orders: DataFrame, fresh: DataFrame) -> DataFrame:
    """The next stored orders table: every stored column, state columns from the replay."""
    base = orders.unionByName(fresh)
    keep = [c for c in base.columns if c not in STATE_COLUMNS]
    return base.select(*keep).join(final.select("order_id", *STATE_COLUMNS), "order_id").select(*orders.columns)


def event_history(r: Replay) -> DataFrame:
    return r.events.select(
        "order_id", "source", "seq", "step", F.col("source").alias("kind"), "applied",
        F.col("payment_status_after").alias("payment_status"), F.col("order_status_after").alias("order_status"),
    )


def messages(r: Replay) -> DataFrame:
    """Customer messages of applied events: initiated, poll success, callback success, confirmed."""
    e = r.events.filter("applied").join(r.universe.select("order_id", "customer_phone"), "order_id")
    receipt = F.coalesce(F.col("w_receipt"), F.lit("N/A"))
    eta = F.coalesce(F.date_format("w_eta", ETA_FORMAT), F.lit(INVALID_DATE))
    oid = F.col("order_id")
    src = F.col("source")
    message = (
        F.when(src == "checkout", fill(INITIATED_TEMPLATE, order_id=oid, amount=F.col("message_detail")))
        .when(src == "poll", fill(POLL_SUCCESS_TEMPLATE, order_id=oid, receipt=receipt))
        .when((src == "callback") & (F.col("w_pstatus") == "success"), fill(CALLBACK_SUCCESS_TEMPLATE, order_id=oid, receipt=receipt))
        .when(src == "confirmation", fill(CONFIRMED_TEMPLATE, order_id=oid, eta=eta))
    )
    kind = F.when(src == "checkout", "info").otherwise("success")
    return e.select("source", "seq", "customer_phone", "order_id", message.alias("message"), kind.alias("type"), F.col("ts").alias("created_at")).filter(
        F.col("message").isNotNull()
    )


def orphan_events(r: Replay) -> DataFrame:
    """Replies, polls, callbacks and confirmations that name no known order."""
    known = r.universe.select("order_id")
    rp = r.replies.join(known, "order_id", "left_anti").select(F.lit("reply").alias("source"), "seq", "ts", F.col("order_id").alias("named_key"))
    cf = r.confirmations.join(known, "order_id", "left_anti").select(F.lit("confirmation").alias("source"), "seq", "ts", F.col("order_id").alias("named_key"))
    cb = r.callbacks.join(known.select(F.col("order_id").alias("external_reference")), "external_reference", "left_anti").select(
        F.lit("callback").alias("source"), "seq", "ts", F.col("external_reference").alias("named_key")
    )
    refs = r.intervals.select("reference").distinct()
    pl = r.polls.join(refs, "reference", "left_anti").select(F.lit("poll").alias("source"), "seq", "ts", F.col("reference").alias("named_key"))
    return rp.unionByName(pl).unionByName(cb).unionByName(cf)


def settlement_latency(r: Replay) -> DataFrame:
    """Per new order that became successful: checkout time, first settling event time and how."""
    first = (
        r.events.filter(F.col("applied") & (F.col("w_pstatus") == "success"))
        .groupBy("order_id")
        .agg(F.min_by(F.struct("ts", "source"), event_key()).alias("__first"))
    )
    new = r.universe.filter("is_new").select("order_id", "created_at")
    return new.join(first, "order_id").select(
        "order_id", "created_at", F.col("__first.ts").alias("settled_at"),
        F.floor((F.unix_micros("__first.ts") - F.unix_micros("created_at")) / 1000).cast("bigint").alias("latency_ms"),
        F.col("__first.source").alias("via"),
    )


def daily_order_summary(final: DataFrame) -> DataFrame:
    return final.groupBy(F.to_date("created_at").alias("day"), "payment_status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(20,2)").alias("amount_sum")
    )


def checkout_funnel_daily(r: Replay, final: DataFrame) -> DataFrame:
    """Per UTC day of checkout: submissions, acceptances, rejections by reason, and how accepted orders ended.

    Accepted plus rejected equals checkouts, and the final-status counts add up to the accepted ones.
    """
    from sokoflow.operators.checkout import REJECT_REASONS

    status = final.filter("is_new").select("order_id", "payment_status")
    d = r.decisions.join(status.withColumnRenamed("order_id", "external_reference"), "external_reference", "left")
    accepted = F.col("outcome") == "accepted"
    aggs = [
        F.count(F.lit(1)).alias("checkouts"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(~accepted).alias("rejected"),
    ]
    aggs += [F.count_if(F.col("reason") == reason).alias(f"rejected_{reason}") for reason in REJECT_REASONS]
    aggs += [
        F.count_if(accepted & (F.col("payment_status") == "success")).alias("paid"),
        F.count_if(accepted & (F.col("payment_status") == "failed")).alias("failed"),
        F.count_if(accepted & ~F.coalesce(F.col("payment_status").isin("success", "failed"), F.lit(False))).alias("unsettled"),
    ]
    out = d.groupBy(F.to_date("ts").alias("day")).agg(*aggs)
    return out.withColumn("acceptance_rate", F.col("accepted") / F.col("checkouts")).withColumn(
        "paid_rate", F.when(F.col("accepted") > 0, F.col("paid") / F.col("accepted"))
    )


def stale_pending_orders(final: DataFrame, as_of, max_age_hours: float = 24.0) -> DataFrame:
    """Orders still pending (or without status) at least ``max_age_hours`` after creation at ``as_of``."""
    now = F.lit(as_of).cast("timestamp")
    age_us = F.unix_micros(now) - F.unix_micros("created_at")
    pending = F.col("payment_status").isNull() | (F.col("payment_status") == "pending")
    return final.filter(pending & (age_us >= F.lit(int(max_age_hours * 3600 * 1_000_000)))).select(
        "order_id", "created_at", F.floor(age_us / F.lit(3600 * 1_000_000)).cast("bigint").alias("age_hours"),
        "payment_reference", F.col("payment_reference").isNotNull().alias("has_reference"),
    )


# ---------------------------------------------------------------- jobs over a table folder


def replay_tables(spark: SparkSession, base_dir: str) -> Replay:
    return build_replay(ShopFeeds.read(spark, base_dir))


def run_order_state_replay(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay every feed over the stored orders; write the next orders snapshot, the event history,
    the customer messages and the events naming unknown orders; return the final order states."""
    from sokoflow.plans.snapshots import write_snapshot
    from sokoflow.session import new_output_dir

    feeds = ShopFeeds.read(spark, base_dir)
    r = build_replay(feeds)
    r.events = materialize(r.events)
    out = out_dir or new_output_dir(spark, "order_state_replay")
    final = materialize(final_orders(r))
    path = write_snapshot(replay_result(final), out, "order_states")
    write_snapshot(next_orders_snapshot(final, feeds.orders, r.new_orders), out, "shop_orders")
    write_snapshot(event_history(r), out, "order_event_history")
    write_snapshot(messages(r), out, "messages")
    write_snapshot(orphan_events(r), out, "unknown_order_events")
    return spark.read.parquet(path)


def run_notification_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages(replay_tables(spark, base_dir))


def run_order_event_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_history(replay_tables(spark, base_dir))


def run_orphan_payment_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_events(replay_tables(spark, base_dir))


def run_payment_settlement_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return settlement_latency(replay_tables(spark, base_dir))


def run_daily_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_order_summary(final_orders(replay_tables(spark, base_dir)))


def run_checkout_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    r = replay_tables(spark, base_dir)
    return checkout_funnel_daily(r, final_orders(r))


def run_stale_pending_orders(spark: SparkSession, base_dir: str, as_of=None, max_age_hours: float = 24.0) -> DataFrame:
    """Pending orders older than ``max_age_hours`` at ``as_of`` (default: the newest event of the feeds)."""
    feeds = ShopFeeds.read(spark, base_dir)
    if as_of is None:
        as_of = (
            feeds.checkouts.select("ts").unionByName(feeds.replies.select("ts")).unionByName(feeds.polls.select("ts"))
            .unionByName(feeds.callbacks.select("ts")).unionByName(feeds.confirmations.select("ts"))
            .agg(F.max("ts")).first()[0]
        )
    return stale_pending_orders(final_orders(build_replay(feeds)), as_of, max_age_hours)
