"""Consecutive nights, messages withdrawn by late events, stored image bytes, and hand-worked reports.

All rows are made up for the tests.
"""

import hashlib
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from sokoflow.operators.payments import receipt_reuse
from sokoflow.plans import daily_batch, replay
from sokoflow.plans.snapshots import write_snapshot
from sokoflow.sources.schemas import TABLES
from sokoflow.streaming import order_state_stream

T0 = datetime(2025, 3, 1)
FEEDS = ("product_changes", "checkouts", "gateway_replies", "payment_polls", "payment_callbacks", "order_confirmations", "api_requests")
PAID = '{"ExternalReference":"%s","Status":"SUCCESS","ResultCode":0,"MpesaReceiptNumber":"%s"}'
FAILED = '{"ExternalReference":"%s","Status":"FAILED","ResultCode":1}'


def at(hours):
    return T0 + timedelta(hours=hours)


def table(spark, name, rows=()):
    return spark.createDataFrame(list(rows), TABLES[name])


def order(i, order_id, status="pending", receipt=None, reference=None, hours=0):
    return (i, order_id, "Ann", "254712345678", None, "Main St", "[]", Decimal("10.00"), reference, receipt, status, "pending", None, None, at(hours))


def write_tables(spark, folder, **rows):
    for name in (*FEEDS, *daily_batch.CONTINUED_TABLES):
        table(spark, name, rows.get(name, ())).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def shop(spark, tmp_path):
    """Two stored orders; a callback pays the first, an event names an unknown order."""
    return write_tables(
        spark, tmp_path / "first", shop_orders=[order(1, "ORD-1"), order(2, "ORD-2", hours=1)],
        payment_callbacks=[(1, at(2), PAID % ("ORD-1", "R1")), (2, at(3), PAID % ("ORD-9", "R9"))],
    )


def test_the_second_night_continues_from_the_first(spark, shop, tmp_path):
    root = str(tmp_path / "published")
    assert daily_batch.published_tables(spark, root) is None
    first = {r.output: r.rows for r in daily_batch.run_next_night(spark, shop, root).collect()}
    assert first == {"products": 0, "shop_orders": 2, "notifications": 1, "product_rejects": 0, "checkout_rejects": 0, "payment_requests": 0}

    # A run that stopped after its first output is not current.
    write_snapshot(table(spark, "shop_orders"), root, "shop_orders")
    assert daily_batch.published_tables(spark, root)["shop_orders"].count() == 2

    night = write_tables(
        spark, tmp_path / "second", payment_callbacks=[(3, at(26), PAID % ("ORD-2", "R2"))],
        api_requests=[(1, at(25), "c", "GET", "/api/notifications/254712345678", None, None, "r", 1.0)],
    )
    daily_batch.run_next_night(spark, night, root)
    now = daily_batch.published_tables(spark, root)
    assert {r.order_id: (r.payment_status, r.mpesa_receipt) for r in now["shop_orders"].collect()} == {"ORD-1": ("success", "R1"), "ORD-2": ("success", "R2")}
    assert sorted((r.id, r.order_id, r.read) for r in now["notifications"].collect()) == [(1, "ORD-1", True), (2, "ORD-2", False)]


def test_a_night_writes_only_the_days_it_changes(spark, tmp_path):
    old = [order(i, f"ORD-{i}", hours=24 * i) for i in range(1, 6)]
    message = lambda i: (i, "254712345678", f"ORD-{i}", "hello", "info", False, at(24 * i))
    first = write_tables(
        spark, tmp_path / "first", shop_orders=old, notifications=[message(i) for i in range(1, 6)],
        payment_callbacks=[(1, at(30), PAID % ("ORD-9", "R9"))], api_requests=[(1, at(50), "c", "GET", "/api/notifications/254712345678", None, None, "r", 1.0)],
    )
    root = str(tmp_path / "published")
    daily_batch.run_next_night(spark, first, root)
    before = daily_batch.last_published(spark, root)
    second = write_tables(spark, tmp_path / "second", payment_callbacks=[(2, at(125), PAID % ("ORD-4", "R4"))], checkouts=[(1, at(29), "ORD-9", "Bo", "0712345678", "5", "[]", "x")])
    daily_batch.run_next_night(spark, second, root)
    after = daily_batch.last_published(spark, root)

    moved = lambda name: {day for day, where in after.days[name].items() if before.days[name].get(day) != where}
    assert len(before.days["shop_orders"]) == 5
    assert moved("shop_orders") == {"2025-03-02", "2025-03-05"}  # the new order's day, and that of the paid one
    assert moved("notifications") == {"2025-03-02", "2025-03-06"}
    # One run over all feeds gives the same, also for the message of a waiting event that an earlier fetch had read.
    for name in ("checkouts", "payment_callbacks", "api_requests"):
        both = spark.read.parquet(f"{first}/{name}.parquet").unionByName(spark.read.parquet(f"{second}/{name}.parquet"))
        both.write.parquet(f"{tmp_path}/whole/{name}.parquet")
    for name in (*FEEDS, *daily_batch.CONTINUED_TABLES):
        if name not in ("checkouts", "payment_callbacks", "api_requests"):
            spark.read.parquet(f"{first}/{name}.parquet").write.parquet(f"{tmp_path}/whole/{name}.parquet")
    daily_batch.run_next_night(spark, f"{tmp_path}/whole", f"{tmp_path}/once")
    once = daily_batch.published_tables(spark, f"{tmp_path}/once")
    for name, columns in (("shop_orders", ["order_id", "payment_status", "mpesa_receipt"]), ("notifications", ["order_id", "message", "read", "created_at"])):
        assert sorted(map(tuple, after.tables[name].select(columns).collect())) == sorted(map(tuple, once[name].select(columns).collect()))


def test_reports_over_a_replay(spark, shop):
    r = replay.replay_tables(spark, shop)
    assert [(o.source, o.seq, o.named_key) for o in replay.orphan_events(r).collect()] == [("callback", 2, "ORD-9")]
    final = replay.final_orders(r)
    assert {(d.payment_status, d.orders, d.amount_sum) for d in replay.daily_order_summary(final).collect()} == {("success", 1, Decimal("10.00")), ("pending", 1, Decimal("10.00"))}
    assert [(o.order_id, o.age_hours) for o in replay.stale_pending_orders(final, at(26)).collect()] == [("ORD-2", 25)]
    assert replay.stale_pending_orders(final, at(24)).count() == 0


def test_a_late_event_changes_the_messages_of_its_order(spark, tmp_path):
    root, stored = str(tmp_path), table(spark, "shop_orders", [order(1, "ORD-1", reference="REF-1")])
    feeds = {t: f"{root}/in/{t}" for t in order_state_stream.FEEDS.values()}
    late = {"payment_callbacks": [(2, at(1), PAID % ("ORD-1", "EARLY"))]}
    poll = {"payment_polls": [(1, at(5), "REF-1", '{"status":"SUCCESS","success":true,"provider_reference":"LATER"}')]}
    everything = {name: table(spark, name, (late | poll).get(name, ())) for name in feeds}
    for arriving in (poll, late):
        for name, folder in feeds.items():
            table(spark, name, arriving.get(name, ())).coalesce(1).write.mode("append").parquet(folder)
        order_state_stream.start(spark, feeds, stored, f"{root}/state", f"{root}/checkpoint")
    want = replay.messages(replay.build_replay(replay.ShopFeeds(stored, *[everything[n] for n in (
        "checkouts", "gateway_replies", "payment_polls", "payment_callbacks", "order_confirmations")])))
    got = order_state_stream.current_messages(spark, f"{root}/state")
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    assert [r.source for r in got.collect()] == ["callback"]


def test_a_receipt_on_two_orders_is_reported(spark):
    orders = table(spark, "shop_orders", [order(1, "ORD-1", "success", "R1"), order(2, "ORD-2", "success", "R2")])
    callbacks = table(spark, "payment_callbacks", [(1, at(1), PAID % ("ORD-3", "R1")), (2, at(1), PAID % ("ORD-2", "R2")), (3, at(1), FAILED % "ORD-4")])
    assert [tuple(r) for r in receipt_reuse(orders, callbacks, table(spark, "payment_polls")).collect()] == [("R1", 2, ["ORD-1", "ORD-3"])]
