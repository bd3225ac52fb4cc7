"""Audits that join feeds by time, compared with plain loops, and two nights compared with one replay."""

import os
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from sokoflow.operators.catalogue import apply_commands
from sokoflow.plans import daily_batch, replay
from sokoflow.plans.latest import with_latest
from sokoflow.sources.schemas import TABLES
from sokoflow.sources.tables import read_table

T0 = datetime(2025, 3, 1)


@pytest.mark.parametrize("slice_length", [1, 7, 1000])
def test_latest_change_before_each_event(spark, slice_length):
    changes = [("a", 3, 1, "x"), ("a", 3, 2, "y"), ("a", 20, 3, "z"), ("b", -5, 1, "w"), (None, 1, 1, "n")]
    events = [(i, key, at) for i, (key, at) in enumerate((k, t) for k in ("a", "b", "c", None) for t in (-9, 2, 3, 3, 19, 20, 500))]
    got = with_latest(
        spark.createDataFrame(events, "n int, key string, at long"),
        spark.createDataFrame(changes, "key string, at long, tie long, value string"), "key", "value", slice_length,
    )
    def latest(key, at):
        return max(((t, tie, v) for k, t, tie, v in changes if k == key and k is not None and t <= at), default=(None,))[-1]
    assert sorted((r.n, r.value) for r in got.collect()) == [(n, latest(key, at)) for n, key, at in events]


def test_two_nights_end_like_one_replay_over_all_feeds(spark, data_dir, tmp_path):
    base, root = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    ts = [r.ts for r in read_table(spark, base, "checkouts").select("ts").collect()]
    cut = sorted(ts)[len(ts) // 2]
    columns = ["id", "order_id", *replay.STATE_COLUMNS]
    final = replay.final_orders(replay.replay_tables(spark, base)).select(*columns)
    want = sorted(map(tuple, final.collect()), key=lambda r: r[0])
    chain = daily_batch.run_nightly_batch_chain(spark, base, cut, root)
    assert sorted(map(tuple, chain.select(*columns).collect()), key=lambda r: r[0]) == want
    assert 0 < chain.filter("night1_payment_status is null").count() < len(want)

    products = apply_commands(read_table(spark, base, "products"), read_table(spark, base, "product_changes"))[0]
    published = daily_batch.published_tables(spark, root)["products"]
    assert sorted(map(str, published.collect())) == sorted(map(str, products.select(*published.columns).collect()))

    # The second night again: it starts from what the first one left, so its results are the same.
    again = daily_batch.last_published(spark, root, "second")
    assert again.tables["shop_orders"].count() == chain.filter("night1_order_status is not null").count()


def test_an_event_waits_for_its_order(spark, tmp_path):
    """A reply and a poll come a night before the checkout they belong to; another order took the reference later."""
    def at(hours):
        return T0 + timedelta(hours=hours)
    base = str(tmp_path / "in")
    rows = {
        "shop_orders": [(1, "ORD-1", "Ann", "0712345678", None, "Main St", "[]", Decimal("1.00"), None, None, "pending", "pending", None, None, T0)],
        "checkouts": [(1, at(30), "ORD-2", "Ben", "0712345678", "5", "[]", "Side St")],
        "gateway_replies": [(1, at(2), "ORD-2", '{"ResponseCode":0,"success":true,"TransactionReference":"TX1"}'),
                            (2, at(4), "ORD-1", '{"ResponseCode":0,"success":true,"TransactionReference":"TX1"}')],
        "payment_polls": [(1, at(3), "TX1", '{"Status":"SUCCESS","MpesaReceiptNumber":"R1"}'), (2, at(1), "TX1", '{"Status":"SUCCESS","MpesaReceiptNumber":"R0"}')],
    }
    for name in (*daily_batch.CONTINUED_TABLES, *daily_batch.WAITING_FEEDS, "checkouts", "product_changes", "api_requests"):
        spark.createDataFrame(rows.get(name, []), TABLES[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    got = daily_batch.run_nightly_batch_chain(spark, base, at(24), str(tmp_path / "out")).collect()
    assert {(r.order_id, r.payment_reference, r.mpesa_receipt, r.night1_payment_status) for r in got} == {("ORD-1", "TX1", None, "pending"), ("ORD-2", "TX1", "R1", None)}
