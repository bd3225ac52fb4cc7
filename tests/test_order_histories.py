"""Hand-worked order histories: each starts with a valid checkout whose payment request the gateway
accepted (unless the history says otherwise), then applies the listed events one minute apart.
Bodies, phones and receipts are made up for the test."""

from datetime import datetime, timedelta

import pytest

from sokoflow.plans.replay import ShopFeeds, build_replay, final_orders, messages
from sokoflow.sources import schemas as S

T0 = datetime(2025, 3, 1, 12, 0, 0)

ACCEPTED = '{"ResponseCode":0,"TransactionReference":"TX{n}"}'
REJECTED = '{"ResponseCode":1,"message":"declined"}'
CB_OK = '{"ExternalReference":"{o}","Status":"SUCCESS","ResultCode":0,"MpesaReceiptNumber":"{r}"}'
CB_OK_NO_RECEIPT = '{"ExternalReference":"{o}","Status":"SUCCESS","ResultCode":0}'
CB_FAIL = '{"ExternalReference":"{o}","Status":"FAILED","ResultCode":1032}'
CB_STRING_ZERO = '{"ExternalReference":"{o}","Status":"SUCCESS","ResultCode":"0","MpesaReceiptNumber":"A"}'
POLL_OK = '{"Status":"SUCCESS","MpesaReceiptNumber":"{r}"}'
POLL_OK_NO_RECEIPT = '{"Status":"SUCCESS"}'
POLL_FAILED = '{"Status":"FAILED"}'

# (later events, payment_status, order_status, mpesa_receipt, messages)
HISTORIES = [
    ([], "pending", "pending", None, 1),
    ([("reply", REJECTED)], "failed", "payment_failed", None, 1),
    ([("reply", REJECTED), ("confirm", None)], "failed", "confirmed", None, 2),
    ([("reply", None), ("poll_fallback", POLL_OK)], "pending", "pending", None, 1),
    ([("callback", CB_OK, "A")], "success", "paid", "A", 2),
    ([("callback", CB_OK, "A"), ("callback", CB_FAIL)], "failed", "paid", "A", 2),
    ([("callback", CB_OK, "A"), ("callback", CB_OK_NO_RECEIPT)], "success", "paid", None, 3),
    ([("callback", CB_OK, "A"), ("poll", POLL_OK, "B")], "success", "paid", "A", 2),
    ([("poll", POLL_OK, "B"), ("callback", CB_OK, "A")], "success", "paid", "A", 3),
    ([("callback", CB_OK, "A"), ("callback", CB_FAIL), ("poll", POLL_OK, "B")], "success", "confirmed", "B", 3),
    ([("poll", POLL_OK_NO_RECEIPT)], "success", "confirmed", "N/A", 2),
    ([("poll", POLL_FAILED)], "pending", "pending", None, 1),
    ([("callback", CB_STRING_ZERO)], "failed", "pending", None, 1),
]


def build(spark):
    checkouts, replies, polls, callbacks, confirmations = [], [], [], [], []
    seq = 0
    for n, (events, *_) in enumerate(HISTORIES):
        oid = f"ORD-{n}"
        seq += 1
        checkouts.append((seq, T0, oid, "Test Buyer", "0712345678", "100", "[]", "Somewhere"))
        t = T0 + timedelta(minutes=1)
        kinds = [e[0] for e in events]
        if "reply" not in kinds:
            seq += 1
            replies.append((seq, t, oid, ACCEPTED.replace("{n}", str(n))))
        for e in events:
            t += timedelta(minutes=1)
            seq += 1
            kind, body = e[0], e[1]
            receipt = e[2] if len(e) > 2 else ""
            if kind == "reply":
                replies.append((seq, t, oid, body))
            elif kind == "confirm":
                confirmations.append((seq, t, oid, T0 + timedelta(days=3)))
            elif kind == "callback":
                callbacks.append((seq, t, body.replace("{o}", oid).replace("{r}", receipt)))
            elif kind == "poll":
                polls.append((seq, t, f"TX{n}", body.replace("{r}", receipt)))
            else:
                fallback = f"FALLBACK-{int((T0 + timedelta(minutes=2)).timestamp() * 1000)}"
                polls.append((seq, t, fallback, body.replace("{r}", receipt)))
    orders = spark.createDataFrame([], S.SHOP_ORDERS)

    def mk(rows, schema):
        return spark.createDataFrame(rows, schema)

    return ShopFeeds(orders, mk(checkouts, S.CHECKOUTS), mk(replies, S.GATEWAY_REPLIES), mk(polls, S.PAYMENT_POLLS),
                     mk(callbacks, S.PAYMENT_CALLBACKS), mk(confirmations, S.ORDER_CONFIRMATIONS))


@pytest.fixture(scope="module")
def outcome(spark):
    r = build_replay(build(spark))
    final = {row.order_id: row for row in final_orders(r).collect()}
    counts = {}
    for m in messages(r).collect():
        counts[m.order_id] = counts.get(m.order_id, 0) + 1
    return final, counts


@pytest.mark.parametrize("n", range(len(HISTORIES)))
def test_history(outcome, n):
    final, counts = outcome
    _, payment_status, order_status, receipt, n_messages = HISTORIES[n]
    row = final[f"ORD-{n}"]
    assert (row.payment_status, row.order_status, row.mpesa_receipt) == (payment_status, order_status, receipt)
    assert counts.get(f"ORD-{n}", 0) == n_messages
