"""The Spark order replay against a plain sequential fold over made-up event histories.

The fold walks all events in (ts, kind, seq) order, keeps each order's columns in a dict, resolves a
poll to the lowest-id order whose reference equals the poll's at that moment, and applies the
transition rules one event at a time. Scenarios are random but seeded; references are drawn from a
small pool so that orders share them, timestamps from a few values so that events tie.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from sokoflow.plans.replay import ShopFeeds, build_replay, event_history, final_orders, messages

T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)
KIND_RANK = {"checkout": 0, "reply": 1, "poll": 2, "callback": 3, "confirmation": 4}

# Made-up gateway bodies for the test, covering the type-strict cases.
REPLY_BODIES = [
    '{"ResponseCode":0,"TransactionReference":"REF"}', '{"success":true,"transaction_reference":"REF"}',
    '{"ResponseCode":0}', '{"ResponseCode":"0","TransactionReference":"REF"}', '{"success":"true"}',
    '{"errorCode":"500"}', None, "<html>error</html>",
]
POLL_BODIES = ['{"Status":"SUCCESS","MpesaReceiptNumber":"PR1"}', '{"Status":"SUCCESS"}', '{"Status":"success"}', '{"Status":"FAILED"}', None, "{}"]
CALLBACK_BODIES = [
    '{"ExternalReference":"OID","Status":"SUCCESS","ResultCode":0,"MpesaReceiptNumber":"CB1"}',
    '{"ExternalReference":"OID","Status":"SUCCESS","ResultCode":0}',
    '{"ExternalReference":"OID","Status":"SUCCESS","ResultCode":"0","MpesaReceiptNumber":"CB2"}',
    '{"ExternalReference":"OID","Status":"FAILED","ResultCode":1032}',
    '{"ExternalReference":"OID","Status":"","ResultCode":0}',
    '{"ExternalReference":"OID","Stat',
]


def ms(ts):
    return int(ts.timestamp() * 1000)


def scenario(rng, sid, seq):
    refs = [f"S{sid}-R{i}" for i in range(3)] + [f"FALLBACK-{sid}", f"TEST-{sid}"]
    stored, checkouts, replies, polls, callbacks, confirmations = [], [], [], [], [], []
    for k in range(rng.randint(0, 3)):
        stored.append({
            "id": sid * 100 + k + 1, "order_id": f"S{sid}-O{k}", "customer_name": "N", "customer_phone": "0712345678",
            "customer_email": None, "delivery_address": "A", "items": "[]", "total_amount": "10.00",
            "payment_reference": rng.choice(refs + [None]), "mpesa_receipt": None,
            "payment_status": rng.choice(["pending", "success", "failed", None]), "order_status": rng.choice(["pending", "paid", "confirmed"]),
            "estimated_delivery": None, "receipt_number": None, "created_at": T0 - timedelta(days=1),
        })
    times = [T0 + timedelta(minutes=m) for m in range(4)]
    new_ids = [f"S{sid}-N{k}" for k in range(rng.randint(0, 3))]
    for oid in new_ids + ([stored[0]["order_id"]] if stored and rng.random() < 0.3 else []):
        for _ in range(rng.choice([1, 1, 2])):
            seq[0] += 1
            checkouts.append({"seq": seq[0], "ts": rng.choice(times), "external_reference": oid, "customer_name": "N", "phone_number": "0712345678", "amount": "10.5", "items": "[]", "delivery_address": "A"})
    names = [o["order_id"] for o in stored] + new_ids + [f"S{sid}-UNKNOWN"]
    for _ in range(rng.randint(0, 8)):
        seq[0] += 1
        kind = rng.choice(["reply", "poll", "callback", "confirmation"])
        ts = rng.choice(times)
        if kind == "reply":
            body = rng.choice(REPLY_BODIES)
            body = body.replace("REF", rng.choice(refs[:3])) if body else body
            replies.append({"seq": seq[0], "ts": ts, "order_id": rng.choice(names), "body": body})
        elif kind == "poll":
            polls.append({"seq": seq[0], "ts": ts, "reference": rng.choice(refs), "body": rng.choice(POLL_BODIES)})
        elif kind == "callback":
            callbacks.append({"seq": seq[0], "ts": ts, "body": rng.choice(CALLBACK_BODIES).replace("OID", rng.choice(names))})
        else:
            confirmations.append({"seq": seq[0], "ts": ts, "order_id": rng.choice(names), "estimated_delivery": rng.choice([None, T0 + timedelta(days=3)])})
    return stored, checkouts, replies, polls, callbacks, confirmations


def fold(stored, checkouts, replies, polls, callbacks, confirmations):
    """Sequential reading of the transition rules; returns (final states, messages, history)."""
    state = {o["order_id"]: dict(o, events_applied=0, is_new=False, phone=o["customer_phone"]) for o in stored}
    order_key = {o["order_id"]: (0, o["id"], 0) for o in stored}
    firsts = {}
    for c in sorted(checkouts, key=lambda c: (c["ts"], c["seq"])):
        ref = c["external_reference"]
        if ref not in state and ref not in firsts:
            firsts[ref] = c
    for ref, c in firsts.items():
        state[ref] = {"order_id": ref, "payment_reference": None, "payment_status": "pending", "order_status": "pending", "mpesa_receipt": None,
                      "receipt_number": None, "estimated_delivery": None, "events_applied": 0, "is_new": True, "phone": c["phone_number"]}
        order_key[ref] = (1, c["ts"], c["seq"])
    events = [(c["ts"], 0, c["seq"], "checkout", c) for c in firsts.values()]
    events += [(r["ts"], 1, r["seq"], "reply", r) for r in replies]
    events += [(p["ts"], 2, p["seq"], "poll", p) for p in polls]
    events += [(b["ts"], 3, b["seq"], "callback", b) for b in callbacks]
    events += [(f["ts"], 4, f["seq"], "confirmation", f) for f in confirmations]
    msgs, history = {}, {}
    for ts, _, seq, kind, e in sorted(events, key=lambda x: x[:3]):
        applied = True
        if kind == "checkout":
            oid = e["external_reference"]
            msgs[(kind, seq)] = (oid, f"Payment initiated for order #{oid}. Amount: KSh {e['amount']}. Please check your phone for M-Pesa prompt.")
        elif kind == "reply":
            oid = e["order_id"]
            if oid not in state:
                continue
            o = state[oid]
            try:
                v = json.loads(e["body"]) if e["body"] is not None else None
                failed = e["body"] is None
            except ValueError:
                v, failed = None, True
            if failed:
                o["payment_reference"] = f"FALLBACK-{ms(ts)}"
            elif isinstance(v, dict) and ((type(v.get("ResponseCode")) in (int, float) and not isinstance(v.get("ResponseCode"), bool) and v.get("ResponseCode") == 0) or v.get("success") is True):
                given = [x for x in (v.get("TransactionReference"), v.get("transaction_reference")) if isinstance(x, str) and x]
                o["payment_reference"] = given[0] if given else f"GW-{ms(ts)}"
            else:
                o["payment_status"], o["order_status"] = "failed", "payment_failed"
        elif kind == "poll":
            carriers = [k for k, o in state.items() if o["payment_reference"] == e["reference"]]
            if not carriers:
                continue
            oid = min(carriers, key=lambda k: order_key[k])
            o = state[oid]
            try:
                v = json.loads(e["body"]) if e["body"] else None
            except ValueError:
                v = None
            ok = isinstance(v, dict) and v.get("Status") == "SUCCESS" and not e["reference"].startswith(("TEST-", "FALLBACK-"))
            applied = ok and o["payment_status"] != "success"
            if applied:
                receipt = v.get("MpesaReceiptNumber") if isinstance(v.get("MpesaReceiptNumber"), str) and v.get("MpesaReceiptNumber") else "N/A"
                o.update(payment_status="success", order_status="confirmed", mpesa_receipt=receipt, receipt_number=f"RCPT-{ms(ts)}")
                msgs[(kind, seq)] = (oid, f"\U0001F389 Payment successful for order #{oid}! Receipt: {receipt}. Your order is being processed.")
        elif kind == "callback":
            try:
                v = json.loads(e["body"])
            except ValueError:
                continue
            if not isinstance(v, dict) or not v.get("ExternalReference") or not v.get("Status"):
                continue
            oid = v["ExternalReference"]
            if oid not in state:
                continue
            o = state[oid]
            rc = v.get("ResultCode")
            if v["Status"] == "SUCCESS" and type(rc) in (int, float) and rc == 0:
                receipt = v.get("MpesaReceiptNumber") if isinstance(v.get("MpesaReceiptNumber"), str) else None
                o.update(payment_status="success", order_status="paid", mpesa_receipt=receipt, receipt_number=f"RCPT-{ms(ts)}")
                msgs[(kind, seq)] = (oid, f"\U0001F389 Payment successful for order #{oid}! Receipt: {receipt or 'N/A'}. Thank you for your order!")
            else:
                o["payment_status"] = "failed"
        else:
            oid = e["order_id"]
            if oid not in state:
                continue
            o = state[oid]
            o.update(order_status="confirmed", estimated_delivery=e["estimated_delivery"])
            eta = e["estimated_delivery"].strftime("%-m/%-d/%Y, %-I:%M:%S %p") if e["estimated_delivery"] else "Invalid Date"
            msgs[(kind, seq)] = (oid, f"Your order #{oid} has been confirmed! Estimated delivery: {eta}")
        oid = e.get("external_reference") if kind == "checkout" else oid
        state[oid]["events_applied"] += int(applied)
        history[(oid, kind, seq)] = (applied, state[oid]["payment_status"], state[oid]["order_status"])
    return state, msgs, history


def test_replay_matches_sequential_fold(spark):
    rng = random.Random(7)
    seq = [0]
    parts = [scenario(rng, sid, seq) for sid in range(1, 400)]
    tables = [sum((p[i] for p in parts), []) for i in range(6)]
    expected_state, expected_msgs, expected_hist = {}, {}, {}
    for p in parts:
        s, m, h = fold(*p)
        expected_state.update(s)
        expected_msgs.update(m)
        expected_hist.update(h)

    from sokoflow.sources import schemas as S

    def frame(rows, schema):
        names = [f.name for f in schema.fields]
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema.simpleString().replace("decimal(10,2)", "string")).select(
            *[spark_col(f) for f in schema.fields]
        )

    from pyspark.sql import functions as F

    def spark_col(f):
        return F.col(f.name).cast(f.dataType).alias(f.name)

    feeds = ShopFeeds(
        frame(tables[0], S.SHOP_ORDERS), frame(tables[1], S.CHECKOUTS), frame(tables[2], S.GATEWAY_REPLIES),
        frame(tables[3], S.PAYMENT_POLLS), frame(tables[4], S.PAYMENT_CALLBACKS), frame(tables[5], S.ORDER_CONFIRMATIONS),
    )
    r = build_replay(feeds)
    got = {row.order_id: row for row in final_orders(r).collect()}
    assert set(got) == set(expected_state)
    for oid, exp in expected_state.items():
        row = got[oid]
        for col in ["payment_reference", "payment_status", "order_status", "mpesa_receipt", "receipt_number", "estimated_delivery", "events_applied"]:
            want = exp[col].replace(tzinfo=None) if isinstance(exp[col], datetime) else exp[col]
            assert getattr(row, col) == want, (oid, col, getattr(row, col), want)
    got_msgs = {(m.source, m.seq): (m.order_id, m.message) for m in messages(r).collect()}
    assert got_msgs == expected_msgs
    got_hist = {(h.order_id, h.kind, h.seq): (h.applied, h.payment_status, h.order_status) for h in event_history(r).collect()}
    assert got_hist == expected_hist
