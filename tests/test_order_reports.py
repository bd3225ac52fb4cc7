"""Delivery, sales and callback reports on a few orders made up for the tests, with the rows worked out by hand."""

import json
from datetime import date, datetime
from decimal import Decimal

from sokoflow.operators.callback_trust import callback_trust_audit
from sokoflow.plans.order_reports import delivery_list, delivery_plan, sales_report
from sokoflow.sources.schemas import TABLES

MONDAY = datetime(2025, 3, 3, 8)
BASKET = [{"id": 1, "price": 10.005, "quantity": 2}, {"id": 1, "price": 1, "quantity": 1}, {"id": 2, "price": 5, "quantity": 4}]
ODD_BASKET = [{"id": "1", "price": 1, "quantity": 1}, {"id": 3, "price": "7", "quantity": 2}, {"id": 3, "price": 7, "quantity": 1.5}, 4, None]


def table(spark, name, *rows):
    """A shop table from rows that name only some columns."""
    fields = TABLES[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], spark.createDataFrame([], TABLES[name]).schema)


def order(i, items, **more):
    return {
        "id": i, "order_id": f"O{i}", "customer_name": "Test Person", "customer_phone": "0700000001", "delivery_address": " 1  Test Road. Directions: left ",
        "items": items if isinstance(items, str) else json.dumps(items), "total_amount": Decimal("41.01"), "payment_status": "success", "created_at": MONDAY, **more,
    }


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_delivery_plan_and_list(spark):
    day = datetime(2025, 3, 9, 23, 30)
    orders = table(
        spark, "shop_orders", order(1, BASKET, estimated_delivery=day), order(2, BASKET[:1], estimated_delivery=day, payment_status="pending"),
        order(3, BASKET), order(4, ODD_BASKET, estimated_delivery=day, payment_status=None, customer_phone="12"), order(5, "{", estimated_delivery=day),
    )
    catalogue = table(spark, "products", {"id": 1, "title": "Eggs", "price": Decimal(1)})
    d = date(2025, 3, 9)
    assert rows(delivery_plan(orders, catalogue)) == [(d, 1, "Eggs", 2, 5, 2), (d, 2, None, 1, 4, 0), (d, 3, None, 1, 2, 2)]
    listed = rows(delivery_list(orders))
    assert [(r[1], r[3], r[6]) for r in listed] == [("O1", "254700000001", "success"), ("O2", "254700000001", "pending"), ("O4", "12", None), ("O5", "254700000001", "success")]
    assert {r[4] for r in listed} == {"1 test road"}


def test_sales_use_the_category_of_their_time(spark):
    products = table(spark, "products", {"id": 1, "title": "Eggs", "price": Decimal(1), "type": " EGGS  fresh"}, {"id": 2, "title": "Feed", "price": Decimal(1), "type": ""})
    replace = {"seq": 1, "ts": datetime(2025, 3, 5), "op": "replace", "id": 1, "title": "Eggs", "type": "Meat", "price": "1", "quantity": "1", "availability": True}
    changes = table(spark, "product_changes", replace, {"seq": 2, "ts": datetime(2025, 3, 12), "op": "delete", "id": 1})
    orders = table(
        spark, "shop_orders", order(1, BASKET), order(2, BASKET[:1], created_at=datetime(2025, 3, 9, 23)), order(3, BASKET[:1], created_at=datetime(2025, 3, 12)),
        order(4, BASKET[1:2], created_at=None), order(5, BASKET, payment_status="failed"), order(6, ODD_BASKET),
    )
    w1, w2 = date(2025, 3, 3), date(2025, 3, 10)
    money = lambda x: Decimal(x).quantize(Decimal("0.01"))
    want = [
        ("category", w1, "eggs fresh", 1, 3, money("21.02")), ("category", w1, "none", 1, 4, money(20)), ("category", w1, "meat", 1, 2, money("20.02")),
        ("category", w2, "none", 1, 2, money("20.02")), ("category", None, "eggs fresh", 1, 1, money(1)),
        ("week", w1, None, 2, 9, money("61.04")), ("week", w2, None, 1, 2, money("20.02")), ("week", None, None, 1, 1, money(1)), ("all", None, None, 4, 12, money("82.06")),
    ]
    report = sales_report(orders, products, changes)
    assert rows(report) == sorted(want, key=str)
    assert "parse_json" not in report._jdf.queryExecution().optimizedPlan().toString()  # baskets were parsed before, once


def test_callbacks_are_checked_against_orders(spark):
    orders = table(
        spark, "shop_orders", order(1, [], payment_reference="TX1"), order(2, [], payment_reference="FALLBACK-1"), order(3, [], payment_reference=None, customer_phone="1"),
    )
    replies = table(spark, "gateway_replies", {"seq": 1, "ts": MONDAY, "order_id": "O3", "body": '{"ResponseCode":0}'}, {"seq": 2, "ts": MONDAY, "order_id": "O2", "body": '{"ResponseCode":1}'})
    says = lambda seq, to, **more: {"seq": seq, "ts": MONDAY, "body": json.dumps({"ExternalReference": to, "Status": "SUCCESS", "ResultCode": 0, **more})}
    good = says(1, "O1", Amount=41.01, Phone="+254700000001", MpesaReceiptNumber="R1")
    callbacks = table(
        spark, "payment_callbacks", good, good, says(2, "O2", Amount=1e30, MpesaReceiptNumber="R2"), says(3, "O3", Amount="41.01", Phone="0700000001", MpesaReceiptNumber="R2"),
        says(4, "O9", Amount=41.01, Phone="0700000001", MpesaReceiptNumber="N/A"), says(5, "O1", Amount=41.014, Phone="0700000002"), says(6, "O1", ResultCode=1),
    )
    got = callback_trust_audit(orders, table(spark, "checkouts"), replies, table(spark, "payment_polls"), callbacks)
    assert rows(got) == [
        (1, "O1", True, True, True, True, True, False), (2, "O2", True, False, False, None, False, True), (3, "O3", True, True, None, None, False, True),
        (4, "O9", False, None, None, None, None, True), (5, "O1", True, True, True, False, None, True),
    ]
