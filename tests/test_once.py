"""Costly steps are taken once for each row, whatever reads their results."""

import re

import pytest

from sokoflow.operators.checkout import decide_checkouts
from sokoflow.operators.payments import classify_callbacks, classify_replies
from sokoflow.plans.replay import ShopFeeds, build_replay
from sokoflow.sources.schemas import TABLES


@pytest.mark.parametrize("classify, schema, keep", [
    (classify_replies, "seq long, ts timestamp, order_id string, body string", "verdict != 'rejected' and reference is not null"),
    (classify_callbacks, "seq long, ts timestamp, body string", "class != 'invalid' and external_reference is not null"),
])
def test_filters_do_not_parse_again(spark, classify, schema, keep):
    found = classify(spark.createDataFrame([], schema).repartition(2)).filter(keep)
    assert found._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") == 1


def test_checkouts_are_read_once(spark):
    checkouts, orders = (spark.createDataFrame([], TABLES[name]).repartition(2) for name in ("checkouts", "shop_orders"))
    found = decide_checkouts(checkouts, orders).filter("outcome = 'accepted' and canonical_phone is not null and amount_value > 0")
    plan = found._jdf.queryExecution().optimizedPlan().toString().lower()
    # One pattern for each of: white space in phones, their plus sign, white space around amounts; at most two groups of checkouts.
    assert plan.count("regexp_replace(") <= 6 and plan.count("parsejson") <= 2


def test_one_sort_serves_all_windows_over_events(spark):
    names = ("shop_orders", "checkouts", "gateway_replies", "payment_polls", "payment_callbacks", "order_confirmations")
    events = build_replay(ShopFeeds(*(spark.createDataFrame([], TABLES[name]) for name in names))).events
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Sort \[order_id#\d+ ASC NULLS FIRST, ", plan)) == 1
