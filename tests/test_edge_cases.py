"""Bodies that are not quite JSON, very long texts, late deliveries and other rare input. All rows are made up for the tests."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from sokoflow.functions.jsonx import minify, parse
from sokoflow.operators.accounts import login_accounts
from sokoflow.operators.payments import classify_callbacks
from sokoflow.operators.requests import distinct_clients_approx
from sokoflow.streaming import callback_stream, unread_count_stream

T0 = datetime(2025, 3, 1)
REQUESTS = "seq long, ts timestamp, client string, method string, path string, actor_id long, user_agent string, request_id string, duration_ms double"


def request(seq, path, method="GET", client="c", ts=None):
    return (seq, ts or T0 + timedelta(seconds=seq), client, method, path, None, None, "r", 1.0)


def test_only_one_whole_json_value_is_json(spark):
    texts = ['{"a":1}', ' {"a":1} ', "502", "502 Bad Gateway", '{"a":1} xyz', "1,2", "[1", '"a","end of text', "", "null", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    valid = {r.i for r in rows.filter(parse(F.col("t")).isNotNull()).collect()}
    assert valid == {0, 1, 2, 9}


def test_a_json_string_of_a_million_characters_is_minified(spark):
    text = '{ "title" : "' + "a b" * 333_334 + '" , "n": 1 }'
    got = spark.createDataFrame([(text,)], "t string").select(minify(F.col("t"))).first()[0]
    assert got == '{"title":"' + "a b" * 333_334 + '","n":1}'


def test_callback_with_text_after_it_is_invalid(spark):
    good = '{"ExternalReference":"ORD-1","Status":"SUCCESS","ResultCode":0}'
    rows = spark.createDataFrame([(1, T0, good), (2, T0, good + " x"), (3, T0, "502 Bad Gateway")], "seq long, ts timestamp, body string")
    assert {r.seq: r["class"] for r in classify_callbacks(rows).collect()} == {1: "success", 2: "invalid", 3: "invalid"}


def test_distinct_clients_are_exact_for_small_groups(spark):
    log = spark.createDataFrame([request(i, "/api/products", client=f"c{i % 150}") for i in range(400)], REQUESTS)
    assert [(r.requests, r.distinct_clients) for r in distinct_clients_approx(log).collect()] == [(400, 150)]


def test_login_emails_match_exactly(spark):
    accounts = spark.createDataFrame([(7, "a@shop.example", "h", T0)], "id long, email string, password_hash string, created_at timestamp")
    logins = spark.createDataFrame([(1, T0, "c", "a@shop.example", "h"), (2, T0, "c", "A@shop.example", "h"), (3, T0, "c", None, "h")], "seq long, ts timestamp, client string, email string, password_hash string")
    assert {r.seq: r.account_id for r in login_accounts(logins, accounts).collect()} == {1: 7, 2: None, 3: None}


def test_a_callback_ten_days_late_is_counted(spark, tmp_path):
    body = '{"ExternalReference":"ORD-1","Status":"SUCCESS","ResultCode":0,"MpesaReceiptNumber":"R"}'
    schema, root = "seq long, ts timestamp, body string", str(tmp_path)
    for rows in ([(1, T0 + timedelta(days=20), body)], [(2, T0 + timedelta(days=10), body), (1, T0 + timedelta(days=20), body)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/in")
        callback_stream.start(spark, f"{root}/in", f"{root}/state", f"{root}/checkpoint")
    assert [(r.callbacks, r.last_seq) for r in callback_stream.current_summary(spark, f"{root}/state").collect()] == [(2, 1)]


def test_a_late_fetch_clears_only_what_it_saw(spark, tmp_path):
    root = str(tmp_path)
    messages = [(d, "0712", "o", "m", "info", False, T0 + timedelta(days=d)) for d in (1, 2, 3, 100)]
    schema = "id long, customer_phone string, order_id string, message string, type string, read boolean, created_at timestamp"
    spark.createDataFrame(messages, schema).write.parquet(f"{root}/messages")
    for i, day in enumerate((None, 2)):
        path = "/api/notifications/0712" if day else "/api/products"
        spark.createDataFrame([request(i, path, ts=T0 + timedelta(days=day or 0))], REQUESTS).write.mode("append").parquet(f"{root}/requests")
        unread_count_stream.start(spark, f"{root}/messages", f"{root}/requests", f"{root}/state", f"{root}/checkpoint")
        assert [r.unread for r in unread_count_stream.current_counts(spark, f"{root}/state").collect()] == [2 if day else 4]
