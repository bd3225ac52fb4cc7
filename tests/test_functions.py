"""Column functions against hand-worked cases, including odd values."""

from decimal import Decimal

from pyspark.sql import functions as F

from sokoflow.functions import jsonx as J
from sokoflow.functions.numbers import leading_price, leading_quantity, whole_price, whole_quantity
from sokoflow.functions.paths import percent_decode, route
from sokoflow.functions.phones import canonical_phone
from sokoflow.functions.text import clean_address, normalise_title
from sokoflow.operators.geocode import format_address


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_canonical_phone(spark):
    cases = {
        "0712345678": "254712345678",
        "254712345678": "254712345678",
        "+254 712 345 678": "254712345678",
        "712345678": "254712345678",
        "0712+345678": "254712345678",
        "071234567": "254071234567",
        "abcdefghi": "254abcdefghi",
        "++254712345678": None,
        "0712-345-678": None,
        "255712345678": None,
        " 0712345678\t": "254712345678",
        "0712 345678": "254712345678",
        "﻿0712345678": "254712345678",
        "": None,
        None: None,
    }
    got = one_col(spark, list(cases), canonical_phone)
    assert got == list(cases.values())


def test_leading_and_whole_numbers(spark):
    texts = ["12.5kg", "1.005", "1e3", "-3.9", ".5", "99999999.995", "abc", " 99.5", "0x1A", "12 pcs", "", None, "NaN", "1,250.00", "+7", "5.", "2147483648"]
    price = one_col(spark, texts, leading_price)
    qty = one_col(spark, texts, leading_quantity)
    assert price == [
        Decimal("12.50"), Decimal("1.01"), Decimal("1000.00"), Decimal("-3.90"), Decimal("0.50"), None, None, Decimal("99.50"),
        Decimal("0.00"), Decimal("12.00"), None, None, None, Decimal("1.00"), Decimal("7.00"), Decimal("5.00"), None,
    ]
    assert qty == [12, 1, 1, -3, None, 99999999, None, 99, None, 12, None, None, None, 1, 7, 5, None]
    assert one_col(spark, ["12.0", " 7 ", "7x", None], whole_quantity) == [None, 7, None, None]
    assert one_col(spark, ["12.50", " 1e3 ", "12.5kg", None, "Infinity"], whole_price) == [Decimal("12.50"), Decimal("1000.00"), None, None, None]


def test_type_strict_json(spark):
    bodies = ['{"ResultCode":0}', '{"ResultCode":"0"}', '{"ResultCode":0.0}', '{"ResultCode":null}', "{}", "<html>", None, '{"ResultCode":1}']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string").withColumn("v", J.parse(F.col("body")))
    got = [r[0] for r in df.orderBy("i").select(J.number_equals(F.col("v"), "ResultCode", 0)).collect()]
    assert got == [True, False, True, False, False, False, False, False]
    kinds = [r[0] for r in df.orderBy("i").select(J.json_type(J.member(F.col("v"), "ResultCode"))).collect()]
    assert kinds == ["number", "string", "number", "null", None, None, None, "number"]


def test_truthiness(spark):
    bodies = ['{"a":""}', '{"a":0}', '{"a":false}', '{"a":null}', "{}", '{"a":"x"}', '{"a":[]}', '{"a":{}}', '{"a":1}']
    got = one_col(spark, bodies, lambda c: J.truthy(J.parse(c), "a"))
    assert got == [False, False, False, False, False, True, True, True, True]


def test_minify_keeps_key_order_and_strings(spark):
    got = one_col(spark, [' [ {"b" : 1, "a":"x  y"} , 2 ]\n', '{"s":"q\\" x"}'], J.minify)
    assert got == ['[{"b":1,"a":"x  y"},2]', '{"s":"q\\" x"}']


def test_percent_decode(spark):
    got = one_col(spark, ["07%2012", "+254%207", "%E0%A4%A", "%C3%28", "abc%zz", "%F0%9F%8E%89"], percent_decode)
    assert got == ["07 12", "+254 7", None, None, None, "\U0001F389"]


def test_route_templates(spark):
    paths = ["/api/products/12", "/api/products", "/api/notifications/0712/unread-count", "/api/notifications/07?x=1", "/uploads/a.jpg", "/health", "/api/admin/images/x.png"]
    assert one_col(spark, paths, route) == [
        "/api/products/{id}", "/api/products", "/api/notifications/{phone}/unread-count", "/api/notifications/{phone}",
        "/uploads/{file}", "/health", "/api/admin/images/{filename}",
    ]


def test_address_format(spark):
    bodies = ['{"address":{"city":"B","road":"A","suburb":""}}', '{"address":{"town":"T"},"display_name":"D"}', '{"display_name":"D"}', "{}", None, "not json"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    address, error = format_address(F.col("body"))
    got = [(r[0], r[1]) for r in df.orderBy("i").select(address, error).collect()]
    assert got == [("A, B", False), ("", False), ("D", False), ("Nairobi, Kenya", False), ("Nairobi, Kenya", True), ("Nairobi, Kenya", True)]


def test_title_and_address_normalising(spark):
    assert one_col(spark, ["  Ｆｒｅｓｈ  Eggs ", "fresh eggs"], normalise_title) == ["fresh eggs", "fresh eggs"]
    addr = one_col(spark, ["12  Main Rd. Directions: turn LEFT ", "12 main rd"], lambda c: clean_address(c)[0])
    assert addr == ["12 main rd", "12 main rd"]


def test_webhook_log_lines(spark, tmp_path):
    from sokoflow.sources.json_io import parse_bodies, read_webhook_log

    # Made-up capture log: two deliveries, one with a truncated body, and one unreadable line.
    lines = [
        '{"seq": 1, "ts": "2025-03-01T00:00:00Z", "body": "{\\"ExternalReference\\":\\"ORD-1\\",\\"Status\\":\\"SUCCESS\\",\\"ResultCode\\":0}"}',
        '{"seq": 2, "ts": "2025-03-01T00:00:01Z", "body": "{\\"ExternalReference\\":\\"ORD-2\\",\\"Sta"}',
        "not an envelope",
    ]
    (tmp_path / "log.txt").write_text("\n".join(lines) + "\n")
    good, bad = read_webhook_log(spark, str(tmp_path))
    parsed = {r.seq: (r.parsed, r.external_reference, r.result_code_type, r.reject_reason) for r in parse_bodies(good).collect()}
    assert parsed == {1: (True, "ORD-1", "number", None), 2: (False, None, None, "not_json")}
    assert [r.line for r in bad.collect()] == ["not an envelope"]


def test_json_checks_look_a_member_up_once_or_twice(spark):
    """Spark evaluates every mention of a member anew."""
    v = F.col("v")
    mentions = [str(c).count("$.a") for c in (J.truthy(v, "a"), J.string_member(v, "a"), J.is_true(v, "a"), J.number_equals(v, "a", 0))]
    assert mentions == [1, 2, 2, 2]


def test_zero_is_falsy_however_it_is_spelled(spark):
    bodies = ['{"a":%s}' % a for a in ("0.00", "-0", "0e5", "0E-7", "1e-400", "1e-5", '"0"', '"null"', "[]", '" "')]
    assert one_col(spark, bodies, lambda c: J.truthy(J.parse(c), "a")) == [False] * 5 + [True] * 5
