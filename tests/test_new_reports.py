"""Products that ran out, similar customers and event paths against plain loops, on rows made up for the tests."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from sokoflow.operators import similar_customers, stock
from sokoflow.plans import event_paths

T0 = datetime(2025, 3, 1)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stock_runs_out_as_in_a_plain_loop(spark):
    rng = random.Random(5)
    settings = [(p, stock.ALWAYS, stock.ALWAYS, rng.choice([None, -2, 0, 30, 400])) for p in range(6)]
    micros = lambda t: int((t - datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    moment = lambda: T0 + timedelta(minutes=rng.randrange(600))
    settings += [(rng.randrange(7), micros(moment()), 1000 + i, rng.choice([None, 0, 5, 60])) for i in range(25)]
    taken = [(f"O{i}", at, i, p, rng.randrange(1, 6)) for i, at in ((i, moment()) for i in range(400)) for p in {0, rng.randrange(7)}]  # product 0 is in every basket
    want = []
    for p in range(7):
        own = sorted((s[1:] for s in settings if s[0] == p), key=lambda s: s[:2])
        for i, (at, _, amount) in enumerate(own):
            end = own[i + 1][0] if i + 1 < len(own) else float("inf")
            total = 0
            for order, ts, seq, product, units in sorted(taken, key=lambda t: t[1:3]):
                if product == p and at <= micros(ts) < end and amount is not None:
                    if total + units > amount:
                        want.append((p, order, ts, amount, total, units))
                        break
                    total += units
    s = spark.createDataFrame(settings, "product_id long, at long, tie long, stock int")
    s = s.select("product_id", "at", "tie", F.struct(F.col("at").alias("since"), F.col("tie").alias("set_by"), "stock").alias("setting"))
    t = spark.createDataFrame(taken, "order_id string, ts timestamp, seq long, product_id long, units long")
    assert rows(stock.stock_run_out(t, s)) == sorted(want) and len(want) > 10


def test_stock_follows_the_commands_and_baskets(spark):
    products = spark.createDataFrame([(1, "a", 5), (2, "b", None)], "id long, title string, quantity int")
    columns = "seq long, ts timestamp, op string, id long, title string, description string, type string, price string, quantity string, availability boolean, image_urls array<string>"
    changes = spark.createDataFrame([
        (1, T0 + timedelta(hours=2), "replace", 1, "a", None, None, "1", "3", True, None), (2, T0 + timedelta(hours=9), "delete", 1, None, None, None, None, None, None, None),
    ], columns)
    for c, kind in (("description", "string"), ("type", "string"), ("price", "decimal(10,2)"), ("availability", "boolean"), ("image_urls", "array<string>"), ("created_at", "timestamp")):
        products = products.withColumn(c, F.lit(None).cast(kind))
    basket = '[{"id":1,"quantity":%d},{"id":1,"quantity":1},{"id":"1","quantity":9},{"id":1,"quantity":1.5},{"id":2,"quantity":99},7]'
    accepted = spark.createDataFrame([(f"O{h}", T0 + timedelta(hours=h), h, basket % n) for h, n in ((0, 3), (1, 1), (2, 2), (3, 1), (10, 50))], "external_reference string, ts timestamp, seq long, items string")
    got = rows(stock.stock_run_out(stock.units_taken(accepted), stock.stock_settings(products, changes)))
    assert got == [(1, "O1", T0 + timedelta(hours=1), 5, 4, 2), (1, "O3", T0 + timedelta(hours=3), 3, 3, 2)]


def edits(a, b):
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (x != y)))
        before = now
    return before[-1]


def test_no_similar_customers_are_missed(spark):
    rng = random.Random(7)

    def misspell(text):
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(text) + 1)
            text = text[:i] + rng.choice(["", "x", "é"]) + text[i + rng.randrange(2) :]
        return text or "x"

    people = {(str(rng.randrange(60)), misspell(rng.choice(["ann", "jo", "aab"])), misspell(rng.choice(["moi avenue 12", "ab", "kibera"]))) for _ in range(250)}
    people |= {(str(100 + i), "same", "place") for i in range(15)}
    want = []
    for a, b in combinations(sorted(people), 2):
        name, address = edits(a[1], b[1]), edits(a[2], b[2])
        if a[0] != b[0] and name <= 2 and address <= 2:
            want.append((*a, *b, name, address))
    got = similar_customers.similar_customers(spark.createDataFrame(sorted(people), "phone string, name string, address string"))
    assert rows(got) == sorted(want) and len(want) > 100


def test_deletions_are_listed_by_several_tasks(spark, monkeypatch):
    files, write = {}, similar_customers.materialize

    def counted(df, name):
        out = write(df, name)
        files[name] = len(out.inputFiles())
        return out

    monkeypatch.setattr(similar_customers, "materialize", counted)
    texts = spark.range(9_000).select(F.conv(F.col("id") * 7, 10, 30).alias("text"))
    assert similar_customers.close_texts(texts).filter("text = other").count() == 9_000
    assert files["deletions"] > 3


def test_contacts_ignore_case_spacing_and_directions(spark):
    orders = spark.createDataFrame([("0712345678", "Ann  Lee", "Moi Ave. Directions: gate"), ("+254 712345678", " ann lee ", "MOI AVE"), ("12", "", "x"), (None, "a", "b")], "customer_phone string, customer_name string, delivery_address string")
    checkouts = spark.createDataFrame([("12-3", "Bo", "X"), ("12-3", "Bo", None)], "phone_number string, customer_name string, delivery_address string")
    assert rows(similar_customers.contacts(orders, checkouts)) == [("12-3", "bo", "x"), ("254712345678", "ann lee", "moi ave")]


def test_frequent_paths_equal_an_enumeration(spark):
    rng = random.Random(11)
    histories = [([rng.choice("abcd") for _ in range(rng.randrange(6))], rng.random() < 0.4) for _ in range(150)]
    contained = {True: Counter(), False: Counter()}
    for events, failed in histories:
        contained[failed].update({p for n in range(1, len(events) + 1) for p in combinations(events, n)})
    total = sum(failed for _, failed in histories)
    table = spark.createDataFrame(histories, "events array<string>, failed boolean")
    for share in (0.05, 0.3):
        want = [(" > ".join(p), len(p), n, contained[False][p], n / (n + contained[False][p])) for p, n in contained[True].items() if n / total >= share]
        assert rows(event_paths.frequent_paths(table, share)) == sorted(want) and want
    assert event_paths.frequent_paths(table.filter("not failed")).count() == 0
