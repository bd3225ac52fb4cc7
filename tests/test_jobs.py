"""Jobs against brute-force versions on small made-up tables with odd rows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from sokoflow.operators.catalogue import apply_commands
from sokoflow.plans.components import connected_components
from sokoflow.operators.requests import client_heavy_hitters_approx, client_sessions, late_rows, request_quota
from sokoflow.plans.numbering import number_rows

T0 = datetime(2025, 3, 1)
PRODUCTS = "id bigint, title string, description string, type string, price decimal(10,2), quantity int, availability boolean, image_urls array<string>, created_at timestamp"
CHANGES = "seq bigint, ts timestamp, op string, id bigint, title string, description string, type string, price string, quantity string, availability boolean, image_urls array<string>"


def test_number_rows_is_consecutive_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("k"))
    got = number_rows(df, [F.col("k")]).select("k", "position").collect()
    assert sorted((r.k, r.position) for r in got) == [(k, k + 1) for k in range(5000)]


def catalogue_fold(products, commands):
    """Apply commands one at a time in (ts, seq) order."""
    table = {p[0]: list(p) for p in products}
    next_id = max(table) if table else 0
    out = {}
    for c in sorted(set(commands), key=lambda c: (c[1], c[0])):
        seq, ts, op, pid, title, price, qty = c
        if op == "insert":
            ok = title is not None and price is not None and qty is not None
            if ok:
                next_id += 1
                table[next_id] = [next_id, title, Decimal(price), int(qty), ts]
                out[seq] = ("applied", next_id)
            else:
                out[seq] = ("rejected", None)
        elif op == "replace":
            if title is None:
                out[seq] = ("rejected", None)
            elif pid in table:
                table[pid][1:4] = [title, Decimal(price) if price is not None else None, int(qty) if qty is not None else None]
                out[seq] = ("applied", pid)
            else:
                out[seq] = ("noop", None)
        else:
            if pid in table:
                del table[pid]
                out[seq] = ("applied", pid)
            else:
                out[seq] = ("noop", None)
    return table, out


def test_catalogue_commands_match_sequential_application(spark):
    rng = random.Random(3)
    products = [(i, f"p{i}", Decimal("1.00"), 1, T0) for i in range(1, 8)]
    commands = []
    for seq in range(1, 300):
        op = rng.choice(["insert", "replace", "delete", "replace"])
        ts = T0 + timedelta(minutes=rng.randint(0, 20))
        pid = None if op == "insert" else rng.randint(1, 14)
        title = None if rng.random() < 0.1 else f"t{seq}"
        price = rng.choice(["2.50", None, "3"]) if op == "replace" else rng.choice(["2.50", None, "4"])
        qty = rng.choice(["5", None])
        commands.append((seq, ts, op, pid, title, price, qty))
    commands.append(commands[10])  # an identical repeated row counts once
    table, outcome = catalogue_fold(products, commands)

    p = spark.createDataFrame([(i, t, None, None, pr, q, True, [], c) for i, t, pr, q, c in products], PRODUCTS)
    ch = spark.createDataFrame([(s, ts, op, pid, t, None, None, pr, q, None, None) for s, ts, op, pid, t, pr, q in commands], CHANGES)
    nxt, outs = apply_commands(p, ch)
    got = {r.id: [r.id, r.title, r.price, r.quantity] for r in nxt.collect()}
    assert got == {k: v[:4] for k, v in table.items()}
    got_out = {r.seq: (r.outcome, r.id) for r in outs.collect()}
    assert got_out == outcome


def test_sessions_quota_and_lateness(spark):
    rng = random.Random(11)
    rows, seq = [], 0
    for client in ["hot", "x", "y"]:
        t = T0
        for _ in range(400 if client == "hot" else 40):
            t += timedelta(seconds=rng.choice([1, 5, 60, 1800, 1801, 4000]))
            seq += 1
            rows.append((seq, t, client, "GET", rng.choice(["/api/products", "/health", "/api/orders/1"]), None, None, "r", 1.0))
    rows.append(rows[5])  # a line logged twice
    rng.shuffle(rows)
    log = spark.createDataFrame(rows, "seq bigint, ts timestamp, client string, method string, path string, actor_id bigint, user_agent string, request_id string, duration_ms double")
    distinct = sorted(set(rows), key=lambda r: (r[2], r[1], r[0]))
    expected = defaultdict(int)
    last = {}
    starts = {}
    for r in distinct:
        c, t = r[2], r[1]
        if c not in last or (t - last[c]).total_seconds() > 1800:
            starts[c] = t
        expected[(c, starts[c])] += 1
        last[c] = t
    got = {(r.client, r.session_start): r.requests for r in client_sessions(log).collect()}
    assert got == dict(expected)

    q = {r.seq: (r.rank, r.flagged) for r in request_quota(log).collect()}
    win = defaultdict(list)
    for r in distinct:
        if r[4].startswith("/api/"):
            w = r[1].replace(minute=r[1].minute - r[1].minute % 15, second=0, microsecond=0)
            win[(r[2], w)].append((r[1], r[0]))
    want = {}
    for items in win.values():
        for rank, (_, s) in enumerate(sorted(items), start=1):
            want[s] = (rank, rank > 100)
    assert q == want

    by_seq = sorted(set((r[0], r[1]) for r in rows))
    late, running = {}, None
    for s, t in by_seq:
        if running is not None and running > t:
            late[s] = int((running - t).total_seconds() * 1000)
        running = t if running is None else max(running, t)
    got_late = {r.seq: r.lateness_ms for r in late_rows(log).collect() if r.lateness_ms is not None}
    assert got_late == late


def test_heavy_hitters_bounds(spark):
    rows = []
    seq = 0
    for client, n in [("big", 500), ("mid", 30), ("edge", 12)] + [(f"c{i}", 2) for i in range(300)]:
        for _ in range(n):
            seq += 1
            rows.append((seq, T0 + timedelta(seconds=seq), client, "GET", "/api/products", None, None, "r", 1.0))
    log = spark.createDataFrame(rows, "seq bigint, ts timestamp, client string, method string, path string, actor_id bigint, user_agent string, request_id string, duration_ms double").repartition(5)
    total = len(rows)
    true = defaultdict(int)
    for r in rows:
        true[r[2]] += 1
    got = {r.client: r.estimated_requests for r in client_heavy_hitters_approx(log).collect()}
    for c, n in true.items():
        if n >= 0.01 * total:
            assert c in got
    for c, est in got.items():
        assert true[c] >= 0.005 * total
        assert true[c] - 0.005 * total <= est <= true[c]


def test_connected_components_match_union_find(spark):
    rng = random.Random(2)
    edges = [(f"n{rng.randint(0, 300)}", f"n{rng.randint(0, 300)}") for _ in range(260)]
    edges += [(f"chain{i}", f"chain{i + 1}") for i in range(40)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for n in parent:
        groups[find(n)].add(n)
    want = sorted(sorted(g) for g in groups.values())
    comp = connected_components(spark.createDataFrame(edges, "src string, dst string"))
    got = defaultdict(set)
    for r in comp.collect():
        got[r.component].add(r.node)
    assert sorted(sorted(g) for g in got.values()) == want


def test_checkout_funnel_adds_up(spark, data_dir):
    import os

    from sokoflow.plans.replay import checkout_funnel_daily, final_orders, replay_tables

    r = replay_tables(spark, os.path.join(data_dir, "sf0.01"))
    rows = checkout_funnel_daily(r, final_orders(r)).collect()
    assert sum(x.checkouts for x in rows) == r.decisions.count()
    for x in rows:
        assert x.accepted + x.rejected == x.checkouts
        assert x.paid + x.failed + x.unsettled == x.accepted
        assert x.rejected == sum(x[f"rejected_{k}"] for k in ["invalid_phone", "missing_field", "too_long", "bad_amount", "bad_items", "duplicate_reference"])


def test_insert_if_absent_keeps_stored_rows(spark):
    from sokoflow.operators.accounts import insert_if_absent

    stored = spark.createDataFrame([(1, "a@x", "h1", T0)], "id bigint, email string, password_hash string, created_at timestamp")
    cand = spark.createDataFrame(
        [("a@x", "new", T0 + timedelta(days=1)), ("b@x", "hb2", T0 + timedelta(days=2)), ("b@x", "hb1", T0 + timedelta(days=1)), ("c@x", "hc", None)],
        "email string, password_hash string, created_at timestamp",
    )
    nxt, out = insert_if_absent(stored, cand)
    got = {r.email: (r.id, r.password_hash) for r in nxt.collect()}
    assert got == {"a@x": (1, "h1"), "b@x": (3, "hb1"), "c@x": (2, "hc")}
    assert sorted((r.email, r.outcome) for r in out.collect()) == [("a@x", "exists"), ("b@x", "inserted"), ("b@x", "inserted"), ("c@x", "inserted")]
