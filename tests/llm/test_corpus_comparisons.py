"""Vector clusters, source divergence and repeated passages against brute force, on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sokoflow.llm import passage_dedup, source_divergence, vector_clusters


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


# ---------------------------------------------------------------- vector clusters


def clusters_one_by_one(rows, clusters, rounds, size):
    usable = [(i, [math.floor(64 * x) for x in e]) for i, e in rows if e is not None and len(e) == size and all(x is not None and math.isfinite(x) for x in e)]
    start = sorted(usable, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in start[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in usable:
            members[nearest(v)[1]].append(v)
        for c, vs in members.items():
            centres[c] = [sum(x) // len(vs) for x in zip(*vs)]
    found = [(i, *nearest(v)) for i, v in usable]
    inertia = Counter()
    for _, distance, c in found:
        inertia[c] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return [(i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, d, c in found]


def test_clusters_equal_a_full_search(spark):
    rng = random.Random(4)
    # Coarse values make ties, and a third of the rows are one vector.
    rows = [(i, [rng.randrange(-3, 4) / 64 for _ in range(6)]) for i in range(200)] + [(1000 + i, [0.01] * 6) for i in range(100)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [None] + [1.0] * 5), (2004, [math.nan] * 6), (2005, [math.inf] * 6), (2006, [-900.5] * 6), (2007, [1e4] * 6)]
    table = spark.createDataFrame([(i, e, "x") for i, e in rows], "vec_id long, embedding array<double>, cluster string").repartition(5)
    for clusters, rounds in ((1, 1), (7, 3), (16, 2)):
        assert tuples(vector_clusters.cluster_vectors(table, clusters, rounds, 6)) == ordered(clusters_one_by_one(rows, clusters, rounds, 6))
    few = table.filter("vec_id < 3")
    assert tuples(vector_clusters.cluster_vectors(few, 16, 3, 6)) == ordered(clusters_one_by_one(rows[:3], 16, 3, 6))
    assert vector_clusters.cluster_vectors(table.limit(0)).count() == 0


def test_pivot_bounds_never_exceed_the_distance():
    rng = np.random.default_rng(2)
    pivots, points, vectors = (rng.integers(-2000, 2000, (n, 9)) for n in (8, 12, 300))
    pivots[3] = pivots[2]  # a pair of equal pivots
    bounds = vector_clusters.centroids(points, pivots).bounds(np.sqrt(((vectors[:, None] - pivots) ** 2).sum(axis=2)))
    exact = ((vectors[:, None] - points) ** 2).sum(axis=2)
    assert (bounds <= exact).all()
    assert (bounds > exact.min(axis=1)[:, None]).any()


# ---------------------------------------------------------------- source divergence


def divergence_one_by_one(rows):
    term, lower = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), str.maketrans({c: c + 32 for c in range(65, 91)})
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        found = [t.translate(lower) for t in term.findall(text)]
        sources[lang].add(source)
        counts[lang, source].update(found)
        documents[lang].update(set(found))

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    out = []
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= 10]
        whole = sum((counts[lang, s] for s in names), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in names}, shares(whole)
        for s in names:
            pairs = sorted((-sum(apart(p[s][t], p[u][t]) for t in kept), u.encode()) for u in names if u != s)
            terms = sorted((-apart(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t])[:10]
            for part, found in (("pair", pairs), ("term", terms)):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return out


@pytest.mark.parametrize("tree_rows", [3, 1 << 18])
def test_divergence_equals_direct_sums(spark, monkeypatch, tree_rows):
    monkeypatch.setattr(source_divergence, "TREE_ROWS", tree_rows)
    rng = random.Random(6)
    words = ["alpha", "Beta", "ÉTÉ", "été", "x1y", "don't", "日本", " ", "zz", *(f"{a}{b}" for a in "abc" for b in "defg")]
    rows = [(" ".join(rng.choice(words) for _ in range(rng.randrange(12))), rng.choice(["en", "fr"]), rng.choice("stuvw")) for _ in range(300)]
    rows += [(None, "en", "s"), ("", None, None), ("\x00 12 \n", "de", "lone"), ("rare words only", "de", "other"), *[("one one two", "en", "hot")] * 100]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string").repartition(4)
    assert tuples(source_divergence.compare_sources(table)) == ordered(divergence_one_by_one(rows))
    assert source_divergence.compare_sources(table.limit(0)).count() == 0


# ---------------------------------------------------------------- repeated passages


def passages_one_by_one(rows):
    last, size = passage_dedup.LAST, passage_dedup.WINDOW
    docs = [(last if i is None else i, (text or "").encode().split()) for i, text in rows]
    first = {}
    for doc, words in docs:
        for at in range(len(words) - size + 1):
            key = tuple(words[at : at + size])
            first[key] = min(first.get(key, last), doc)
    out = []
    for (i, _), (doc, words) in zip(rows, docs):
        gone = [False] * len(words)
        for at in range(len(words) - size + 1):
            if first[tuple(words[at : at + size])] < doc:
                gone[at : at + size] = [True] * size
        out.append((i, b" ".join(w for w, g in zip(words, gone) if not g).decode(), len(words), sum(gone)))
    return out


@pytest.mark.parametrize("size", [1 << 12, 1 << 24])
def test_passages_stay_in_the_first_document_only(spark, monkeypatch, size):
    monkeypatch.setattr(passage_dedup, "GROUP_BYTES", size)
    monkeypatch.setattr(passage_dedup, "SHARD_BYTES", size)
    rng = random.Random(8)
    passage = lambda n, letters="abcd": " ".join(rng.choice(letters) + rng.choice(letters) for _ in range(n))
    shared = [passage(n) for n in (12, 13, 14, 20, 60)]
    rows = [(i, " \n".join(rng.sample([passage(rng.randrange(1, 30)), *shared], 3))) for i in range(60, 0, -1)]
    rows += [(100 + i, rows[0][1]) for i in range(30)]  # copies
    rows += [(200, None), (201, ""), (202, " \t\n "), (203, "a " * 200), (204, "a " * 100), (205, "Ünï cödé " * 20), (None, shared[4]), (None, shared[4]), (7, shared[3]), (7, "a " * 30)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, of string, shard int").repartition(6)
    assert tuples(passage_dedup.without_repeated_passages(table)) == ordered(passages_one_by_one(rows))
    assert passage_dedup.without_repeated_passages(table.limit(0)).count() == 0
