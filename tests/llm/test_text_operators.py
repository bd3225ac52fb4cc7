"""The text operators against brute force, exact round trips and held-out examples, on small made-up texts."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sokoflow.llm import bpe, language_id, packing, quality, simhash, sketches, suffix_dedup, url_filter

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, fp string"


def make_docs(spark, texts, lang="en"):
    """Documents with two extra columns whose names the operators also use for results."""
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), "x", "y") for i, t in enumerate(texts)], DOCS)


def sentence(rng, words=60, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 7))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    long_text = " ".join(sentence(rng) for _ in range(300))
    return [None, "", " \n\t ", "one", "é ß 👍🏽", "123 !?", "a" * 5000, long_text, long_text, *(sentence(rng) for _ in range(12))]


@pytest.fixture(scope="module")
def tokenizer_json():
    return bpe.read_tokenizer(bpe.default_tokenizer())


def test_covering_masks_spare_any_four_bits():
    rng, masks = random.Random(1), simhash.covering_masks(4)
    for _ in range(3000):
        bits = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(m & ((1 << 64) - 1) & bits == 0 for m in masks)


def test_simhash_bits_and_groups(spark):
    rng = random.Random(5)
    words = "The  cat sat on\tthe mat".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.simhash(b"The  cat sat on\tthe mat") % (1 << 64) == want
    prints = [rng.getrandbits(63) for _ in range(40)]
    for p in prints[:20]:
        for _ in range(4):
            prints.append(p ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(1, 8))))
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 4 and group[a] > group[b]:
                    group[a], changed = group[b], True
    marked = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "doc_id long, fp long")
    found = {r.fp: r.component for r in simhash._components(marked, 4).collect()}
    assert found == group


def test_fingerprints_are_never_broadcast(spark, capsys):
    """A row for every mask makes them far larger than Spark's estimate from the table they come from."""
    simhash.fingerprint_links(spark.range(100).select(F.xxhash64("id").alias("fp"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_bpe_equals_the_tokenizer(tokenizer_json):
    reference = Tokenizer.from_str(tokenizer_json)
    vocabulary, encoder = bpe.pair_index_encoder(tokenizer_json)
    rng = random.Random(2)
    texts = ["", "  a  b", "x <|endoftext|>  y", "aaaaaaaaa", "it's\n\n  we'll ", *("".join(rng.choice(" \n\tab1é's!<") for _ in range(rng.randrange(60))) for _ in range(400))]
    runs = encoder.encode(pa.array(texts, pa.large_string()))
    for text, ids in zip(texts, np.split(runs.ids, runs.ends[:-1])):
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        assert vocabulary.decode(ids) == text


def test_packing_places_every_token_once(spark, odd_texts, tokenizer_json):
    rows = packing.pack(make_docs(spark, odd_texts), tokenizer_json).collect()
    filled: dict = {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(filled) <= -(-sum(r.length for r in rows) // 1024) + 1
    assert all(r.length == 1024 for r in rows if r.piece > 0)


def test_the_shortest_piece_is_exchanged_for_two():
    # 6 + 3 leaves 1 of 10; 2 + 2 fill the place of the 3 exactly.
    fillings = packing.plan({6: 1, 3: 1, 2: 2}, 10)
    assert fillings[0].copies == {6: 1, 2: 2}


def test_repeated_strings_match_brute_force(spark):
    rng, length = random.Random(4), 40
    parts = [sentence(rng, 20) for _ in range(6)]
    texts = ["".join(p[rng.randrange(30) :] for p in rng.sample(parts, 2)) + sentence(rng, 5) for _ in range(30)] + ["ab" * 60, "z" * 41, None, "z" * 39]
    seen = Counter(t[i : i + length] for t in texts if t for i in range(len(t) - length + 1))
    got = {r.doc_id: r for r in suffix_dedup.removal_report(make_docs(spark, texts), length).collect()}
    for i, t in enumerate(texts):
        t = t or ""
        covered = {j for k in range(len(t) - length + 1) if seen[t[k : k + length]] > 1 for j in range(k, k + length)}
        assert got[i].n_removed == len(covered)
        assert got[i].kept_sha256 == hashlib.sha256("".join(c for j, c in enumerate(t) if j not in covered).encode()).hexdigest()


def test_sketches_estimate_likeness_and_merge(spark):
    rng = random.Random(6)
    base = sentence(rng, 800).split()
    half = " ".join(base[:400])
    df = spark.createDataFrame([(" ".join(base), half, " ".join(base[396:]))], "a string, b string, c string")
    for name in "abc":
        df = sketches.add_sketch(df, name, f"s{name}")
    a, b, c = F.col("sa"), F.col("sb"), F.col("sc")
    row = df.select(sketches.resemblance(a, b), sketches.containment(b, a), sketches.distinct_shingles(a), sketches.merged(b, c) == a, sketches.resemblance(a, a)).first()
    assert abs(row[0] - 0.5) < 0.15 and row[1] > 0.8 and abs(row[2] / 796 - 1) < 0.3 and row[3] and row[4] == 1.0


def test_next_text_goes_down_and_wraps(spark):
    docs = spark.createDataFrame([(i * 3, f"t{i}") for i in range(50)], "doc_id long, text string")
    size, sketches.BUCKET_DOCUMENTS = sketches.BUCKET_DOCUMENTS, 7
    try:
        got = {r.doc_id: r.next_text for r in sketches.with_next_text(docs).collect()}
    finally:
        sketches.BUCKET_DOCUMENTS = size
    assert got == {i * 3: f"t{(i - 1) % 50}" for i in range(50)}


def test_line_quality(spark):
    rng = random.Random(8)
    good = "\n".join(sentence(rng) for _ in range(3))
    texts = [good, good + "\nAll rights reserved.", "HOME | ABOUT | NEWS\n" * 12, "spam " * 50, "\n".join([sentence(rng, 12)] * 2), sentence(rng, 5)]
    rows = quality.clean_lines(make_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, True, False, False, False, False]
    assert rows[1].clean_text == good
    for r, text in zip(rows, texts):
        words = text.split()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))


def test_blocks_reach_aliases_but_not_allowed_ones(spark):
    html = '<link rel="canonical" href="https://bad.test/x">'  # made-up pages
    pages = spark.createDataFrame([
        (1, "http://bad.test/x", ""), (2, "http://mirror.test/y?q=1", html), (3, "http://mirror.test/y", None), (4, "http://fine.test/x", html),
        (5, "no address", None), (6, None, None), (7, "HTTP://sub.BAD.test/x#a", ""), (8, "http://mirror.test/y?q=1#b", None),
    ], "page_id long, url string, html string")
    rules = spark.createDataFrame([("bad.test", "/", "block"), ("sub.bad.test", "/x", "allow")], "rule_host string, rule_path string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_pages(pages, rules).collect()}
    blocked, allowed = (None, "block"), (None, "allow")
    assert got == {1: ("bad.test/", "block"), 2: blocked, 3: allowed, 4: blocked, 5: allowed, 6: allowed, 7: ("sub.bad.test/x", "allow"), 8: blocked}
    rules = rules.unionByName(spark.createDataFrame([("fine.test", "/", "allow")], rules.schema))
    assert {r.verdict for r in url_filter.judge_pages(pages, rules).filter("page_id in (2, 4)").collect()} == {"allow"}


def test_blocks_reach_relative_aliases(spark):
    links = ["page.html", "../a", "/x/./y/../z", "?id=1", "..", "b?next=http://other.test/", "mailto:a@b.test", "#top", "//c.test?x#y"]
    pages = spark.createDataFrame([(i, f"http://h{i}.test/d/e/f?old", f'<link rel="canonical" href="{x}">') for i, x in enumerate(links)], "page_id long, url string, html string")
    found = {(r.src, r.dst) for r in url_filter.alias_links(pages).collect()}
    want = {0: "h0.test/d/e/page.html", 1: "h1.test/d/a", 2: "h2.test/x/z", 3: "h3.test/d/e/f?id=1", 4: "h4.test/d/", 5: "h5.test/d/e/b?next=http://other.test/", 8: "c.test?x"}
    assert found == {(f"h{i}.test/d/e/f?old", to) for i, to in want.items()}


def test_verdicts_equal_a_walk_over_random_links(spark):
    rng = random.Random(9)
    sites = [f"{p}{h}.test{path}{q}" for p in ("", "m.") for h in "abc" for path in ("/x", "/y/z") for q in ("", "?id=1", "?id=2")]
    rules = [("a.test", "/x", "block"), ("m.a.test", "/x", "allow"), ("b.test", "/y/", "block")]
    rows = [(i, "https://" + rng.choice(sites), f'<link rel=canonical href="http://{rng.choice(sites)}">' if rng.random() < 0.4 else "") for i in range(40)]

    def rule_of(address):
        host, path = re.match(r"([^/]*)([^?]*)", address).groups()
        fits = [(len(h + p), v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fits)[1] if fits else None

    group = {s: {s} for s in sites}
    for _, url, html in rows:
        if html:
            joined = group[url[8:]] | group[html[33:-2]]
            for s in joined:
                group[s] = joined
    want = {}
    for i, url, _ in rows:
        found = {rule_of(s) for s in group[url[8:]]} - {None}
        want[i] = rule_of(url[8:]) or ("block" if found == {"block"} else "allow")
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = url_filter.judge_pages(table, spark.createDataFrame(rules, "rule_host string, rule_path string, verdict string"))
    assert {r.page_id: r.verdict for r in got.collect()} == want and set(want.values()) == {"allow", "block"}


def test_copies_do_not_crowd_out_a_language(spark):
    rng = random.Random(12)
    few = make_docs(spark, [sentence(rng) for _ in range(4)], "aa").select("text", "lang")
    copies = spark.range(60_000).select(F.lit(sentence(rng)).alias("text"), F.lit("aa").alias("lang"))
    other = make_docs(spark, [sentence(rng, letters="stuvwxyz") for _ in range(4)], "bb").select("text", "lang")
    model = language_id.train(few.unionByName(copies).unionByName(other))
    assert model.languages == ["aa"] * 4 + ["bb"] * 4


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_suffixes_are_sorted(letters):
    rng = np.random.default_rng(letters)
    texts = [rng.integers(0, letters, n).tolist() for n in range(60)] + [rng.integers(0, letters, n).tolist() * 12 for n in range(1, 9)]
    for text in texts:
        assert suffix_dedup.suffix_array(np.array(text, np.uint8)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
