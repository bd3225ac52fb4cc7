"""What each stage of corpus preparation keeps, on small tables made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from sokoflow.llm import language_id, simhash, suffix_dedup, toxicity

CLASHING = ["__first", "__group", "__simhash", "__key", "__spans", "fp", "component", "Key"]


def sentence(rng, words, letters="abcdefghijklmnop"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(3, 8))) for _ in range(words))


def table(spark, texts, first_id=0):
    docs = spark.createDataFrame([(first_id + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return docs.select("*", *(F.concat(F.lit(f"{c} "), F.col("doc_id")).alias(c) for c in CLASHING))


def assert_own_columns(kept, docs):
    assert kept.columns == docs.columns
    for row in kept.collect():
        assert [row[c] for c in CLASHING] == [f"{c} {row.doc_id}" for c in CLASHING]


def test_one_of_each_group_of_near_duplicates_stays(spark):
    rng = random.Random(1)
    long_text = sentence(rng, 400)
    texts = [sentence(rng, 60), long_text, long_text.upper(), long_text + " end", sentence(rng, 60), None, "", "  "]
    docs = table(spark, texts)
    kept = simhash.keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5]
    assert_own_columns(kept, docs)


def test_repeated_strings_are_cut_and_no_row_is_lost(spark):
    rng = random.Random(2)
    passage = sentence(rng, 80)
    texts = ["A" + passage + "1", sentence(rng, 50), "B" + passage + "2", None, ""]
    docs = table(spark, texts)
    kept = suffix_dedup.remove_repeated(docs)
    assert {r.doc_id: r.text for r in kept.collect()} == {0: "A1", 1: texts[1], 2: "B2", 3: None, 4: ""}
    assert_own_columns(kept, docs)


@pytest.mark.parametrize("limit", [1, suffix_dedup.MANY_SEGMENTS])
def test_anchors_with_many_segments_give_the_same_result(spark, monkeypatch, limit):
    """Passages that share a start or an end but go on differently, below and above the limit for one shard."""
    monkeypatch.setattr(suffix_dedup, "MANY_SEGMENTS", limit)
    rng = random.Random(3)
    common = sentence(rng, 60).encode()[:260].decode()
    texts = [sentence(rng, 10) + common[rng.randrange(30) :] + sentence(rng, 10) for _ in range(12)]
    got = {r.doc_id: r.n_removed for r in suffix_dedup.removal_report(table(spark, texts)).collect()}
    seen = {}
    for d, t in enumerate(texts):
        for i in range(len(t) - 199):
            seen.setdefault(t[i : i + 200], []).append((d, i))
    covered = {(d, j) for places in seen.values() if len(places) > 1 for d, i in places for j in range(i, i + 200)}
    assert got == {d: sum(1 for x, _ in covered if x == d) for d in range(len(texts))}


def test_toxic_texts_go(spark):
    rng = random.Random(4)
    # Invented words stand for toxic and clean language.
    bad, good = ["zurk", "vraxle", "qomp", "hjurn"], [sentence(rng, 1) for _ in range(60)]
    say = lambda toxic: " ".join(rng.choice(bad) if toxic and rng.random() < 0.4 else rng.choice(good) for _ in range(40))
    toxic = [i % 5 == 0 for i in range(400)]
    docs = table(spark, [say(t) for t in toxic])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    model = toxicity.train(docs.filter("doc_id < 300").select("doc_id", "text"), labels.filter("doc_id < 300"))
    kept = toxicity.drop_toxic(docs.filter("doc_id >= 300"), model)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(300, 400) if not toxic[i]]
    assert_own_columns(kept, docs)


def test_texts_in_no_known_language_go(spark):
    rng = random.Random(5)
    texts = [(sentence(rng, 40, "abcdefgh"), "xa") for _ in range(60)] + [(sentence(rng, 40, "nopqrstu"), "xb") for _ in range(60)]
    model = language_id.train(spark.createDataFrame(texts, "text string, lang string"))
    docs = table(spark, [texts[0][0], sentence(rng, 40, "abcdefgh"), sentence(rng, 40, "nopqrstu"), sentence(rng, 40, "αβγδεζηθ"), "123 456", None, ""])
    kept = language_id.drop_unknown_language(docs, model)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]
    assert_own_columns(kept, docs)
