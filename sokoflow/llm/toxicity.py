"""Toxic text, learned from confirmed toxic examples and unlabelled text.

Most text carries no label, so the classifier never sees a confirmed clean example. It minimises the
non-negative positive-unlabelled risk: the loss of toxic examples as toxic, weighted by the class
prior, plus the loss of unlabelled text as clean less the part that its hidden toxic share causes.
That difference is kept from going below zero, which is what stops such a model from overfitting.

Features are words. Those that toxic examples hold significantly more, or less, often than
unlabelled text are chosen from a bounded sample; scoring then looks each word up in a small table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.llm.documents import is_fold, read_documents, read_named, utf8

MAX_TOXIC = 10_000  # labelled examples that the classifier is fitted on, at most about this many
MAX_UNLABELLED = 20_000  # unlabelled texts beside them
MAX_FEATURES = 4_096
MIN_Z = 5.0  # standard errors by which a word's share must differ
THRESHOLD = 0.7
# ASCII punctuation separates words here; apostrophes and letters beyond ASCII belong to them.
_SEPARATE = bytes(c if c >= 128 or chr(c).isalnum() or c == 39 else 32 for c in range(256))


def _distinct_words(text: bytes) -> set[bytes]:
    return set(text.lower().translate(_SEPARATE).split())


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[bytes, float]
    bias: float

    def score(self, text: bytes) -> float:
        z = self.bias + sum(map(self.weights.get, self.weights.keys() & _distinct_words(text)))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit_nnpu(toxic: list[list[int]], unlabelled: list[list[int]], features: int, prior: float, steps: int = 400, rate: float = 0.1) -> np.ndarray:
    """Weights, the bias last, that minimise the non-negative risk with the sigmoid loss (Adam).

    The examples are lists of feature numbers. When the corrected risk of the clean class is below
    zero, the step goes up that risk instead, so that hidden toxic texts are not learned as clean.
    """
    sizes = [len(x) for x in (*toxic, *unlabelled)]
    rows = np.repeat(np.arange(len(sizes)), sizes)
    columns = np.fromiter((f for x in (*toxic, *unlabelled) for f in x), np.int64, len(rows))
    is_toxic = np.arange(len(sizes)) < len(toxic)
    share = np.where(is_toxic, 1 / max(len(toxic), 1), 1 / max(len(unlabelled), 1))
    w, m, v = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    for step in range(1, steps + 1):
        z = w[-1] + np.bincount(rows, w[columns], len(sizes))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = p * share
        clean_risk = as_clean[~is_toxic].sum() - prior * as_clean[is_toxic].sum()
        steepness = p * (1 - p) * share
        toxic_slope = np.where(is_toxic, -prior * steepness, 0)
        clean_slope = np.where(is_toxic, -prior * steepness, steepness)
        slope = toxic_slope + clean_slope if clean_risk >= 0 else -clean_slope
        gradient = np.append(np.bincount(columns, slope[rows], features), slope.sum()) + 1e-5 * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def _sample(ids: DataFrame, most: int) -> DataFrame:
    """About ``most`` of the distinct ids at most, chosen by hash."""
    share = min(1.0, most / max(ids.count(), 1))
    return ids.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    The class prior is the toxic share of all labelled ids. Labels that are null, or whose id has no
    document, are left out; an id labelled both ways counts as toxic. Without any toxic example the
    model scores every text near zero.
    """
    marked = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = marked.agg(F.avg("toxic")).first()[0] or 0.0
    if not prior:
        return ToxicityModel({}, -5.0)
    chosen = _sample(marked.filter("toxic = 1").select("doc_id"), MAX_TOXIC).withColumn("confirmed", F.lit(True)).unionByName(
        _sample(docs.select("doc_id").filter("doc_id is not null").distinct(), MAX_UNLABELLED).withColumn("confirmed", F.lit(False))
    )
    # The two samples are bounded by the limits above, so sending them to every task is safe.
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text", "confirmed")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, totals = (Counter(), Counter()), [0, 0]
            for text, confirmed in zip(utf8(batch, "text"), batch.column(1).to_pylist()):
                seen[confirmed].update(_distinct_words(text))
                totals[confirmed] += 1
            names = [None, *(seen[0].keys() | seen[1].keys())]  # the null word counts the texts themselves
            yield pa.RecordBatch.from_arrays([
                pa.array(names, pa.binary()),
                pa.array([totals[1], *(seen[1][w] for w in names[1:])], pa.int64()),
                pa.array([totals[0], *(seen[0][w] for w in names[1:])], pa.int64()),
            ], names=["word", "toxic", "unlabelled"])

    counts = sample.mapInArrow(count_words, "word binary, toxic long, unlabelled long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled")
    )
    n_toxic, n_all = next(((r.toxic, r.unlabelled) for r in counts.filter("word is null").collect()), (0, 0))
    if not n_toxic or not n_all:
        return ToxicityModel({}, -5.0)
    pooled = (F.col("toxic") + F.col("unlabelled")) / F.lit(n_toxic + n_all)
    z = (F.col("toxic") / n_toxic - F.col("unlabelled") / n_all) / F.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_all) + 1e-12)
    telling = counts.filter("word is not null").withColumn("z", F.abs(z)).filter(F.col("z") > min(MIN_Z, n_toxic**0.5 / 2))
    names = [bytes(r.word) for r in telling.orderBy(F.desc("z"), "word").limit(MAX_FEATURES).collect()]
    number = {w: i for i, w in enumerate(names)}

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[number[w] for w in number.keys() & _distinct_words(t)] for t in utf8(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.int32()))], names=["confirmed", "features"])

    examples = sample.mapInArrow(features, "confirmed boolean, features array<int>").collect()
    w = fit_nnpu([r.features for r in examples if r.confirmed], [r.features for r in examples if not r.confirmed], len(names), prior)
    return ToxicityModel({n: float(x) for n, x in zip(names, w)}, float(w[-1]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows (doc_id, score) for each row of ``docs``; null and empty texts get the score of no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([model.score(t) for t in utf8(batch, "text")], pa.float64())], names=["doc_id", "score"])

    wanted = docs.select("doc_id", "text")
    return wanted.mapInArrow(run, f"doc_id {wanted.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(t) < threshold for t in utf8(batch, "text")], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def train_outside_fold(spark: SparkSession, base_dir: str, folds: int = 3, held_out: int = 1) -> ToxicityModel:
    """The model learned from all documents and labels but those of one fold."""
    docs, labels = read_documents(spark, base_dir, "doc_id", "text"), read_named(spark, base_dir, "labels")
    return train(docs.filter(~is_fold("doc_id", folds, held_out)), labels.filter(~is_fold("doc_id", folds, held_out)))


def run_toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the labels of the held-out third."""
    scored = score(read_documents(spark, base_dir), train_outside_fold(spark, base_dir))
    return scored.select("doc_id", is_fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
