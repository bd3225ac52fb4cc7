"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector over hashed character n-grams of one to three bytes, scaled to length
one. Each language has a few centroids, found by clustering a bounded sample of its texts, so that
one language may hold several kinds of writing. The prediction is the language of the centroid with
the highest cosine. A text that lies much farther from that centroid than the texts it was made of
is rejected: its best guess is still given, but it is marked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.llm.documents import is_fold, read_documents, utf8

FEATURES = 4096
SAMPLE_PER_LANGUAGE = 600  # texts that a language's centroids are clustered from, about this many at most
CENTROIDS = 4
REJECT_BELOW = 0.5  # of the cosine that all but 1% of a centroid's own texts reach
UNDETERMINED = "und"
USUAL_LENGTH = 1_000  # n-grams from which a text's cosine no longer depends on its length
_SEPARATE = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_LETTER = regex.compile(r"\p{L}")


def ngram_counts(text: bytes) -> np.ndarray:
    """How often each hashed n-gram of the text's words occurs, in lower case; ASCII signs and digits only separate words."""
    words = text.decode("utf-8", "replace").lower().encode().translate(_SEPARATE).split()
    a = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8).astype(np.uint32)
    counts = np.zeros(FEATURES, dtype=np.int64)
    for at in range(0, len(a), 1 << 20):
        part = a[at : at + (1 << 20) + 2]
        own = part[: 1 << 20]
        pairs = (part[:-1] * 257 + part[1:])[: 1 << 20]
        triples = (pairs[: len(part) - 2] * 257 + part[2:])[: 1 << 20]
        for order, grams in enumerate((own, pairs, triples)):
            mixed = (grams + np.uint32(order << 28)) * np.uint32(2654435761)
            counts += np.bincount(mixed >> np.uint32(20), minlength=FEATURES)
    return counts


def vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = np.log1p(counts) * idf
    return v / max(np.sqrt(v @ v), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means, begun from the vectors that lie farthest apart; centroids and each one's usual lowest cosine."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack((centres, vectors[[(vectors @ centres.T).max(axis=1).argmin()]]))
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.array([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    cosines = vectors @ centres.T
    nearest = cosines.argmax(axis=1)
    usual = [np.quantile(cosines[nearest == i, i], 0.01) if (nearest == i).any() else 1.0 for i in range(len(centres))]
    return centres, np.array(usual)


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    nearest_allowed: np.ndarray  # the cosine below which a centroid rejects

    def predict(self, text: bytes) -> tuple[str, float, bool]:
        """The language, the cosine to its centroid, and whether the text is rejected."""
        if not self.languages or not _LETTER.search(text.decode("utf-8", "replace")):
            return UNDETERMINED, 0.0, True
        counts = ngram_counts(text)
        cosines = self.centroids @ vector(counts, self.idf)
        best = int(cosines.argmax())
        allowed = self.nearest_allowed[best] * min(1.0, counts.sum() / USUAL_LENGTH) ** 0.5  # short texts lie farther from any centroid
        return self.languages[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] < allowed)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(FEATURES + 1, dtype=np.int64)  # the last one counts texts
    for batch in batches:
        for text in utf8(batch, "text"):
            seen[:-1] += ngram_counts(text) > 0
            seen[-1] += 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(seen)], names=["feature", "texts"])


def train(docs: DataFrame) -> LanguageModel:
    """Learn from ``docs`` (text, lang); rows without a text or a language are left out.

    Document frequencies are counted over all of them. Without any such row the model answers
    ``und`` for every text.
    """
    known = docs.filter("lang is not null and text is not null").select("lang", "text")
    counts = known.select("text").mapInArrow(_document_frequencies, "feature long, texts long").groupBy("feature").agg(F.sum("texts").alias("texts"))
    seen = np.zeros(FEATURES + 1)
    for r in counts.collect():  # one row for each feature
        seen[r.feature] = r.texts
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 0.1
    # Copies share one draw, so each language's share is that of its distinct texts.
    sizes = known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # One row for each language, so it can go to every task; the texts then stay where they are until the sample is drawn.
    sample = known.join(F.broadcast(sizes), "lang").filter(draw < F.lit(SAMPLE_PER_LANGUAGE) / F.col("n")).select("lang", "text").distinct()

    def centroids(key: tuple, rows: pa.Table) -> pa.Table:
        texts = [x for b in rows.to_batches() for x in utf8(b, "text")]
        texts.sort()  # the result must not depend on the order of arrival
        centres, usual = cluster(np.array([vector(ngram_counts(t), idf) for t in texts], dtype=np.float64), CENTROIDS)
        return pa.table({"lang": [key[0].as_py()] * len(centres), "centre": pa.array(list(centres), pa.list_(pa.float64())), "usual": usual})

    found = sorted(sample.groupBy("lang").applyInArrow(centroids, "lang string, centre array<double>, usual double").collect(), key=lambda r: (r.lang, r.centre))
    return LanguageModel(
        idf, np.array([r.centre for r in found]).reshape(-1, FEATURES), [r.lang for r in found], REJECT_BELOW * np.array([r.usual for r in found])
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows (doc_id, lang_pred, score, rejected) for each row of ``docs``.

    ``lang_pred`` is ``und`` for texts without a letter, null and empty ones included; those count as rejected.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t) for t in utf8(batch, "text")]
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "lang_pred", "score", "rejected"])

    wanted = docs.select("doc_id", "text")
    return wanted.mapInArrow(run, f"doc_id {wanted.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, rejected boolean")


def drop_unknown_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, all columns, whose text lies near enough to some centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not model.predict(t)[2] for t in utf8(batch, "text")], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def run_language_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identify every document with a model that has not seen the languages of the held-out quarter."""
    docs = read_documents(spark, base_dir, "doc_id", "text", "lang")
    found = identify(docs, train(docs.filter(~is_fold("doc_id", 4, 2))))
    return found.select("doc_id", is_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "rejected")
