"""Near-duplicate documents by SimHash, found with a covering family of bit masks.

Each document gets a 64-bit fingerprint of its word shingles. Two fingerprints link when they differ
in few bits. To find every link, the fingerprints are grouped under 2**(radius+1) - 1 masks: bit i of
a fingerprint is given the number m(i) of radius+1 binary digits, and mask v keeps the bits where
m(i) and v share an odd number of ones. For any ``radius`` differing bits some v gives zero on all of
them, so a linked pair always agrees on all bits that some mask keeps. No pair within the radius
can be missed, and each mask keeps about half of the bits, which makes chance meetings rare.

Equal fingerprints are merged first. Within a mask's group only enough links are produced to connect
what is connected, never all pairs, and a large group is compared block by block in separate tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sokoflow.llm.documents import read_documents, unused_names, utf8
from sokoflow.plans.components import connected_components
from sokoflow.plans.materialize import materialize

BITS = 64
SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
BLOCK = 8192  # fingerprints of one group that are compared in one task
FINGERPRINT = "__simhash"


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer; zero when it has no words.

    A-Z count as a-z. Shingles are ``shingle_words`` words joined by single spaces, repeats included;
    a shorter text is one shingle. A bit is set when more than half of the shingle hashes have it.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= shingle_words:
        shingles = [joined]
    else:
        ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        shingles = map(joined.__getitem__, map(slice, starts[: 1 - shingle_words or None].tolist(), ends[shingle_words - 1 :].tolist()))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, name: str = FINGERPRINT) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as an added long column ``name``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([simhash(t, shingle_words) for t in utf8(batch, "text")], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, name])

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField(name, T.LongType())]))


def covering_masks(radius: int = RADIUS) -> list[int]:
    """The masks, as signed 64-bit integers, of which one at least spares any ``radius`` bits."""
    tables = (1 << (radius + 1)) - 1
    labels = [i % tables + 1 for i in range(BITS)]
    masks = [sum(1 << i for i, m in enumerate(labels) if (m & v).bit_count() % 2) for v in range(1, tables + 1)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _spanning_links(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def connect(group: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links that connect, within the group, all that links within the radius connect."""
        waiting = group
        while len(waiting):
            reached, waiting = [waiting[0]], waiting[1:]
            while reached and len(waiting):
                at = reached.pop()
                near = np.bitwise_count(np.bitwise_xor(waiting, at)) <= radius
                if near.any():
                    found = waiting[near]
                    waiting = waiting[~near]
                    reached.extend(found)
                    yield from ((int(at), int(x)) for x in found)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            values, at = members.values.to_numpy(zero_copy_only=False).view(np.uint64), members.offsets.to_numpy()
            out = []
            pairs = np.flatnonzero(np.diff(at) == 2)
            a, b = values[at[pairs]], values[at[pairs] + 1]
            near = np.bitwise_count(a ^ b) <= radius
            for i in np.flatnonzero(np.diff(at) > 2):
                out.extend(connect(values[at[i] : at[i + 1]]))
            more = np.array(out, dtype=np.uint64).reshape(-1, 2)
            src, dst = np.concatenate((a[near], more[:, 0])), np.concatenate((b[near], more[:, 1]))
            yield pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))], names=["src", "dst"])

    return links


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (src, dst) between distinct fingerprints (column ``fp``) that connect all within ``radius`` bits.

    Each fingerprint has a row for every mask. Spark's estimate of a table's size misses that, so it could broadcast
    all of them; the merge join keeps them off the driver.
    """
    keys = F.array(*(F.col("fp").bitwiseAND(F.lit(m)) for m in covering_masks(radius)))
    kept = fingerprints.select("fp", F.posexplode(keys).alias("mask", "key"))
    shared = kept.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.hash("fp"), "blocks")
    compared = (
        kept.join(shared.hint("merge"), ["mask", "key"]).withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("mask", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .agg(F.collect_list("fp").alias("members"))
    )
    return compared.select("members").mapInArrow(_spanning_links(radius), "src long, dst long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id), one for each row of ``docs`` (doc_id, text, ...).

    ``component_id`` is the smallest doc_id that links reach from the document, its own included.
    Null and empty texts share fingerprint zero and so one group. Repeated rows and ids stay as they
    are; null ids are ignored when the smallest is taken (a group of them alone has a null one).
    """
    marked = materialize(with_fingerprints(docs.select("doc_id", "text"), shingle_words).select("doc_id", F.col(FINGERPRINT).alias("fp")))
    named = marked.join(_components(marked, radius).hint("merge"), "fp", "left")
    return named.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _components(marked: DataFrame, radius: int) -> DataFrame:
    """(fp, component_id, component) for each distinct fingerprint of ``marked`` (doc_id, fp)."""
    distinct = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    joined = connected_components(fingerprint_links(distinct, radius))
    named = distinct.join(joined.withColumnRenamed("node", "fp").hint("merge"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    named = materialize(named)
    return named.join(named.groupBy("component").agg(F.min("first_id").alias("component_id")).hint("merge"), "component").select("fp", "component_id", "component")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs``, all columns, with one document kept of each group of near duplicates.

    The document with the smallest doc_id stays; of rows that repeat that id, any one.
    """
    fp, first, group = unused_names(docs, FINGERPRINT, "__first", "__group")
    marked = materialize(with_fingerprints(docs, shingle_words, fp))
    groups = _components(marked.select("doc_id", F.col(fp).alias("fp")), radius).toDF(fp, first, group)
    kept = marked.join(groups.hint("merge"), fp).filter(F.col("doc_id").eqNullSafe(F.col(first)))
    return kept.dropDuplicates([group]).select(*(F.col(f"`{c}`") for c in docs.columns))


def run_near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_duplicate_groups(read_documents(spark, base_dir))
