"""Removing passages that an earlier document already has, found through blocks at fixed places.

A passage is a window of ``WINDOW`` consecutive words. Every document is cut into blocks of ``BLOCK``
words that do not overlap, and these are indexed. However a window lies in its document, it holds one
whole block. So a repeat shows when every run of ``BLOCK`` words, wherever it starts, is looked up in the
index. A hit is then extended: the windows around it are compared as wholes, and those that start in an
earlier document too join to the longest repeats. Text without a hit is never compared.

Documents are dealt into groups, and a group looks each distinct run of words up once, however often it
occurs. Lookups travel as packed arrays, dealt by hash, so a passage in every document is no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.llm.documents import read_documents, utf8

WINDOW = 13
BLOCK = (WINDOW + 1) // 2  # the longest that every window holds whole, wherever blocks begin
GROUP_BYTES = 1 << 24
SHARD_BYTES = 1 << 25  # text whose lookups go to one shard of the index
WINDOWS = -1  # marks answers about whole windows, next to those of the index's shards
LAST = np.iinfo(np.int64).max  # a document without an id comes after all others

_LOOKUP = "shard int, of long, keys binary, docs binary"
_ANSWER = "of long, shard int, keys binary"


class _Words:
    """The words of some documents as hashes, one after another."""

    def __init__(self, rows: pa.Table):
        split = pc.ascii_split_whitespace(rows["text"].combine_chunks().cast(pa.large_string()).fill_null(""))
        coded = pc.list_flatten(split).dictionary_encode()
        words = coded.dictionary.to_pylist()
        codes, owner = coded.indices.to_numpy(), pc.list_parent_indices(split).to_numpy().astype(np.int64)
        if "" in words:  # white space around a text gives an empty word
            real = codes != words.index("")
            codes, owner = codes[real], owner[real]
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), "<u8").reshape(-1, 2)
        self._hashes = digests[codes]
        self.ends = np.cumsum(np.bincount(owner, minlength=len(rows)))
        self.starts = np.append(0, self.ends[:-1])[: len(self.ends)]
        self.left = self.ends[owner] - np.arange(len(owner))  # words from here to the end of the document
        self.place = np.arange(len(owner)) - self.starts[owner]
        self.doc = rows["doc_id"].fill_null(LAST).to_numpy()[owner]

    def runs(self, length: int, half: int) -> np.ndarray:
        """A 64-bit hash of the ``length`` words from each place on; the two halves are independent."""
        words = self._hashes[:, half]
        n = len(words)
        found = np.zeros(n, np.uint64)
        for i in range(min(length, n)):
            part = found[: n - i]
            part ^= words[i:]
            part *= np.uint64(0x9E3779B97F4A7C15)
            part ^= part >> np.uint64(32)
        return found


def _runs_of_equal(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)


def _by_shard(shard: np.ndarray, group: int, keys: np.ndarray, docs: np.ndarray | None) -> pa.Table:
    """A row for each shard; ``shard`` is sorted."""
    begins = _runs_of_equal(shard)
    parts = list(zip(begins.tolist(), [*begins[1:].tolist(), len(shard)]))
    return pa.table({
        "shard": pa.array(shard[begins], pa.int32()), "of": pa.array(np.full(len(begins), group), pa.int64()),
        "keys": pa.array([keys[a:b].tobytes() for a, b in parts], pa.binary()),
        "docs": pa.array([docs[a:b].tobytes() if docs is not None else None for a, b in parts], pa.binary()),
    })


def _block_keys(words: _Words, shards: int) -> np.ndarray:
    """The shard and, in the last 32 bits, the key of the ``BLOCK`` words from each place on. Two bits are left free."""
    runs = words.runs(BLOCK, 0)
    return (runs >> np.uint64(32)) % np.uint64(shards) << np.uint64(32) | runs & np.uint64(0xFFFFFFFC)


def _look_up_blocks(shards: int):
    """A group's distinct runs of ``BLOCK`` words; the free bits say whether one is a block of the index, and in several documents."""

    def run(rows: pa.Table) -> pa.Table:
        words = _Words(rows)
        whole = words.left >= BLOCK
        keys = _block_keys(words, shards)[whole]
        order = np.argsort(keys)
        keys, doc, indexed = keys[order], words.doc[whole][order], (words.place[whole] % BLOCK == 0)[order]
        first = _runs_of_equal(keys)
        if len(first):
            several = np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first)
            keys = keys[first] | np.logical_or.reduceat(indexed, first).astype(np.uint64) | several.astype(np.uint64) << np.uint64(1)
        return _by_shard((keys >> np.uint64(32)).astype(np.int64), rows["of"][0].as_py(), keys.astype("<u4"), None)

    return run


def _answers(rows: pa.Table, shard: int, sizes: np.ndarray, wanted: np.ndarray, keys: np.ndarray) -> pa.Table:
    """The wanted keys, returned to the groups that asked."""
    ends = np.cumsum(sizes)
    found = [keys[a:b][wanted[a:b]].tobytes() for a, b in zip(ends - sizes, ends)]
    return pa.table({"of": rows["of"], "shard": pa.array(np.full(len(rows), shard), pa.int32()), "keys": pa.array(found, pa.binary())})


def _find_blocks(rows: pa.Table) -> pa.Table:
    """Of the runs looked up in a shard, those that are a block of the index and occur in several documents."""
    keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), "<u4")
    order = np.argsort(keys)
    runs = keys[order] >> 2
    first = _runs_of_equal(runs)
    flags = np.bitwise_or.reduceat(keys[order] & 3, first)
    times = np.diff(np.append(first, len(keys)))
    hit = np.empty(len(keys), bool)
    hit[order] = np.repeat((flags & 1 > 0) & ((flags & 2 > 0) | (times > 1)), times)
    sizes = pc.binary_length(rows["keys"]).to_numpy() // 4
    return _answers(rows, rows["shard"][0].as_py(), sizes, hit, keys & np.uint32(0xFFFFFFFC))


def _members(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    known = np.sort(known)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _windows_at_hits(words: _Words, answers: pa.Table, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows that hold a hit: where they start, their keys, and their shards."""
    hits = [np.frombuffer(k, "<u4").astype(np.uint64) | np.uint64(s << 32) for s, k in zip(answers["shard"].to_pylist(), answers["keys"].to_pylist()) if s != WINDOWS]
    hit = _members(_block_keys(words, shards), np.concatenate([np.zeros(0, np.uint64), *hits])) & (words.left >= BLOCK)
    before = np.append(0, np.cumsum(hit))
    starts = np.flatnonzero(words.left >= WINDOW)
    starts = starts[before[starts + WINDOW - BLOCK + 1] > before[starts]]
    return starts, words.runs(WINDOW, 1)[starts], (words.runs(WINDOW, 0)[starts] % np.uint64(shards)).astype(np.int64)


def _look_up_windows(shards: int):
    """The distinct windows around a group's hits, each with its first document in the group."""

    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(rows) or not len(answers):
            return _by_shard(np.zeros(0, np.int64), 0, np.zeros(0), np.zeros(0))
        words = _Words(rows)
        starts, keys, shard = _windows_at_hits(words, answers, shards)
        order = np.argsort(keys)
        first = _runs_of_equal(keys[order])
        docs = np.minimum.reduceat(words.doc[starts][order], first) if len(first) else np.zeros(0, np.int64)
        keys, shard = keys[order][first], shard[order][first]
        order = np.argsort(shard, kind="stable")
        return _by_shard(shard[order], rows["of"][0].as_py(), keys[order], docs[order])

    return run


def _find_windows(rows: pa.Table) -> pa.Table:
    """Of the windows looked up in a shard, those that another group has in an earlier document."""
    keys, docs = np.frombuffer(b"".join(rows["keys"].to_pylist()), "<u8"), np.frombuffer(b"".join(rows["docs"].to_pylist()), "<i8")
    order = np.argsort(keys)
    first = _runs_of_equal(keys[order])
    earliest = np.empty(len(keys), np.int64)
    earliest[order] = np.repeat(np.minimum.reduceat(docs[order], first), np.diff(np.append(first, len(keys))))
    return _answers(rows, WINDOWS, pc.binary_length(rows["keys"]).to_numpy() // 8, earliest < docs, keys)


def _repeated_words(words: _Words, answers: pa.Table, shards: int) -> np.ndarray:
    """Which words lie in a window that starts in an earlier document too."""
    starts, keys, _ = _windows_at_hits(words, answers, shards)
    elsewhere = [np.frombuffer(k, "<u8") for s, k in zip(answers["shard"].to_pylist(), answers["keys"].to_pylist()) if s == WINDOWS]
    repeated = _members(keys, np.concatenate([np.zeros(0, np.uint64), *elsewhere]))
    order = np.argsort(keys)
    first = _runs_of_equal(keys[order])
    if len(first):
        doc = words.doc[starts][order]
        repeated[order] |= doc > np.repeat(np.minimum.reduceat(doc, first), np.diff(np.append(first, len(doc))))
    change = np.zeros(len(words.doc) + 1, np.int64)
    np.add.at(change, starts[repeated], 1)
    np.add.at(change, starts[repeated] + WINDOW, -1)
    return np.cumsum(change)[:-1] > 0


def _cut(shards: int):
    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        words = _Words(rows)
        keep = ~_repeated_words(words, answers, shards)
        texts: list[bytes] = []
        for batch in rows.select(["text"]).to_batches():
            texts.extend(utf8(batch, "text"))
        n_kept = np.add.reduceat(np.append(keep, False), words.starts) * (words.ends > words.starts) if len(rows) else words.ends
        kept = (b" ".join(compress(text.split(), keep[a:b].tolist())) for text, a, b in zip(texts, words.starts.tolist(), words.ends.tolist()))
        n_words = words.ends - words.starts
        return pa.table({
            "doc_id": rows["doc_id"], "text": pa.array(kept, pa.binary()).cast(pa.string()),
            "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_words - n_kept, pa.int64()),
        })

    return run


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) without the passages that a document with a smaller id has too.

    Rows (doc_id, text, n_words, n_removed); ``text`` holds the words left, one space between them. Windows are
    judged on the texts as they come in, so a passage stays in the first document only. Ids are whole numbers; a
    document without one comes after all others. Rows with equal ids are one document to each other: neither loses
    what only the other has. Null and empty texts, and those of fewer than ``WINDOW`` words, lose nothing.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, shards = size // GROUP_BYTES + 1, size // SHARD_BYTES + 1
    # The texts are shuffled once; Spark uses the same exchange for all three readings.
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("of"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = texts.groupBy("of").applyInArrow(_look_up_blocks(shards), _LOOKUP)
    hits = blocks.groupBy("shard").applyInArrow(_find_blocks, _ANSWER).filter(F.length("keys") > 0)
    windows = texts.groupBy("of").cogroup(hits.groupBy("of")).applyInArrow(_look_up_windows(shards), _LOOKUP)
    repeats = windows.groupBy("shard").applyInArrow(_find_windows, _ANSWER).filter(F.length("keys") > 0)
    return texts.groupBy("of").cogroup(hits.unionByName(repeats).groupBy("of")).applyInArrow(
        _cut(shards), "doc_id long, text string, n_words long, n_removed long"
    )


def run_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses when only the first document keeps a repeated passage."""
    cut = without_repeated_passages(read_documents(spark, base_dir, "doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
