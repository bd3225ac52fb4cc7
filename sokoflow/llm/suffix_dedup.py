"""Removing every long string that occurs more than once in a corpus, by suffix arrays of shards.

A corpus has too many suffixes to sort them all, and most share nothing. So the windows of
``length`` bytes are first grouped by an anchor that depends only on their bytes: the smallest hash of
the short strings inside. Equal windows have equal anchors. Neighbouring windows with one anchor make
a segment, and equal segments are counted once. Segments whose anchor occurs nowhere else can hold no
repeat. What is left is dealt into shards by anchor, and each shard's text gets a suffix array by induced
sorting with the common prefixes of neighbouring suffixes, which shows each repeated window exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sokoflow.llm.documents import read_documents, unused_names, utf8
from sokoflow.plans.materialize import Stages

LENGTH = 200
ANCHOR = 32  # bytes of the short strings that anchors are chosen from
SHARD_BYTES = 1 << 20
MANY_SEGMENTS = 4_096  # distinct segments of one anchor that are sorted together


# ---------------------------------------------------------------- suffix arrays


@dataclass
class _Buckets:
    """Where the suffixes with each first letter go, and which letters can be taken together."""

    heads: np.ndarray
    tails: np.ndarray
    run: np.ndarray  # for each position, the number of equal letters right before it
    up: list[tuple[int, int]]  # groups of letters (first, last) for the pass from the front
    down: list[tuple[int, int]]  # the same for the pass from the back


def _buckets(codes: np.ndarray, change: np.ndarray) -> _Buckets:
    """Letters form a group if none of their suffixes is placed by another suffix of the group."""
    counts = np.bincount(codes)
    letters = len(counts)
    heads = np.cumsum(counts) - counts
    begins = np.append(0, change + 1)
    run = np.arange(len(codes)) - np.repeat(begins, np.diff(np.append(begins, len(codes))))
    this, following = codes[change].astype(np.int64), codes[change + 1].astype(np.int64)
    falls = this > following
    below, above = np.full(letters, -1), np.full(letters, letters)
    np.maximum.at(below, this[falls], following[falls])
    np.minimum.at(above, this[~falls], following[~falls])
    up, first = [], 0
    for letter, source in enumerate(below.tolist()):
        if source >= first:
            up.append((first, letter - 1))
            first = letter
    up.append((first, letters - 1))
    down, last = [], letters - 1
    for letter, source in zip(range(letters - 1, -1, -1), reversed(above.tolist())):
        if source <= last:
            down.append((letter + 1, last))
            last = letter
    down.append((0, last))
    return _Buckets(heads, heads + counts - 1, run, up, down)


def _induce(codes: np.ndarray, is_s: np.ndarray, b: _Buckets, seeds: np.ndarray) -> np.ndarray:
    """The suffix array that sorted leftmost-smaller suffixes (``seeds``) induce.

    From the front, each suffix puts the one before it, if that is an L suffix, at the front of its bucket.
    A second pass, from the back, places the S suffixes in the same way.
    """
    array = np.full(len(codes), -1, dtype=np.int64)

    def place(found: np.ndarray, fill: np.ndarray, step: int) -> None:
        if len(found):
            own = codes[found]
            order = np.argsort(own, kind="stable")
            own = own[order]
            begins = np.append(0, np.flatnonzero(own[1:] != own[:-1]) + 1)
            counts = np.diff(np.append(begins, len(own)))
            array[fill[own] + step * (np.arange(len(own)) - np.repeat(begins, counts))] = found[order]
            fill[own[begins]] += step * counts

    def sweep(groups: list[tuple[int, int]], borders: np.ndarray, fill: np.ndarray, step: int, smaller: bool) -> None:
        for first, last in groups:
            bucket = array[b.heads[first] : b.tails[last] + 1][::step]  # a view, so it shows what is placed below
            here = bucket[bucket >= 0]
            ends = here[is_s[here] == smaller]
            before = b.run[ends]
            if before.any():
                # In a run of equal letters each suffix places the one before it in its own bucket, turn by turn.
                turn = np.arange(before.sum() + len(ends)) - np.repeat(np.cumsum(before + 1) - before - 1, before + 1)
                fill[first : last + 1] = borders[first : last + 1]
                place((np.repeat(ends, before + 1) - turn)[np.argsort(turn, kind="stable")], fill, step)
                here = bucket[bucket >= 0]
            here = here[here > 0]
            back = here - 1
            place(back[codes[back] < codes[here] if smaller else codes[back] > codes[here]], fill, step)

    place(seeds[::-1], b.tails.copy(), -1)
    front = b.heads.copy()
    place(np.array([len(codes) - 1]), front, 1)  # the empty suffix after the end is the smallest of all
    sweep(b.up, b.heads, front, 1, smaller=False)
    array[(array >= 0) & is_s[array]] = -1
    sweep(b.down, b.tails, b.tails.copy(), -1, smaller=True)
    return array


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start of every suffix of ``text`` (bytes, or numbers from 0), in lexicographic order.

    Leftmost-smaller substrings get names in their order. If some are equal, the string of names is sorted
    in the same way, which orders the suffixes that begin with them; those induce the order of all others.
    """
    codes = np.asarray(text)
    n = len(codes)
    if n < 2:
        return np.arange(n)
    codes = codes.astype(np.uint16 if codes.max() < 1 << 16 else np.int64)  # short numbers are sorted faster
    # An S suffix is smaller than the one after it; equal letters take the type of what follows them.
    change = np.flatnonzero(codes[:-1] != codes[1:])
    is_s = np.zeros(n, dtype=bool)
    if len(change):
        rising = codes[change] < codes[change + 1]
        is_s[: change[-1] + 1] = np.repeat(rising, np.diff(np.append(-1, change)))
    buckets = _buckets(codes, change)
    lms = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    if len(lms) < 2:
        return _induce(codes, is_s, buckets, lms)
    # Seeds in the order of their first letters alone sort all leftmost-smaller substrings.
    rough = _induce(codes, is_s, buckets, lms[np.argsort(codes[lms], kind="stable")])
    begins = np.zeros(n, dtype=bool)
    begins[lms] = True
    ordered = rough[begins[rough]]
    sizes = np.zeros(n, dtype=np.int64)
    sizes[lms] = np.append(np.diff(lms) + 1, n - lms[-1])
    differs = ~_equal_neighbours(codes, ordered, sizes[ordered], lms[-1])
    if not differs.all():
        names = np.zeros(n, dtype=np.int64)
        names[ordered] = np.cumsum(np.append(0, differs))
        ordered = lms[suffix_array(names[lms])]
    return _induce(codes, is_s, buckets, ordered)


def _equal_neighbours(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, last: int) -> np.ndarray:
    """Whether each substring equals the next one; the last one of the text ends there and equals none."""
    a, b, size = starts[:-1], starts[1:], sizes[:-1]
    same = (size == sizes[1:]) & (a != last) & (b != last)
    alive, k = np.flatnonzero(same), 0
    while len(alive):
        alive = alive[size[alive] > k]
        differs = codes[a[alive] + k] != codes[b[alive] + k]
        same[alive[differs]] = False
        alive, k = alive[~differs], k + 1
    return same


def permuted_common_prefixes(text: np.ndarray, array: np.ndarray, most: int) -> np.ndarray:
    """For each position, the length, up to ``most``, of what its suffix shares with the one before it in order.

    Positions are compared together, by halving steps over hashes of strings of 1, 2, 4, ... letters.
    """
    n = len(text)
    before = np.full(n, -1, dtype=np.int64)
    before[array[1:]] = array[:-1]
    at = np.flatnonzero(before >= 0)
    a, b = at.copy(), before[at]
    powers = _power_hashes(text, most)
    for size, hashes in reversed(powers):
        fits = (a + size <= n) & (b + size <= n)
        fits[fits] = hashes[a[fits]] == hashes[b[fits]]
        a, b = a + size * fits, b + size * fits
    prefixes = np.zeros(n, dtype=np.int64)
    prefixes[at] = a - at
    return np.minimum(prefixes, most)


_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(29))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings from the hashes of their two parts."""
    h = left * _MIX[0] + right
    h ^= h >> _MIX[2]
    h *= _MIX[1]
    h ^= h >> _MIX[2]
    return h


def _power_hashes(text: np.ndarray, most: int) -> list[tuple[int, np.ndarray]]:
    """(size, hash of the string of that size at each position) for the powers of two up to ``most``."""
    hashes, size = np.asarray(text).astype(np.uint64) + np.uint64(1), 1
    out = [(1, hashes)]
    while size * 2 <= most and len(hashes) > size:
        hashes = _joined(hashes[:-size], hashes[size:])
        size *= 2
        out.append((size, hashes))
    return out


# ---------------------------------------------------------------- segments


def _window_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """The hash of the string of ``size`` bytes at each position that has one."""
    out, covered = None, 0
    for step, hashes in reversed(_power_hashes(text, size)):
        while covered + step <= size:
            part = hashes[covered:]
            out = part if out is None else _joined(out[: len(part)], part)
            covered += step
    return out[: len(text) - size + 1]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def segments(text: bytes, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each segment of a text: its anchor, its first window, its number of windows, and whether it may repeat itself.

    Two windows of one segment can only be equal if the anchor's string occurs twice in it.
    """
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    width = length - anchor + 1
    short = _window_hashes(np.frombuffer(text, np.uint8), anchor)
    chosen = _sliding_minimum(short, width)
    starts = np.append(0, np.flatnonzero(chosen[1:] != chosen[:-1]) + 1)
    windows = np.diff(np.append(starts, len(chosen)))
    # A string is an anchor if it equals the largest of the minima of the windows around it.
    around = np.full(len(short) + width - 1, np.iinfo(np.uint64).max, dtype=np.uint64)
    around[width - 1 : width - 1 + len(chosen)] = ~chosen
    at = np.flatnonzero(~_sliding_minimum(around, width) == short)
    twice = at[1:][(short[at[1:]] == short[at[:-1]]) & (np.diff(at) <= width)]
    periodic = windows > width
    # The later string lies in the segment of the first window that reaches it.
    periodic[np.searchsorted(starts, np.minimum(np.maximum(twice - width + 1, 0), len(chosen) - 1), side="right") - 1] = True
    periodic[np.searchsorted(starts, np.minimum(twice, len(chosen) - 1), side="right") - 1] = True
    return chosen[starts].view(np.int64), starts, windows, periodic


def _text_key(text: bytes) -> bytes:
    return hashlib.blake2b(text, digest_size=16).digest()


_SEGMENT = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("anchor", T.LongType()), T.StructField("content", T.LongType()),
    T.StructField("start", T.IntegerType()), T.StructField("windows", T.IntegerType()), T.StructField("periodic", T.BooleanType()),
])


def _find_segments(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for text in utf8(batch, "text"):
                anchors, starts, windows, periodic = segments(text, length)
                if len(anchors):
                    ends = (starts + windows + length - 1).tolist()
                    digests = b"".join(hashlib.blake2b(text[a:b], digest_size=8).digest() for a, b in zip(starts.tolist(), ends))
                    rows.append((np.full(len(anchors), len(rows)), _text_key(text), anchors, np.frombuffer(digests, "<i8"), starts.astype(np.int32), windows.astype(np.int32), periodic))
                    size += len(anchors)
                if size > 20_000:
                    yield _segment_batch(rows)
                    rows, size = [], 0
            if rows:
                yield _segment_batch(rows)

    return run


def _segment_batch(rows: list[tuple]) -> pa.RecordBatch:
    owner, keys, *numbers = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()).take(pa.array(np.concatenate(owner))), *(pa.array(np.concatenate(c)) for c in numbers)], names=_SEGMENT.names)


def repeated_windows(contents: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, whether the window of ``length`` bytes at each position occurs elsewhere in any of them."""
    sizes = np.fromiter(map(len, contents), np.int64, len(contents)) + 1
    # Letter 0 ends each string. No window holds it, so no match runs over the border of two strings.
    text = np.frombuffer(b"".join(c + b"\0" for c in contents), np.uint8).astype(np.uint16) + 1
    begins = np.cumsum(sizes) - sizes
    text[begins + sizes - 1] = 0
    array = suffix_array(text)
    shared = permuted_common_prefixes(text, array, length) >= length
    at = np.flatnonzero(shared[array])  # a match with the suffix before in order repeats both
    repeated = np.zeros(len(text), dtype=bool)
    repeated[array[at]] = True
    repeated[array[at - 1]] = True
    inside = np.arange(len(text)) + length <= np.repeat(begins + sizes - 1, sizes)
    repeated &= inside
    return [repeated[b : b + max(s - length, 0)] for b, s in zip(begins.tolist(), sizes.tolist())]


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """(first, past last) of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _search_shards(length: int):
    """Segments sorted by anchor come in; (anchor, content, runs of repeated windows) go out."""

    def search(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        found = [_runs(r) for r in repeated_windows([text for _, _, text in rows], length)]
        return pa.RecordBatch.from_arrays([
            pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
            pa.array([[x for run in runs for x in run] for runs in found], pa.list_(pa.int32())),
        ], names=["anchor", "content", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SHARD_BYTES and row[0] != shard[-1][0]:  # an anchor's segments stay together
                    yield search(shard)
                    shard, size = [], 0
                shard.append(row)
                size += len(row[2])
        if shard:
            yield search(shard)

    return run


def _cut_contents(length: int):
    """Texts with lists of the segments wanted from them come in; the bytes of the segments go out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(utf8(batch, "text"), batch.column(1).to_pylist()):
                cut = [text[w["start"] : w["start"] + w["windows"] + length - 1] for w in wanted]
                yield pa.RecordBatch.from_arrays([
                    pa.array([w["anchor"] for w in wanted], pa.int64()), pa.array([w["content"] for w in wanted], pa.int64()),
                    pa.array(cut, pa.binary()), pa.array([w["kinds"] for w in wanted], pa.int64()),
                ], names=["anchor", "content", "bytes", "kinds"])

    return run


def _with_key(docs: DataFrame, name: str = "__key") -> DataFrame:
    """``docs`` with the key of its text as an added column ``name``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([_text_key(t) for t in utf8(batch, "text")], pa.binary())], names=[*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.BinaryType())]))


def _window_digests(length: int):
    """Segments come in; a 64-bit digest of each of their windows goes out, with its place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, text in zip(*(c.to_pylist() for c in batch.columns)):
                n = len(text) - length + 1
                digests = b"".join(hashlib.blake2b(text[i : i + length], digest_size=8).digest() for i in range(n))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, anchor)), pa.array(np.full(n, content)), pa.array(np.arange(n, dtype=np.int32)), pa.array(np.frombuffer(digests, "<i8")),
                ], names=["anchor", "content", "at", "digest"])

    return run


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(key, spans) for each distinct text with repeated strings; a span is (start, runs of repeated windows from there)."""
    stages = Stages(docs.sparkSession, "repeated_strings")
    texts = docs.select("text")
    found = stages.write(texts.mapInArrow(_find_segments(length), _SEGMENT))
    recurring = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("periodic").alias("periodic")).filter("n > 1 or periodic").select("anchor")
    shared = stages.write(found.join(recurring, "anchor", "left_semi"))
    stages.drop(found)
    contents = shared.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.max("periodic").alias("periodic"), F.min(F.struct("key", "start", "windows")).alias("first"))
    contents = stages.write(contents)
    whole = contents.filter("n > 1").select("anchor", "content", F.array(F.lit(0), F.col("first.windows")).alias("runs"))
    # Only segments that differ from others with their anchor need their bytes, once for each content.
    kinds = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.max("periodic").alias("periodic")).filter("kinds > 1 or periodic")
    unlike = contents.drop("periodic").join(kinds, "anchor").select(F.col("first.key").alias("__key"), F.struct("anchor", "content", "first.start", "first.windows", "kinds").alias("segment"))
    wanted = unlike.groupBy("__key").agg(F.collect_list("segment").alias("segments"))
    cut = _with_key(texts).join(wanted, "__key").select("text", "segments").mapInArrow(_cut_contents(length), "anchor long, content long, bytes binary, kinds long")
    cut = stages.write(cut.dropDuplicates(["anchor", "content"]))
    few = cut.filter(F.col("kinds") <= MANY_SEGMENTS).select("anchor", "content", "bytes")
    shards = max(1, few.agg(F.sum(F.length("bytes"))).first()[0] or 0) // SHARD_BYTES + 1
    sorted_out = few.repartition(shards, "anchor").sortWithinPartitions("anchor").mapInArrow(_search_shards(length), "anchor long, content long, runs array<int>")
    # An anchor with more segments than one shard takes: its windows are compared as whole strings instead.
    windows = cut.filter(F.col("kinds") > MANY_SEGMENTS).select("anchor", "content", "bytes").mapInArrow(_window_digests(length), "anchor long, content long, at int, digest long")
    again = windows.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    compared = windows.join(again, ["anchor", "digest"], "left_semi").select("anchor", "content", F.array("at", F.col("at") + 1).alias("runs"))
    hits = stages.write(whole.unionByName(sorted_out).unionByName(compared).filter(F.size("runs") > 0))
    spans = shared.select("key", "anchor", "content", "start").join(hits, ["anchor", "content"]).groupBy("key").agg(F.collect_set(F.struct("start", "runs")).alias("spans"))
    spans = stages.write(spans)
    stages.drop_all(keep=(spans,))
    return spans


def covered_bytes(spans: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """The maximal byte ranges that repeated windows cover."""
    ranges = sorted((s["start"] + a, s["start"] + b - 1 + length) for s in spans or () for a, b in zip(s["runs"][::2], s["runs"][1::2]))
    merged: list[tuple[int, int]] = []
    for a, b in ranges:
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    key, spans = unused_names(docs, "__key", "__spans")
    return _with_key(docs, key).join(repeated_spans(docs, length).select(F.col("key").alias(key), F.col("spans").alias(spans)), key, "left").drop(key)


def _without(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    ends = [0, *(x for r in ranges for x in r), len(text)]
    return b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))


def removal_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What removing repeated strings does to each row of ``docs`` (doc_id, text).

    Rows (doc_id, n_bytes, n_removed, n_spans, kept_sha256). Every byte covered by a string of ``length``
    bytes that starts anywhere else too is removed, all occurrences alike. Null texts count as empty;
    texts shorter than ``length`` stay whole; copies of a longer text, repeated rows too, are emptied.
    """
    marked = _with_spans(docs.select("doc_id", "text"), length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(utf8(batch, "text"), batch.column(2).to_pylist()):
                ranges = covered_bytes(spans, length)
                rows.append((len(text), sum(b - a for a, b in ranges), len(ranges), hashlib.sha256(_without(text, ranges)).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = marked.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The rows of ``docs``, all columns, with the repeated strings cut out of ``text``.

    Where a cut splits a character, its remaining bytes go too. Null texts stay null; no row is dropped.
    """
    names, at = docs.columns, docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                _without(t, covered_bytes(spans, length)).decode("utf-8", "ignore") if valid else None
                for t, valid, spans in zip(utf8(batch, "text"), batch.column(at).is_valid().to_pylist(), batch.column(len(names)).to_pylist())
            ]
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return _with_spans(docs, length).mapInArrow(run, docs.schema)


def run_removal_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return removal_report(read_documents(spark, base_dir))
