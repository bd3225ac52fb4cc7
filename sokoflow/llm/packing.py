"""Packing tokenised documents into sequences of fixed length by best-two-fit.

A sequence is filled greedily, longest piece first. Then its shortest piece is exchanged for two
unpacked pieces if some two fill the widened gap more tightly. How a sequence is filled depends only
on how many pieces of each length are left, so the plan is made on the histogram of lengths: at most
``capacity`` numbers, however many documents there are. Equal fillings are planned once with the
number of sequences they give. Each piece then finds its place from its length and its number among
the pieces of that length, without any sorting of the pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sokoflow.llm.bpe import default_tokenizer, groups_by_size, pair_index_encoder, read_tokenizer
from sokoflow.llm.documents import read_documents
from sokoflow.plans.materialize import materialize

CAPACITY = 1024
END_OF_DOCUMENT = 2


@dataclass(frozen=True)
class Filling:
    """``times`` sequences that each hold ``copies[length]`` pieces of each length."""

    copies: dict[int, int]
    times: int


def _fill(left: np.ndarray, capacity: int) -> dict[int, int]:
    """Longest first: as many pieces of each length as fit, then the next shorter length that still fits."""
    copies, gap = {}, capacity
    while gap:
        lengths = np.flatnonzero(left[1 : gap + 1])
        lengths = lengths[~np.isin(lengths + 1, list(copies))] + 1 if copies else lengths + 1
        if not len(lengths):
            break
        longest = int(lengths[-1])
        copies[longest] = min(int(left[longest]), gap // longest)
        gap -= longest * copies[longest]
    return copies


def _best_two(left: np.ndarray, room: int, more_than: int) -> tuple[int, int] | None:
    """Two unpacked pieces that together fill ``room`` best, if they fill more than ``more_than`` of it."""
    lengths = np.flatnonzero(left[:room])
    if not len(lengths):
        return None
    longest_up_to = np.maximum.accumulate(np.where(left[:room] > 0, np.arange(room), 0))
    partner = longest_up_to[room - lengths]
    single = (partner == lengths) & (left[lengths] < 2)
    partner[single] = longest_up_to[lengths[single] - 1]
    total = np.where(partner > 0, lengths + partner, 0)
    best = int(total.argmax())
    return (int(lengths[best]), int(partner[best])) if total[best] > more_than else None


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[Filling]:
    """Fillings that place ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    fillings = []
    while left.any():
        greedy = _fill(left, capacity)
        copies = dict(greedy)
        used = sum(length * n for length, n in copies.items())
        if used < capacity:
            shortest = min(copies)
            for length, n in greedy.items():
                left[length] -= n
            two = _best_two(left, capacity - used + shortest, shortest)
            for length, n in greedy.items():
                left[length] += n
            if two:
                copies[shortest] -= 1
                for length in two:
                    copies[length] = copies.get(length, 0) + 1
                copies = {length: n for length, n in copies.items() if n}
        needed = {length: max(n, greedy.get(length, 0)) for length, n in (greedy | copies).items()}
        times = max(1, min(int(left[length]) // n for length, n in needed.items()))
        for length, n in copies.items():
            left[length] -= n * times
        fillings.append(Filling(copies, times))
    return fillings


class Places:
    """Where the n-th piece of each length goes under a plan."""

    def __init__(self, fillings: list[Filling], capacity: int = CAPACITY):
        rows, taken, sequence = [], np.zeros(capacity + 1, dtype=np.int64), 0
        for filling in fillings:
            offset = 0
            for length, copies in sorted(filling.copies.items(), reverse=True):
                rows.append((length, taken[length], copies, sequence, offset))
                taken[length] += copies * filling.times
                offset += copies * length
            sequence += filling.times
        self.sequences = sequence
        table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
        self._of = {int(n): table[table[:, 0] == n, 1:] for n in np.unique(table[:, 0])}

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset in it, for pieces given by length and number among their length."""
        sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        order = np.argsort(lengths, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
            length = int(lengths[own[0]])
            first, copies, sequence, offset = self._of[length].T
            row = np.searchsorted(first, numbers[own], side="right") - 1
            turn = numbers[own] - first[row]
            sequences[own] = sequence[row] + turn // copies[row]
            offsets[own] = offset[row] + turn % copies[row] * length
        return sequences, offsets


def pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise each text, end it with ``END_OF_DOCUMENT`` and cut it into pieces of at most ``capacity`` ids.

    Rows (doc_id, piece, start, length, ids_crc32, task, nth): only a first piece may be shorter than
    ``capacity`` in a cut document; ``nth`` numbers the pieces of one length within a task. Null texts
    count as empty, and an empty text is one piece with one id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a file of fixed size
    wanted = docs.select("doc_id", "text")
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder = pair_index_encoder(shared.value)
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            at = 0
            for texts in groups_by_size(batch.column(1)):
                owner, rows, runs = [], [], encoder.encode(texts)
                for i, ids in enumerate(np.split(runs.ids, runs.ends[:-1]), at):
                    ids = ids.tobytes() + end
                    total = len(ids) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        owner.append(i)
                        rows.append((piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), task, seen[b - a]))
                        seen[b - a] += 1
                at += len(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], names=names)
        del encoder
        pa.default_memory_pool().release_unused()

    names, kinds = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"], [pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
    kind = wanted.schema["doc_id"].dataType.simpleString()
    return wanted.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, nth long")


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece of each document: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    Every row of ``docs`` is packed, repeated ones too. Sequences have no gaps; an empty table gives none.
    """
    cut = materialize(pieces(docs, tokenizer_json, capacity), "pieces")
    # The numbers within a task become numbers over all tasks, from one count for each task and length.
    per_task = cut.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {r.length: r.n for r in cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = Places(plan(histogram, capacity), capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.find(batch.column("length").to_numpy(), batch.column("number").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = cut.join(before, ["length", "task"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("number"))
    kind = cut.schema["doc_id"].dataType.simpleString()
    return numbered.mapInArrow(place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def run_pack(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    return pack(read_documents(spark, base_dir), read_tokenizer(tokenizer_file or default_tokenizer()))
