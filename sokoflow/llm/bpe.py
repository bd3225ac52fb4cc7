"""Byte-level BPE encoding with an index of pair occurrences, and decoding.

Whole texts are cut where no token can reach across, and each distinct piece of a batch is merged
once. The merging works on all these pieces together: an index holds, for every pair of neighbouring
tokens that has a rank, all positions where it occurs. Ranks are applied in ascending order, each to
all of its positions at once, and the pairs that a merge creates are added to the lists of their own
ranks. One pass is enough, because a pair can only rank after the merges that made its two parts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from sokoflow.llm.documents import read_documents

# How byte-level BPE cuts text before merging: contractions, letters, digits, other signs, white space.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_UNIT = regex.compile(r" (?=\S)")
# For Arrow's expressions: any white space after a space, and words of common letters.
_LOOSE_SPACE = r" (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)"
_WORD = r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}]+$"
CACHED_UNITS = 500_000
GONE = -2


def _byte_letters() -> dict[str, int]:
    """The letter by which vocabulary files write each byte: itself where printable, else the next from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and special tokens of a tokenizer file's JSON text."""

    def __init__(self, tokenizer_json: str):
        data = json.loads(tokenizer_json)
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        letters, ids = _byte_letters(), data["model"]["vocab"]
        self.tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.tokens[i] = token.encode() if token in self.special else bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        self.merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], dtype=np.int64).reshape(-1, 3)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@dataclass(frozen=True)
class Runs:
    """The ids of several strings, one after another, and where those of each string end."""

    ids: np.ndarray
    ends: np.ndarray

    @classmethod
    def none(cls) -> Runs:
        return cls(np.zeros(0, "<u4"), np.zeros(0, np.int64))

    def take(self, numbers: np.ndarray) -> Runs:
        """The ids of the strings with these numbers, in this order."""
        sizes = np.diff(self.ends, prepend=0)[numbers]
        ends = np.cumsum(sizes)
        places = np.repeat(self.ends[numbers] - ends, sizes)
        places += np.arange(len(places))
        return Runs(self.ids[places], ends)

    def joined(self, counts: np.ndarray) -> Runs:
        """Consecutive strings as one: the first ``counts[0]``, the next ``counts[1]``, and so on."""
        return Runs(self.ids, np.append(0, self.ends)[np.cumsum(counts)])

    def __add__(self, other: Runs) -> Runs:
        return Runs(np.concatenate((self.ids, other.ids)), np.concatenate((self.ends, other.ends + len(self.ids))))


class PairIndex:
    """Merges many pieces at once through lists of the positions of every ranked pair."""

    def __init__(self, vocabulary: Vocabulary):
        self._byte_ids, self._merges = vocabulary.byte_ids, vocabulary.merges
        keys = (self._merges[:, 0] << 32) | self._merges[:, 1]
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = np.append(keys[self._ranks], np.int64(2**62))
        self._ranks = np.append(self._ranks, -1)

    def _add(self, lists: list, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> None:
        """Put the positions ``at`` of the pairs (left, right) on the lists of their ranks."""
        keys = (left << 32) | right
        found = np.searchsorted(self._keys, keys)
        known = self._keys[found] == keys
        if not known.any():
            return
        packed = np.sort((self._ranks[found[known]] << 40) | at[known])
        ranks, at = packed >> 40, packed & ((1 << 40) - 1)
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        bounds = [0, *cuts.tolist(), len(at)]
        for rank, a, b in zip(ranks[[0, *cuts]].tolist(), bounds, bounds[1:]):
            if lists[rank] is None:
                lists[rank] = [at[a:b]]
            else:
                lists[rank].append(at[a:b])

    def encode(self, pieces: pa.LargeBinaryArray) -> Runs:
        """The ids of each piece; pieces must not be empty."""
        if not len(pieces):
            return Runs.none()
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
        data, ends = np.frombuffer(pieces.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends[1:] - ends[0]
        sizes = np.diff(ends, prepend=0)
        n = int(ends[-1])
        ids = np.append(self._byte_ids[data], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = n  # position n stands for the border of a piece
        before[ends - sizes] = n
        lists: list = [None] * len(self._merges)
        at = np.flatnonzero(after[:n] < n)
        self._add(lists, ids[at], ids[at + 1], at)
        for rank, (a, b, merged) in enumerate(self._merges.tolist()):
            if lists[rank] is None:
                continue
            at = lists[rank][0] if len(lists[rank]) == 1 else np.concatenate(lists[rank])
            lists[rank] = None
            at = at[(ids[at] == a) & (ids[after[at]] == b)]
            if a == b and len(at) > 1:  # in a run of one token, every second pair from the left
                at = np.sort(at)
                run_begins = np.append(True, after[at[:-1]] != at[1:])
                order = np.arange(len(at))
                at = at[(order - np.maximum.accumulate(np.where(run_begins, order, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            ids[at], ids[gone] = merged, GONE
            onward = after[gone]
            after[at] = onward
            before[onward] = at
            back = before[at]
            ahead = at[onward < n]
            behind = back[(back < n) & (ids[back] != merged)]
            self._add(lists, np.concatenate((ids[behind], ids[ahead])), np.concatenate((ids[after[behind]], ids[after[ahead]])), np.concatenate((behind, ahead)))
        kept = ids[:n] >= 0
        return Runs(ids[:n][kept].astype("<u4"), np.cumsum(kept)[ends - 1])


class TextEncoder:
    """Encodes whole texts, merging every distinct unit once.

    A space before a character that is not white space always begins a piece, so the units between
    such spaces can be encoded apart. Special tokens written out in a text are units of their own.
    """

    def __init__(self, vocabulary: Vocabulary, encode_pieces: Callable[[pa.LargeBinaryArray], Runs]):
        self._encode_pieces = encode_pieces
        self._special = vocabulary.special
        names = [regex.escape(t) for t in self._special]
        self._cut = regex.compile("(" + "|".join(names) + ")") if names else None
        self._known, self._runs = pa.array([], pa.large_string()), Runs.none()  # units met before

    def _encode_new(self, units: pa.LargeStringArray) -> Runs:
        """Units that are words, after a space or not, are one piece; the others are cut by ``PIECES``."""
        word = pc.match_substring_regex(units, _WORD).to_numpy(zero_copy_only=False)
        cut = [[u] if u in self._special else PIECES.findall(u) for u in units.filter(pa.array(~word)).to_pylist()]
        counts = np.ones(len(units), np.int64)
        counts[~word] = [len(c) for c in cut]
        pieces = pa.concat_arrays([units.filter(pa.array(word)), pa.array([p for c in cut for p in c], pa.large_string())]).dictionary_encode()
        # Words come first among the pieces; this puts them back between the others.
        order, begins = np.empty(int(counts.sum()), np.int64), np.cumsum(counts) - counts
        is_word = np.zeros(len(order), bool)
        is_word[begins[word]] = True
        codes = pieces.indices.to_numpy()
        order[is_word], order[~is_word] = codes[: word.sum()], codes[word.sum() :]
        special = pc.index_in(pieces.dictionary, value_set=pa.array(self._special, pa.large_string())).fill_null(-1).to_numpy()
        merged = self._encode_pieces(pieces.dictionary.filter(pa.array(special < 0)).cast(pa.large_binary()))
        ids = merged + Runs(np.array(list(self._special.values()), "<u4"), np.arange(1, len(self._special) + 1))
        number = np.where(special < 0, np.cumsum(special < 0) - 1, len(merged.ends) + special)
        return ids.take(number[order]).joined(counts)

    def _encode_units(self, units: pa.LargeStringArray) -> Runs:
        """The ids of distinct units."""
        found = pc.index_in(units, value_set=self._known)
        new = found.is_null().to_numpy(zero_copy_only=False)
        fresh = units.filter(pa.array(new))
        known, runs = pa.concat_arrays([self._known, fresh]), self._runs + self._encode_new(fresh)
        number = found.fill_null(0).to_numpy().astype(np.int64)
        number[new] = len(self._known) + np.arange(len(fresh))
        own = runs.take(number)
        self._known, self._runs = (known, runs) if len(known) <= CACHED_UNITS else (units, own)
        return own

    def _loose_units(self, text: str) -> list[str]:
        """The units, spaces included, of a text with special tokens or with white space after a space."""
        if self._cut and any(t in text for t in self._special):
            return [u for part in self._cut.split(text) if part for u in ([part] if part in self._special else self._loose_units(part))]
        cuts = [0, *(m.start() for m in _UNIT.finditer(text) if m.start()), len(text)]
        return [text[a:b] for a, b in zip(cuts, cuts[1:])]

    def _encode_loose(self, texts: list[str]) -> Runs:
        units = [self._loose_units(t) for t in texts]
        coded = pa.array([u for us in units for u in us], pa.large_string()).dictionary_encode()
        return self._encode_units(coded.dictionary).take(coded.indices.to_numpy()).joined(np.array([len(us) for us in units], np.int64))

    def _encode_tight(self, texts: pa.LargeStringArray) -> Runs:
        """Texts in which a character other than white space follows every space."""
        split = pc.split_pattern(texts, " ")
        coded = pc.list_flatten(split).dictionary_encode()
        codes, counts = coded.indices.to_numpy(), pc.list_value_length(split).to_numpy().astype(np.int64)
        opening = np.zeros(len(codes), bool)
        opening[np.cumsum(counts) - counts] = True
        first, later = (np.unique(codes[at]) for at in (opening, ~opening))
        after_space = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), coded.dictionary.take(pa.array(later)), pa.scalar(" ", pa.large_string()))
        runs = self._encode_units(pa.concat_arrays([coded.dictionary.take(pa.array(first)), after_space]))
        number = np.zeros((2, len(coded.dictionary)), np.int64)
        number[0, first], number[1, later] = np.arange(len(first)), len(first) + np.arange(len(later))
        return runs.take(np.where(opening, number[0, codes], number[1, codes])).joined(counts)

    def encode(self, texts: pa.LargeStringArray) -> Runs:
        """The ids of each text; there are no nulls among them."""
        loose = pc.match_substring_regex(texts, _LOOSE_SPACE)
        for token in self._special:
            loose = pc.or_(loose, pc.match_substring(texts, token))
        found = self._encode_tight(texts.filter(pc.invert(loose)))
        if not loose.true_count:
            return found
        loose_first = np.argsort(~loose.to_numpy(zero_copy_only=False), kind="stable")
        place = np.empty(len(texts), np.int64)
        place[loose_first] = np.arange(len(texts))
        return (self._encode_loose(texts.filter(loose).to_pylist()) + found).take(place)


@lru_cache(maxsize=1)
def _tables(tokenizer_json: str) -> tuple[Vocabulary, PairIndex]:
    vocabulary = Vocabulary(tokenizer_json)
    return vocabulary, PairIndex(vocabulary)


def pair_index_encoder(tokenizer_json: str) -> tuple[Vocabulary, TextEncoder]:
    """An encoder for one task. The units it remembers go with it, since Spark keeps its Python workers for other work."""
    vocabulary, index = _tables(tokenizer_json)
    return vocabulary, TextEncoder(vocabulary, index.encode)


def groups_by_size(texts: pa.Array, most: int = 1 << 23) -> Iterator[pa.LargeStringArray]:
    """Consecutive texts, together about ``most`` bytes, so that a batch of long texts takes no more memory; null becomes empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    cuts = np.flatnonzero(np.diff(ends // most)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
        if b > a:
            group = texts.slice(a, b - a)
            try:
                yield group.cast(pa.large_string())
            except pa.ArrowInvalid:  # bytes that are not UTF-8
                yield pa.array([t.decode("utf-8", "replace") for t in group.to_pylist()], pa.large_string())


def round_trip(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode each text and decode it again: rows (doc_id, ids, decoded), ids as little-endian 32-bit integers in binary.

    Null texts count as empty, and empty ones have no ids. Special tokens written out in a text become their own ids.
    """
    return _encoded(docs, tokenizer_json, "ids binary, decoded string", lambda ids, text: (ids, text))


def _encoded(docs: DataFrame, tokenizer_json: str, schema: str, row: Callable[[bytes, str], tuple]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a file of fixed size
    wanted = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, encoder = pair_index_encoder(shared.value)
        for batch in batches:
            at = 0
            for texts in groups_by_size(batch.column(1)):
                runs = encoder.encode(texts)
                found = [row(ids.tobytes(), vocabulary.decode(ids)) for ids in np.split(runs.ids, runs.ends[:-1])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *(pa.array(c) for c in zip(*found))], names=names)
                at += len(texts)
        del encoder
        pa.default_memory_pool().release_unused()

    names = ["doc_id", *(f.split()[0] for f in schema.split(", "))]
    return wanted.mapInArrow(run, f"doc_id {wanted.schema['doc_id'].dataType.simpleString()}, {schema}")


def round_trip_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """What ``round_trip`` gives, as rows (doc_id, n_tokens, ids_sha256, decoded_sha256)."""

    def digest(ids: bytes, text: str) -> tuple:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    return _encoded(docs, tokenizer_json, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def run_round_trip(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    return round_trip_digests(read_documents(spark, base_dir), read_tokenizer(tokenizer_file or default_tokenizer()))
