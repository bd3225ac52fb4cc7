"""How far the vocabularies of the sources of a language lie apart, by a frequent-pattern tree of term rows.

A language keeps the terms that enough of its documents have. Every source of it gives each kept term a
smoothed share p; two shares differ by (p - q)^2 / (p + q), rounded down, and two sources by the sum over all
kept terms. Most terms are missing from most sources, so that sum starts as if both sources had none of the
terms. It is then corrected for the terms one source has, counted by equal shares, and for those both have.

The last correction comes from the tree. A term's row lists the sources that have it, in order, with their
shares. Rows are inserted into a tree, where rows that begin alike share a path, and every node knows how many
rows pass through it. A node and one of its ancestors stand for a pair of sources and of shares; their correction is
worked out once and counted for all these rows. Rows are dealt by their order, so rows that begin alike meet in
one task, while no common beginning is too large for a task: its rows can be cut anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sokoflow.llm.documents import read_documents
from sokoflow.plans.materialize import Stages

LEAST_DOCUMENTS = 10  # documents of the language that must have a term
SHARE_UNIT = 1_000_000_000
REPORTED_TERMS = 10
TREE_ROWS = 1 << 18  # distinct rows that are inserted together
TASK_TERMS = 1 << 14

# Terms are runs of letters A-Z, of either case, and of all characters beyond ASCII; case is folded for A-Z only.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The terms of all texts: the text of each, its number, and the distinct terms by number."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if texts.offset:
        texts = pa.concat_arrays([texts, pa.array([], pa.large_string())])
    _, offsets, data = texts.buffers()
    folded = pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(data.to_pybytes().translate(_FOLD) if data else b"")], offset=texts.offset)
    split = pc.ascii_split_whitespace(folded)
    coded = pc.list_flatten(split).dictionary_encode()
    codes, owner = coded.indices.to_numpy().astype(np.int64), pc.list_parent_indices(split).to_numpy().astype(np.int64)
    empty = pc.index(coded.dictionary, pa.scalar("", pa.large_string())).as_py()
    if empty >= 0:  # at the edges of a text
        codes, owner = codes[codes != empty], owner[codes != empty]
    return owner, codes, coded.dictionary


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, lang, source) comes in; how often, and in how many documents, each group has each term goes out."""
    for batch in batches:
        if not len(batch):
            continue
        owner, codes, terms = _terms(batch.column(0))
        labels = pc.struct_field(batch.column(1), 0).dictionary_encode(), pc.struct_field(batch.column(1), 1).dictionary_encode()
        group = labels[0].indices.to_numpy().astype(np.int64) * len(labels[1].dictionary) + labels[1].indices.to_numpy()
        pairs = np.sort(owner * len(terms) + codes)
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))[: len(pairs)]
        times = np.diff(np.append(first, len(pairs)))
        owner, codes = np.divmod(pairs[first], max(len(terms), 1))
        keys = group[owner] * max(len(terms), 1) + codes
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))[: len(keys)]
        found, codes = np.divmod(keys[order][first], max(len(terms), 1))
        lang, source = np.divmod(found, len(labels[1].dictionary))
        yield pa.RecordBatch.from_arrays([
            labels[0].dictionary.take(pa.array(lang)), labels[1].dictionary.take(pa.array(source)), terms.take(pa.array(codes)).cast(pa.string()),
            pa.array(np.add.reduceat(times[order], first) if len(first) else first), pa.array(np.diff(np.append(first, len(keys)))),
        ], names=["lang", "source", "term", "n", "documents"])


def _share(count: Column, total: Column, kept: Column) -> Column:
    """1 + floor(SHARE_UNIT * (count + 2) / (total + 2 * kept)), in decimals, which hold any product of these."""
    up = F.lit(SHARE_UNIT).cast("decimal(10,0)") * (count + 2).cast("decimal(19,0)")
    return F.call_function("div", up, (total + 2 * kept).cast("decimal(19,0)")) + 1


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _apart_of(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def tree_corrections(rows: list[np.ndarray], times: np.ndarray) -> dict[tuple[int, int], int]:
    """What the terms that two sources share add to their difference, for each pair of sources (lesser first).

    ``rows`` has an array (source, share, share of a missing term) for each distinct term row, by source;
    ``times`` says how many terms have the row.
    """
    sizes = np.array([len(r) for r in rows], np.int64)
    starts = np.cumsum(sizes) - sizes
    items, item_of = np.unique(np.concatenate(rows), axis=0, return_inverse=True) if len(rows) else (np.zeros((0, 3), np.int64), np.zeros(0, np.int64))
    item_of = item_of.reshape(-1)
    sources = int(items[:, 0].max()) + 1 if len(items) else 0
    sums = np.zeros(sources * sources, np.int64)
    node = np.zeros(len(rows), np.int64)  # the node that each row has come to; all start at the root
    path: list[np.ndarray] = []  # for the nodes of this depth, the item of each ancestor
    for depth in range(int(sizes.max(initial=0))):
        longer = np.flatnonzero(sizes > depth)
        step = node[longer] * len(items) + item_of[starts[longer] + depth]
        reached, first, node_of = np.unique(step, return_index=True, return_inverse=True)
        passing = np.zeros(len(reached), np.int64)
        np.add.at(passing, node_of, times[longer])
        parents = node[longer][first]
        node[longer] = node_of
        path = [above[parents] for above in path]
        own = items[reached % len(items)]
        for above in path:
            upper = items[above]
            both = _apart_of(upper[:, 1], own[:, 1]) - _apart_of(upper[:, 1], own[:, 2]) - _apart_of(upper[:, 2], own[:, 1]) + _apart_of(upper[:, 2], own[:, 2])
            np.add.at(sums, upper[:, 0] * sources + own[:, 0], both * passing)
        path.append(reached % len(items))
    return {(int(i) // sources, int(i) % sources): int(sums[i]) for i in np.flatnonzero(sums)}


def _correct_by_tree(most_rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term rows (lang, row, times) come in, in order; corrections (lang, a, b, value) go out, a tree for each language."""

    def grow(lang: str, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows, times = [], []
        for part in parts:
            flat = part.column(1).flatten()
            values = np.stack([flat.field(i).to_numpy() for i in range(3)], axis=1).astype(np.int64)
            rows += np.split(values, np.cumsum(pc.list_value_length(part.column(1)).to_numpy())[:-1])
            times.append(part.column(2).to_numpy())
        found = tree_corrections(rows, np.concatenate(times))
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(list(found.values()), pa.int64())], names=["lang", "a", "b", "value"]
        )

    lang, parts, size = None, [], 0
    for batch in batches:
        langs = batch.column(0)
        cuts = np.flatnonzero(pc.not_equal(langs[1:], langs[:-1]).to_numpy(zero_copy_only=False)) + 1 if len(batch) else []
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if end == start:
                continue
            if parts and (langs[start].as_py() != lang or size >= most_rows):
                yield grow(lang, parts)
                parts, size = [], 0
            lang = langs[start].as_py()
            parts.append(batch.slice(start, end - start))
            size += end - start
    if parts:
        yield grow(lang, parts)


def compare_sources(docs: DataFrame) -> DataFrame:
    """Differences between the sources of each language of ``docs`` (text, lang, source).

    Rows (lang, source, part, item, value, rank). Part ``pair``: how far each other source of the language lies
    from ``source``, the farthest first. Part ``term``: the ``REPORTED_TERMS`` terms that set ``source`` apart
    from the whole language by being more common there. Equal values are ranked by item. Null text, lang and source
    count as empty strings. A source whose texts have no kept term has no ``term`` rows, and the only source of a
    language no ``pair`` rows. A repeated row counts as one more document; an empty table gives no rows.
    """
    stages = Stages(docs.sparkSession, "source_divergence")
    label = F.struct(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")))
    wanted = docs.select("text", label.alias("label"))
    counted = wanted.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    counts = stages.write(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    in_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents")).filter(F.col("documents") >= LEAST_DOCUMENTS)
    kept = stages.write(counts.drop("documents").join(in_lang.drop("documents"), ["lang", "term"]))

    # One row for each source of a language, as in the result.
    by_lang = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.countDistinct("term").alias("kept"))
    by_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = wanted.select("label.*").distinct().join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left").fillna(0)
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    missing = F.when(F.col("kept") > 0, _share(F.lit(0), F.col("total"), F.col("kept"))).otherwise(1)
    sources = stages.write(sources.withColumn("number", number).withColumn("missing", missing))

    shares = kept.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("kept")))
    shares = stages.write(shares.withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))).select("lang", "source", "number", "missing", "term", "p", "q"))

    ranked = lambda by: F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), by))
    telling = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _apart(F.col("p"), F.col("q")).alias("value"))
    telling = telling.withColumn("rank", ranked("item")).filter(F.col("rank") <= REPORTED_TERMS)

    rows = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("number", "p", "missing"))).alias("row"))
    rows = rows.groupBy("lang", "row").agg(F.count(F.lit(1)).alias("times"))
    # Borders are drawn by short keys, since the driver samples them: how rows begin, then a hash that can cut any common beginning.
    parts = (sources.groupBy("lang").agg(F.max("kept").alias("kept")).agg(F.sum("kept")).first()[0] or 0) // TASK_TERMS + 1
    rows = rows.repartitionByRange(parts, "lang", F.slice("row", 1, 3), F.xxhash64("row")).sortWithinPartitions("lang", "row")
    shared = rows.mapInArrow(partial(_correct_by_tree, TREE_ROWS), "lang string, a int, b int, value long")
    single = shares.groupBy("lang", "number", "missing", "p").agg(F.count(F.lit(1)).alias("times"))
    other = sources.select("lang", F.col("number").alias("b"), F.col("missing").alias("other"))
    alone = single.join(other, "lang").filter("number != b").select(
        "lang", F.col("number").alias("a"), "b", (F.col("times") * (_apart(F.col("p"), F.col("other")) - _apart(F.col("missing"), F.col("other")))).alias("value")
    )
    both_ways = lambda df: df.unionByName(df.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    corrections = both_ways(shared.unionByName(alone)).groupBy("lang", "a", "b").agg(F.sum("value").alias("correction"))
    pairs = sources.select("lang", "source", F.col("number").alias("a"), "missing", "kept").join(other.join(sources.select("lang", F.col("number").alias("b"), F.col("source").alias("item")), ["lang", "b"]), "lang")
    value = F.col("kept") * _apart(F.col("missing"), F.col("other")) + F.coalesce("correction", F.lit(0))
    pairs = pairs.filter("a != b").join(corrections, ["lang", "a", "b"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))
    result = stages.write(pairs.withColumn("rank", ranked("item")).unionByName(telling))
    stages.drop_all(keep=(result,))
    return result


def run_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    return compare_sources(read_documents(spark, base_dir, "text", "lang", "source"))
