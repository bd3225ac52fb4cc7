"""Document fingerprints: the k smallest hashes of a text's word shingles.

Such a sketch estimates how alike two texts are, how much of one lies in the other, and how many
distinct shingles a text has. The sketch of a union is the k smallest values of the sketches of its
parts, so parts can be sketched apart and merged. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sokoflow.llm.documents import read_documents, words

SHINGLE_WORDS = 5
SIZE = 128  # values in a sketch; the standard error of a likeness is at most 0.5 / sqrt(SIZE)
HASHES = float(1 << 32)
BUCKET_DOCUMENTS = 2_000  # documents that are put in order together


def add_sketch(df: DataFrame, text: str, name: str, size: int = SIZE) -> DataFrame:
    """Add column ``name``: the sketch of column ``text``, an ascending array of 32-bit hashes.

    A text of fewer than five words is one shingle; a null text or one without words has an empty sketch.
    """
    w, h, h2, h4 = (f"__{name}_{part}" for part in ("words", "h", "h2", "h4"))
    rest = lambda column, start, less: F.slice(column, F.lit(start), F.greatest(F.size(h) - less, F.lit(0)))
    df = df.withColumn(w, words(F.col(text))).withColumn(h, F.transform(w, lambda x: F.xxhash64(x)))
    df = df.withColumn(h2, F.zip_with(rest(h, 1, 1), rest(h, 2, 1), lambda a, b: F.xxhash64(a, b)))
    df = df.withColumn(h4, F.zip_with(rest(h2, 1, 3), rest(h2, 3, 3), lambda a, b: F.xxhash64(a, b)))
    shingles = F.zip_with(rest(h4, 1, 4), rest(h, 5, 4), lambda a, b: F.shiftrightunsigned(F.xxhash64(a, b), 32))
    few = F.when(F.size(w) > 0, F.array(F.shiftrightunsigned(F.xxhash64(w), 32))).otherwise(F.array().cast("array<bigint>"))
    values = F.when(F.size(w) >= SHINGLE_WORDS, shingles).otherwise(few)
    return df.withColumn(name, F.slice(F.sort_array(F.array_distinct(values)), 1, size)).drop(w, h, h2, h4)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_sketches(df: DataFrame, key: str, sketch: str, size: int = SIZE) -> DataFrame:
    """One sketch per ``key`` from any number of parts; each task passes on at most ``size`` values of a key."""
    values = df.select(key, F.explode(sketch).alias("__value")).distinct()
    smallest = values.withColumn("__n", F.row_number().over(Window.partitionBy(key).orderBy("__value"))).filter(F.col("__n") <= size)
    return smallest.groupBy(key).agg(F.sort_array(F.collect_list("__value")).alias(sketch))


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """The number of distinct shingles: exact below ``size``, else from how densely the values lie."""
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) * HASHES / F.element_at(sketch, -1))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """The shared part of all distinct shingles of two texts, 0 to 1; 1 for two empty sketches."""
    both = merged(a, b, size)
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """The part of the first text's distinct shingles that the second has, 0 to 1; 1 when the first has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(sketch: Column) -> Column:
    """A sketch as text: its values in Base64, four bytes each."""
    return F.base64(F.unhex(F.array_join(F.transform(sketch, lambda v: F.lpad(F.hex(v), 8, "0")), "")))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``: the text of the next document in descending doc_id; the first one's after the last.

    Documents are put in order inside buckets of neighbouring ids, so that no task sees them all. Each
    bucket also gets the first document of the next bucket as a guest, which the last of its own is followed
    by. Equal ids are ordered by a hash of their text, null ids come last.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("n")).first()
    low, high = int(size.low or 0), int(size.high or 0)
    width = max(1, (high - low + 1) * BUCKET_DOCUMENTS // max(size.n, 1))
    docs = docs.withColumn("place", F.coalesce("doc_id", F.lit(low - 1))).withColumn("tie", F.xxhash64("text"))
    docs = docs.withColumn("bucket", F.floor((F.col("place") - low) / width).cast("long"))
    # Only ids and hashes are compared to find each bucket's first document; its text is looked up after.
    first = docs.groupBy("bucket").agg(F.max(F.struct("place", "tie")).alias("head"))
    downwards = Window.orderBy(F.desc("bucket"))
    heads = first.select("bucket", F.coalesce(F.lead("head").over(downwards), F.first("head").over(downwards)).alias("next"))
    guests = docs.drop("bucket").join(heads.select("bucket", "next.*"), ["place", "tie"]).dropDuplicates(["bucket"]).withColumn("guest", F.lit(True))
    within = Window.partitionBy("bucket").orderBy("guest", F.desc("place"), F.desc("tie"))
    rows = docs.withColumn("guest", F.lit(False)).unionByName(guests)
    return rows.withColumn("next_text", F.lead("text").over(within)).filter(~F.col("guest")).select("doc_id", "text", "next_text")


def fingerprints_of_edits(docs: DataFrame) -> DataFrame:
    """Compare each document with an edit of itself and with the next document, by their sketches alone.

    The edit replaces the last half of the characters by the beginning of the next document's text.
    Rows (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next), one
    for each row of ``docs``; null texts count as empty.
    """
    df = with_next_text(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    df = df.select("doc_id", "text", "next_text", edited.alias("edited"))
    for text, name in (("text", "own"), ("edited", "changed"), ("next_text", "next")):
        df = add_sketch(df, text, name)
    return df.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"), resemblance(F.col("own"), F.col("next")).alias("near_next"),
    )


def run_document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    return fingerprints_of_edits(read_documents(spark, base_dir))
