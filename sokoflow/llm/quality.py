"""Line-first cleaning of web text.

Rules judge one line at a time: too many signs or exclamations, menu entries and link bars, capitals
throughout, the same word five times running, legal and site boilerplate, and lines that repeat an earlier one. Failing lines are
removed, and a text that loses too much of itself is rejected as a whole.

Everything here is a column expression, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.llm.documents import read_documents, words

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_KEPT_SHARE = 0.5  # of the characters of all lines
BOILERPLATE = (
    "(?i)all rights reserved|licensed under|terms of (?:use|service)|privacy policy|cookie (?:policy|settings)"
    "|enable javascript|subscribe to our|click here|skip to (?:main )?content"
)


def good_lines(lines: Column) -> Column:
    """The lines of an array that break no rule. Lines without a word break none."""
    measured = F.transform(lines, lambda x: F.struct(
        x.alias("line"), F.regexp_count(x, F.lit(r"[^ \t-\r]+")).alias("words"),
        F.regexp_count(x, F.lit(SYMBOLS)).alias("signs"), F.regexp_count(x, F.lit("[!?]")).alias("shouts"),
    ))

    def good(m: Column) -> Column:
        line = m["line"]
        menu_entry = (m["words"] < 4) & ~line.rlike(r"""[.!?:;,…"'”»)\]]\s*$""")
        capitals = (m["words"] >= 5) & ~line.rlike("[a-z]") & (F.upper(line) == line) & (F.lower(line) != line)
        stutter = line.rlike(r"(?:^|\s)(\S++)(?:\s+\1){4}(?:\s|$)")
        noisy = (m["signs"] * 4 > m["words"]) | (m["shouts"] * 2 > m["words"])
        return (m["words"] == 0) | ~(noisy | menu_entry | capitals | stutter | line.rlike(BOILERPLATE))

    return F.transform(F.filter(measured, good), lambda m: m["line"])


def _shifted(values: Column, by: int) -> tuple[Column, Column]:
    """The values that have another one ``by`` places on, and those others."""
    n = F.greatest(F.size(values) - by, F.lit(0))
    return F.slice(values, F.lit(1), n), F.slice(values, F.lit(by + 1), n)


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the words of ``__words`` inside windows that occur twice or more."""
    df = df.withColumn("__h", F.transform("__words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):  # windows of 2, 4 and then 8 words
        df = df.withColumn("__h", F.zip_with(*_shifted(F.col("__h"), step), lambda a, b: F.xxhash64(a, b)))
    # Sorted by hash, equal windows are neighbours; each keeps its position.
    repeats = F.size(F.array_distinct("__h")) < F.size("__h")
    marked = F.when(repeats, F.array_sort(F.transform("__h", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    df = df.withColumn("__s", marked)
    matches = F.zip_with(*_shifted(F.col("__s"), 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    at = F.array_sort(F.array_distinct(F.flatten(F.filter(matches, lambda m: m.isNotNull()))))
    df = df.withColumn("__at", F.coalesce(at, F.array().cast("array<int>")))
    steps = F.zip_with(*_shifted(F.col("__at"), 1), lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS)))
    covered = F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)
    return df.withColumn("n_repeat_words", F.when(F.size("__at") > 0, covered + WINDOW_WORDS).otherwise(F.lit(0).cast("long")))


def clean_lines(docs: DataFrame) -> DataFrame:
    """Judge and clean each row of ``docs`` (doc_id, text).

    Adds to doc_id: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (under 20
    words, or more than 30% of them repeated), kept and clean_text, the text without its bad lines.
    Null and empty texts have no words and fail. Repeated rows are judged alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.select("doc_id", text.alias("__text"), words(F.col("text")).alias("__words"), F.split(text, "\n").alias("__lines"))
    df = _with_repeated_words(df)
    df = df.withColumn("__full", F.filter("__lines", lambda x: x.rlike(r"[^ \t-\r]")))
    df = df.withColumn("__distinct", F.array_distinct("__full"))
    df = df.withColumn("__good", good_lines(F.col("__distinct")))
    size = lambda lines: F.length(F.array_join(lines, ""))
    n_words = F.size("__words").cast("long")
    df = df.select(
        "doc_id",
        n_words.alias("n_words"),
        (F.length("__text") - F.regexp_count("__text", F.lit(r"[ \t-\r]"))).cast("long").alias("word_chars"),
        F.regexp_count("__text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("__full") - F.size("__distinct")).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        ((n_words < MIN_WORDS) | (F.col("n_repeat_words") * 100 > n_words * MAX_REPEATED_PERCENT)).alias("base_failed"),
        (size("__good") >= size("__full") * MIN_KEPT_SHARE).alias("__enough"),
        F.array_join("__good", "\n").alias("clean_text"),
    )
    return df.withColumn("kept", ~F.col("base_failed") & F.col("__enough")).drop("__enough")


def run_line_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_lines(read_documents(spark, base_dir)).drop("clean_text")
