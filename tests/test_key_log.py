"""The keyed log of the streams: whole results at every length of history, and reads that stay level."""

import os
import tempfile

from pyspark.sql import functions as F

from sokoflow.streaming.key_log import KeyLog

SCHEMA = "n long, key string"


def batch(spark, number, keys=40, rows=200):
    """Made-up rows: every batch has other rows for the same kind of keys, and one without a key."""
    return spark.range(rows).select((F.lit(number * rows) + F.col("id")).cast("long").alias("n"), F.when(F.col("id") > 0, F.concat(F.lit("k"), (F.col("id") * 7 + number) % (keys * 50))).alias("key"))


def bytes_read(df):
    return sum(os.path.getsize(f.removeprefix("file:").removeprefix("//")) for f in df.inputFiles())


def test_lookups_find_all_rows_and_read_little(spark):
    log = KeyLog(spark, tempfile.mkdtemp(prefix="key-log-"), SCHEMA, fan=3, slice_rows=60)
    log.load(batch(spark, 1000))
    log.load(batch(spark, 2000))  # a second load changes nothing
    keys = spark.createDataFrame([("k70",), ("k77",), ("unknown",), (None,)], "key string")
    written, level = batch(spark, 1000), {}
    for number in range(28):
        log.append(batch(spark, number), number)
        if number == 13:
            log.append(batch(spark, number), number)  # a retried batch
        written = written.unionByName(batch(spark, number))
        found = log.lookup(keys, number)
        if number in (2, 8, 13, 27):
            assert sorted(r.n for r in found.collect()) == sorted(r.n for r in written.filter(F.col("key").isin("k70", "k77")).collect())
        level[number] = bytes_read(found)
        log.merge(number)
    assert log.appended().count() == 28 * 200
    assert level[27] < 2 * level[2]  # nine times the history
