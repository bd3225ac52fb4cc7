"""The lowest open interval at a point in time, against comparing all pairs."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sokoflow.plans.open_intervals import lowest_open

START = datetime(2025, 1, 1, tzinfo=timezone.utc)
POINTS, INTERVALS = "key string, point long, at timestamp", "key string, id long, value string, start timestamp, end timestamp"


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    moment = lambda: START + timedelta(microseconds=rng.choice([1, 1_000_000]) * rng.randrange(-5, 40))
    points = [(rng.choice(["a", "b", "c", None]), i, moment()) for i in range(150)]
    intervals = []
    for i in range(60):
        start, end = sorted((moment(), moment()))
        intervals.append((rng.choice(["a", "b", None]), rng.randrange(1000) * 60 + i, f"v{i}", rng.choice([start, start, None]), rng.choice([end, end, None])))
    want = {}
    for key, point, at in points:
        fits = [(i, v) for k, i, v, s, e in intervals if k is not None and k == key and (s is None or s <= at) and (e is None or at < e)]
        if fits:
            want[point] = min(fits)[1]
    p, i = spark.createDataFrame(points, POINTS), spark.createDataFrame(intervals, INTERVALS)
    assert {r.point: r.value for r in lowest_open(p, i).collect()} == want and want
    assert lowest_open(p.limit(0), i).count() == 0 and lowest_open(p, i.limit(0)).count() == 0


def test_one_key_may_hold_all_rows(spark):
    """With 100,000 points and intervals of one key, all pairs would be ten billion."""
    n = 100_000
    second = lambda c: F.timestamp_seconds(F.lit(1_700_000_000) + c)
    intervals = spark.range(n).select(
        F.lit("k").alias("key"), (n - F.col("id")).alias("id"), F.col("id").cast("string").alias("value"), second(F.col("id")).alias("start"), second(F.col("id") + 50).alias("end")
    )
    points = spark.range(n).select(F.lit("k").alias("key"), F.col("id").alias("point"), second(F.col("id")).alias("at"))
    wrong = lowest_open(points, intervals).filter(F.col("value") != F.col("point").cast("string"))  # the newest interval has the lowest id
    assert lowest_open(points, intervals).count() == n and wrong.count() == 0
