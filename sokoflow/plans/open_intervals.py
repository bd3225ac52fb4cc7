"""Which of many overlapping intervals is open at a point in time, the lowest id winning, without comparing all pairs.

Time is halved again and again, which gives a tree of time slices. An interval is the union of a few slices, at
most two of each length. Every slice keeps only the lowest id of the intervals that it is part of. A point in
time lies in one slice of each length, so it has to look at one id for each. Work grows with points plus
intervals, also if all of them share one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _slices_of_interval(start: Column, end: Column, levels: int) -> Column:
    """The slices that make up [start, end), numbered as in a heap: 1 is all time, 2 and 3 its halves."""
    found = []
    for level in range(levels + 1):
        a = F.shiftright(start + F.lit((1 << levels) + (1 << level) - 1), level)
        b = F.shiftright(end + F.lit(1 << levels), level)
        found += [F.when((a < b) & (a % 2 == 1), a), F.when((a < b) & (b % 2 == 1), b - 1)]
    return F.array_compact(F.array(*found))


def _slices_of_point(at: Column, levels: int) -> Column:
    return F.array(*(F.shiftright(at + F.lit(1 << levels), level) for level in range(levels + 1)))


def lowest_open(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each of ``points`` (key, point, at), the interval of its key that is open at ``at`` and has the lowest id.

    ``intervals`` has (key, id, value, start, end): from ``start`` on and before ``end``; null leaves a side open.
    Returns (point, value) for the points with an open interval. ``point`` tells points apart; null keys match nothing.
    """
    times = points.agg(F.min(F.unix_micros("at")), F.max(F.unix_micros("at"))).first()
    if times[0] is None:
        return points.join(intervals, "key").select("point", "value")
    levels = max(1, (times[1] - times[0] + 1).bit_length())
    since = lambda c: F.unix_micros(c) - F.lit(times[0])
    inside = lambda c, missing: F.when(F.col(c).isNull(), missing).otherwise(F.least(F.greatest(since(c), F.lit(0)), F.lit(1 << levels)))
    lowest = (
        intervals.select("key", F.struct("id", "value").alias("of"), F.explode(_slices_of_interval(inside("start", 0), inside("end", 1 << levels), levels)).alias("slice"))
        .groupBy("key", "slice").agg(F.min("of").alias("of"))
    )
    asked = points.select("key", "point", F.explode(_slices_of_point(since("at"), levels)).alias("slice"))
    # Both sides hold many slices for each row they come from, which Spark's size estimate misses: never broadcast them.
    return asked.join(lowest.hint("merge"), ["key", "slice"]).groupBy("point").agg(F.min("of").alias("of")).select("point", "of.value")
