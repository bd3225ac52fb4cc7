"""Distributed global numbering of rows in a sort order.

A window with ``orderBy`` and no ``partitionBy`` pulls every row into one task. Instead the rows
are range-sorted across partitions, each row takes ``monotonically_increasing_id`` (partition index
in the high bits, position in the low bits), the sorted rows are written to the shared folder so both
passes see the same partitions, and a per-partition row count (one row per partition, so its size is bounded by
the partition count) gives each partition's starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sokoflow.plans.materialize import materialize

_PART_BITS = 33  # monotonically_increasing_id keeps the row's position in the low 33 bits


def max_or_zero(df: DataFrame, column: str) -> int:
    """The largest value of an integer column (0 for an empty table), read as one number."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def number_rows(df: DataFrame, order: list[Column], name: str = "position", start: int = 1) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in the order given (order must be total)."""
    mid = "__mid"
    sorted_ids = materialize(df.orderBy(*order).withColumn(mid, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(mid), _PART_BITS)
    counts = sorted_ids.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    within = F.col(mid) - F.shiftleft(F.shiftright(F.col(mid), _PART_BITS), _PART_BITS)
    return (
        sorted_ids.withColumn("__part", part)
        .join(F.broadcast(offsets), "__part")
        .withColumn(name, F.col("__off") + within + F.lit(start))
        .drop(mid, "__part", "__off")
    )


def running_max_before(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` over all rows strictly earlier in ``order`` (null for the first).

    Rows are range-sorted and written to the shared folder; each partition computes its local running maximum, and
    the maxima of all earlier partitions (one row per partition) are broadcast and folded in.
    """
    mid = "__mid"
    ranged = materialize(df.orderBy(*order).withColumn(mid, F.monotonically_increasing_id()).withColumn(
        "__part", F.shiftright(F.col(mid), _PART_BITS)
    ))
    per_part = ranged.groupBy("__part").agg(F.max(value).alias("__pmax"))
    earlier = per_part.select(
        "__part", F.max("__pmax").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)).alias("__prev")
    )
    local = Window.partitionBy("__part").orderBy(mid).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("__local", F.max(value).over(local))
        .join(F.broadcast(earlier), "__part")
        .withColumn(name, F.greatest("__local", "__prev"))
        .drop(mid, "__part", "__local", "__prev")
    )
