"""Finding, for each event, the latest change of its key at or before it.

A window per key would put all events of a busy key in one task. Time is cut into slices instead:
each (key, slice) is ordered on its own, and only the value that holds when a slice opens is carried
along the key's slices, of which there are as many as time spans hold events or changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALWAYS = -(2**62)  # time of a change that holds from the start


def with_latest(events: DataFrame, changes: DataFrame, key: str, value: str, slice_length: int) -> DataFrame:
    """``events`` with column ``value`` of the latest row of ``changes`` with the same key at or before them.

    Both carry ``key`` and a whole number ``at``; changes also have ``tie``, which orders those with equal
    ``at``, and ``value``, which must not be null. Events without such a change, or without a key, get null.
    """
    time_slice = F.floor(F.col("at") / F.lit(slice_length)).alias("__slice")
    place = F.struct("at", "tie")
    keyed = events.filter(F.col(key).isNotNull())
    c = changes.filter(F.col(key).isNotNull()).select(key, time_slice, "at", "tie", value)

    nothing = F.lit(None).cast(changes.schema[value].dataType)
    closing = c.groupBy(key, "__slice").agg(F.max_by(value, place).alias("__closing"), F.lit(False).alias("__asked"))
    asked = keyed.select(key, time_slice).distinct().select(key, "__slice", nothing.alias("__closing"), F.lit(True).alias("__asked"))
    slices = closing.unionByName(asked).groupBy(key, "__slice").agg(
        F.first("__closing", ignorenulls=True).alias("__closing"), F.bool_or("__asked").alias("__asked")
    )
    earlier = Window.partitionBy(key).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    opening = slices.withColumn(value, F.last("__closing", ignorenulls=True).over(earlier)).filter(
        F.col("__asked") & F.col(value).isNotNull()
    ).select(key, "__slice", F.lit(ALWAYS).alias("at"), F.lit(ALWAYS).alias("tie"), value)

    row = F.struct(*[F.col(n) for n in events.columns])
    no_row = F.lit(None).cast(events.schema)
    rows = keyed.select(key, time_slice, "at", F.lit(None).cast("bigint").alias("tie"), nothing.alias(value), row.alias("__row")).unionByName(
        c.unionByName(opening).withColumn("__row", no_row)
    )
    upto = Window.partitionBy(key, "__slice").orderBy(F.col("at"), F.col("__row").isNotNull(), F.col("tie")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    found = rows.withColumn(value, F.last(value, ignorenulls=True).over(upto)).filter(F.col("__row").isNotNull()).select("__row.*", value)
    return found.unionByName(events.filter(F.col(key).isNull()).withColumn(value, nothing))


def micros(ts: Column) -> Column:
    """Microseconds since 1970; a missing time comes before all others."""
    return F.coalesce(F.unix_micros(ts), F.lit(ALWAYS))
