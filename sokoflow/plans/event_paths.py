"""Sequences of events that are frequent in orders with a failed payment, to see where payments break.

Paths grow by one event at a time. Behind the earliest place where an order contains a path, what is left of its
history is all that decides how the path can go on there. Orders with the same history, and later those with the
same rest, are counted together. A path that is too rare is dropped with all its continuations, which are rarer still.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.plans.materialize import materialize
from sokoflow.plans.replay import Replay, event_history, replay_tables

MIN_SHARE = 0.05
ARROW = " > "
SCHEMA = "path string, length int, failed_orders bigint, other_orders bigint, failed_share double"


def order_histories(r: Replay) -> DataFrame:
    """The events of every order that a checkout created, in order: (events, failed), one row an order."""
    new = r.universe.filter("is_new").select("order_id")
    named = F.concat_ws(":", "kind", F.coalesce("payment_status", F.lit("")))
    steps = event_history(r).join(new, "order_id", "left_semi").select("order_id", F.struct("step", named.alias("event"), "payment_status").alias("e"))
    return steps.groupBy("order_id").agg(F.sort_array(F.collect_list("e")).alias("steps")).select(
        F.col("steps.event").alias("events"), F.coalesce(F.element_at("steps", -1)["payment_status"] == "failed", F.lit(False)).alias("failed")
    )


def frequent_paths(histories: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Every path that at least ``min_share`` of the failed ``histories`` (events, failed) contain, other events between allowed."""
    counts = [F.sum(c).alias(c) for c in ("failed_orders", "other_orders")]
    one = F.col("failed").cast("long")
    rests = histories.select(F.array().cast("array<string>").alias("path"), F.col("events").alias("rest"), one.alias("failed_orders"), (1 - one).alias("other_orders"))
    rests = materialize(rests.groupBy("path", "rest").agg(*counts), "histories")
    failed = rests.agg(F.sum("failed_orders")).first()[0] or 0
    found = []
    while failed:
        longer = rests.withColumn("next", F.explode(F.array_distinct("rest")))
        after = F.expr("slice(rest, array_position(rest, next) + 1, size(rest))")
        longer = materialize(longer.select(F.array_append("path", F.col("next")).alias("path"), after.alias("rest"), "failed_orders", "other_orders").groupBy("path", "rest").agg(*counts), "longer_paths")
        frequent = materialize(longer.groupBy("path").agg(*counts).filter(F.col("failed_orders") / failed >= min_share), "frequent_paths")
        if frequent.isEmpty():
            break
        found.append(frequent)
        rests = longer.join(frequent.select("path"), "path", "left_semi")
    if not found:
        return histories.sparkSession.createDataFrame([], SCHEMA)
    share = F.col("failed_orders") / (F.col("failed_orders") + F.col("other_orders"))
    return reduce(DataFrame.unionByName, found).select(F.array_join("path", ARROW).alias("path"), F.size("path").alias("length"), "failed_orders", "other_orders", share.alias("failed_share"))


def run_order_event_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return frequent_paths(order_histories(replay_tables(spark, base_dir)))
