"""When products ran out: checkout sells on without reducing stock, so this is worked out afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sokoflow.functions import jsonx as J
from sokoflow.operators.baskets import _elements, _integer_id
from sokoflow.operators.catalogue import apply_commands, classify_commands
from sokoflow.operators.checkout import accepted_checkouts
from sokoflow.plans.latest import ALWAYS, micros, with_latest
from sokoflow.plans.materialize import materialize
from sokoflow.sources.tables import read_tables

SLICE = 3600 * 1_000_000  # stock and units are added up by the hour first


def stock_settings(products: DataFrame, changes: DataFrame) -> DataFrame:
    """When the stock of each product was set: (product_id, at, tie, setting); a delete leaves a setting without stock."""
    _, outcomes = apply_commands(products, changes)
    quantities = classify_commands(changes).select("seq", "ts", "quantity_value")
    applied = outcomes.filter(F.col("outcome") == "applied").select("seq", "op", "id").join(quantities, "seq")
    stock = F.when(F.col("op") != "delete", F.col("quantity_value"))
    stored = products.select(F.col("id").alias("product_id"), F.lit(ALWAYS).alias("at"), F.lit(ALWAYS).alias("tie"), F.col("quantity").alias("stock"))
    settings = stored.unionByName(applied.select(F.col("id").alias("product_id"), micros(F.col("ts")).alias("at"), F.col("seq").alias("tie"), stock.alias("stock")))
    return settings.select("product_id", "at", "tie", F.struct(F.col("at").alias("since"), F.col("tie").alias("set_by"), "stock").alias("setting"))


def _quantity(element: Column) -> Column:
    """The quantity of a basket line if it is an integer above 0, else null."""
    q = J.member(element, "quantity")
    n = F.when(F.schema_of_variant(q) == "BIGINT", F.try_variant_get(q, "$", "bigint"))
    return F.when(n > 0, n)


def units_taken(accepted: DataFrame) -> DataFrame:
    """Units of each product in each accepted checkout: (order_id, ts, seq, product_id, units)."""
    lines = accepted.select(F.col("external_reference").alias("order_id"), "ts", "seq", F.explode(_elements(F.col("items"))).alias("line"))
    lines = lines.select("order_id", "ts", "seq", _integer_id(F.col("line")).alias("product_id"), _quantity(F.col("line")).alias("units"))
    return lines.filter("product_id is not null and units is not null").groupBy("order_id", "ts", "seq", "product_id").agg(F.sum("units").alias("units"))


def stock_run_out(taken: DataFrame, settings: DataFrame) -> DataFrame:
    """For every setting of a product's stock that ran out, the order with which it did.

    A running total over all orders of a product would be one task for a product in every basket. Units are added
    up by the hour first. Totals then run over hours, and over single orders only within the hour that runs out.
    """
    found = with_latest(taken.withColumn("at", micros(F.col("ts"))), materialize(settings, "stock_settings"), "product_id", "setting", SLICE)
    period = ["product_id", "setting"]
    held = materialize(found.filter("setting.stock is not null").withColumn("hour", F.floor(F.col("at") / SLICE)), "taken_in_period")
    hourly = held.groupBy(*period, "hour").agg(F.sum("units").alias("in_hour"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    opening = hourly.withColumn("before_hour", F.coalesce(F.sum("in_hour").over(earlier(Window.partitionBy(*period).orderBy("hour"))), F.lit(0)))
    stock = F.greatest(F.col("setting.stock"), F.lit(0))
    crossed = opening.filter((F.col("before_hour") <= stock) & (F.col("before_hour") + F.col("in_hour") > stock)).drop("in_hour")
    before = F.col("before_hour") + F.coalesce(F.sum("units").over(earlier(Window.partitionBy(*period).orderBy("at", "seq"))), F.lit(0))
    orders = held.join(crossed, [*period, "hour"]).withColumn("taken_before", before)
    return orders.filter((F.col("taken_before") <= stock) & (F.col("taken_before") + F.col("units") > stock)).select(
        "product_id", "order_id", "ts", F.col("setting.stock").alias("stock"), "taken_before", "units"
    )


def run_stock_run_out(spark: SparkSession, base_dir: str) -> DataFrame:
    checkouts, orders, products, changes = read_tables(spark, base_dir, "checkouts", "shop_orders", "products", "product_changes")
    return stock_run_out(units_taken(accepted_checkouts(checkouts, orders)), stock_settings(products, changes))
