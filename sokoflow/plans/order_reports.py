"""Reports over orders as they stand after the replay: what to pack for each delivery day, and what paid orders earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.functions import jsonx as J
from sokoflow.functions.phones import canonical_phone
from sokoflow.functions.text import clean_address, normalise_title
from sokoflow.operators.baskets import PRICE_SLICE, _elements, _integer_id
from sokoflow.operators.catalogue import apply_commands
from sokoflow.plans.latest import ALWAYS, micros, with_latest
from sokoflow.plans.materialize import materialize
from sokoflow.plans.replay import ShopFeeds, build_replay, final_orders, next_orders_snapshot
from sokoflow.plans.snapshots import write_snapshot
from sokoflow.session import new_output_dir
from sokoflow.sources.tables import read_tables

NO_CATEGORY = "none"


def replayed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """All orders, stored and new, with every stored column and their state after all events."""
    feeds = ShopFeeds.read(spark, base_dir)
    r = build_replay(feeds)
    return materialize(next_orders_snapshot(final_orders(r), feeds.orders, r.new_orders), "replayed_orders")


def _integer_quantity(element: Column) -> Column:
    q = J.member(element, "quantity")
    return F.when(F.schema_of_variant(q) == "BIGINT", F.try_variant_get(q, "$", "bigint"))


# ---------------------------------------------------------------- deliveries


def delivery_list(orders: DataFrame) -> DataFrame:
    """The orders to deliver, one row each, also those whose basket names no product."""
    address, directions = clean_address(F.col("delivery_address"))
    return orders.filter("estimated_delivery is not null").select(
        F.to_date("estimated_delivery").alias("day"), "order_id", "customer_name",
        F.coalesce(canonical_phone(F.col("customer_phone")), F.col("customer_phone")).alias("customer_phone"),
        address.alias("clean_address"), directions.alias("directions"), "payment_status",
    )


def delivery_plan(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per delivery day and product: how many units to pack, for how many orders, and how many are not paid for.

    ``catalogue`` gives the titles; a product it lacks has a null title. Lines are added up per order first.
    """
    due = orders.filter("estimated_delivery is not null").select(
        F.to_date("estimated_delivery").alias("day"), "order_id", F.col("payment_status").eqNullSafe("success").alias("paid"), F.explode(_elements(F.col("items"))).alias("line")
    )
    lines = due.select("day", "order_id", "paid", _integer_id(F.col("line")).alias("product_id"), _integer_quantity(F.col("line")).alias("units"))
    packed = lines.filter("product_id is not null and units is not null").groupBy("day", "product_id", "order_id", "paid").agg(F.sum("units").alias("units"))
    plan = packed.groupBy("day", "product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum(F.when(F.col("paid"), 0).otherwise(F.col("units"))).alias("unpaid_units")
    )
    titles = catalogue.select(F.col("id").alias("product_id"), "title")
    return plan.join(titles, "product_id", "left").select("day", "product_id", "title", "orders", "units", "unpaid_units")


def run_delivery_plan(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the list of orders to deliver and the packing plan; return the plan."""
    out = out_dir or new_output_dir(spark, "delivery_plan")
    orders = replayed_orders(spark, base_dir)
    write_snapshot(delivery_list(orders), out, "delivery_list")
    return spark.read.parquet(write_snapshot(delivery_plan(orders, apply_commands(*read_tables(spark, base_dir, "products", "product_changes"))[0]), out, "delivery_plan"))


# ---------------------------------------------------------------- sales


def category_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """When each product took which category: (product_id, at, tie, listed); a deleted product has a null one."""
    _, outcomes = apply_commands(products, changes)
    applied = outcomes.filter("outcome = 'applied'").select("seq", "op", "id").join(changes.select("seq", "ts", "type").distinct(), "seq")
    listed = F.struct(F.when(F.col("op") != "delete", F.col("type")).alias("type"))
    stored = products.select(F.col("id").alias("product_id"), F.lit(ALWAYS).alias("at"), F.lit(ALWAYS).alias("tie"), F.struct("type").alias("listed"))
    return stored.unionByName(applied.select(F.col("id").alias("product_id"), micros(F.col("ts")).alias("at"), F.col("seq").alias("tie"), listed.alias("listed")))


def sales_report(orders: DataFrame, products: DataFrame, changes: DataFrame) -> DataFrame:
    """What paid ``orders`` earned: by week and category, by week, and in all.

    A line counts under the category its product had when it was ordered. An order counts once in every
    row it is part of, so the rows of a week's categories can add up to more orders than the week has.
    """
    paid = orders.filter("payment_status = 'success'").select("order_id", "created_at", F.explode(_elements(F.col("items"))).alias("line"))
    price = J.member(F.col("line"), "price")
    lines = paid.select(
        "order_id", micros(F.col("created_at")).alias("at"), F.to_date(F.date_trunc("week", "created_at")).alias("week"),
        _integer_id(F.col("line")).alias("product_id"), _integer_quantity(F.col("line")).alias("units"),
        F.when(J.is_number(price), F.round(F.try_variant_get(price, "$", "decimal(38,18)"), 2).cast("decimal(22,2)")).alias("price"),
    ).filter("product_id is not null and units is not null and price is not null")
    # Several steps read the lines; written once, baskets are parsed once.
    found = with_latest(materialize(lines, "paid_lines"), materialize(category_changes(products, changes), "category_changes"), "product_id", "listed", PRICE_SLICE)
    # Names are normalised after lines are added up, so only a few of them go through Unicode folding.
    per_order = found.groupBy("order_id", "week", F.col("listed.type").alias("type")).agg(
        F.sum("units").alias("units"), F.sum(F.col("units") * F.col("price")).alias("revenue")
    )
    name = normalise_title(F.col("type"))
    named = per_order.withColumn("category", F.when(name != "", name).otherwise(NO_CATEGORY))
    level = lambda label, week, category: F.struct(F.lit(label).alias("level"), week.cast("date").alias("week"), category.cast("string").alias("category"))
    nothing = F.lit(None)
    levels = F.array(level("category", F.col("week"), F.col("category")), level("week", F.col("week"), nothing), level("all", nothing, nothing))
    spread = named.select("order_id", "units", "revenue", F.explode(levels).alias("of")).groupBy("of", "order_id").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    return spread.groupBy("of").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")
    ).select("of.*", "orders", "units", "revenue")


def run_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_report(replayed_orders(spark, base_dir), *read_tables(spark, base_dir, "products", "product_changes"))
