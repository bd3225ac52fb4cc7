"""Customer jobs: a customer is a canonical phone number, or a cluster of orders linked by phone or address.

Orders store the phone as typed, so one customer appears under several spellings; the canonical
form merges them. Address matching uses the cleaned delivery address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.functions.paths import percent_decode, segment_after, without_query
from sokoflow.functions.phones import canonical_phone
from sokoflow.functions.text import clean_address
from sokoflow.operators.checkout import accepted_checkouts
from sokoflow.plans.components import connected_components
from sokoflow.sources.tables import read_table


def delivery_address_clean(orders: DataFrame) -> DataFrame:
    address, directions = clean_address(F.col("delivery_address"))
    return orders.select("id", address.alias("clean_address"), directions.alias("directions"))


def customer_order_summary(orders: DataFrame) -> DataFrame:
    paid = F.col("payment_status") == "success"
    return orders.groupBy(canonical_phone(F.col("customer_phone")).alias("canonical_phone")).agg(
        F.count_distinct("customer_phone").alias("spellings"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(paid).alias("paid_orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_amount_sum"),
        F.coalesce(F.sum(F.when(paid, F.col("total_amount"))), F.lit(0)).cast("decimal(20,2)").alias("paid_amount_sum"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )


def customer_clusters(orders: DataFrame) -> DataFrame:
    """Orders linked by equal canonical phone or equal non-empty cleaned address, transitively."""
    address, _ = clean_address(F.col("delivery_address"))
    keyed = orders.select("order_id", canonical_phone(F.col("customer_phone")).alias("phone"), address.alias("addr"))
    node = F.concat(F.lit("o:"), F.col("order_id"))
    edges = keyed.filter(F.col("phone").isNotNull()).select(node.alias("src"), F.concat(F.lit("p:"), F.col("phone")).alias("dst")).unionByName(
        keyed.filter(F.col("addr").isNotNull() & (F.col("addr") != "")).select(node.alias("src"), F.concat(F.lit("a:"), F.col("addr")).alias("dst"))
    )
    comp = connected_components(edges).filter(F.col("node").startswith("o:")).select(
        F.expr("substring(node, 3)").alias("order_id"), "component"
    )
    all_orders = orders.select("order_id").join(comp, "order_id", "left").withColumn(
        "component", F.coalesce(F.col("component"), F.concat(F.lit("o:"), F.col("order_id")))
    )
    sizes = all_orders.groupBy("component").agg(F.min("order_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return all_orders.join(sizes, "component").select("order_id", "cluster_id", "cluster_size")


def repeat_purchase_cohorts(orders: DataFrame, accepted: DataFrame) -> DataFrame:
    """Customers per first-order week still ordering ``weeks_after`` weeks later."""
    rows = orders.select("customer_phone", "created_at").unionByName(
        accepted.select(F.col("phone_number").alias("customer_phone"), F.col("ts").alias("created_at"))
    )
    weekly = rows.select(
        canonical_phone(F.col("customer_phone")).alias("customer"), F.to_date(F.date_trunc("week", "created_at")).alias("week")
    ).filter(F.col("customer").isNotNull() & F.col("week").isNotNull()).distinct()
    cohort = weekly.groupBy("customer").agg(F.min("week").alias("cohort_week"))
    return weekly.join(cohort, "customer").groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after")
    ).agg(F.count(F.lit(1)).alias("customers"))


def order_lookup(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Order ids requested by ``GET /api/orders/{id}`` with request counts and the order, or a miss."""
    seg = segment_after(without_query(F.col("path")), "/api/orders/")
    asked = (
        requests.filter(F.col("method") == "GET").select("seq", "ts", "client", "path").distinct()
        .select(percent_decode(seg).alias("order_id"))
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("request_count"))
    )
    found = orders.select("order_id", "customer_phone", "payment_status", "order_status", "total_amount", F.lit(True).alias("found"))
    return asked.join(found, "order_id", "left").select(
        "order_id", "request_count", F.coalesce("found", F.lit(False)).alias("found"),
        "customer_phone", "payment_status", "order_status", "total_amount",
    )


# ---------------------------------------------------------------- jobs over a table folder


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_orders")


def run_delivery_address_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_address_clean(_orders(spark, base_dir))


def run_customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_order_summary(_orders(spark, base_dir))


def run_customer_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_clusters(_orders(spark, base_dir))


def run_repeat_purchase_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = _orders(spark, base_dir)
    return repeat_purchase_cohorts(orders, accepted_checkouts(read_table(spark, base_dir, "checkouts"), orders))


def run_order_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_lookup(read_table(spark, base_dir, "api_requests"), _orders(spark, base_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _summary_sql() -> str:
    from sokoflow.operators.checkout import canonical_phone_sql

    return f"""
SELECT {canonical_phone_sql("customer_phone")} AS canonical_phone, count(DISTINCT customer_phone) AS spellings,
       count(*) AS orders, count(*) FILTER (WHERE payment_status = 'success') AS paid_orders,
       sum(total_amount)::DECIMAL(20,2) AS total_amount_sum,
       coalesce(sum(total_amount) FILTER (WHERE payment_status = 'success'), 0)::DECIMAL(20,2) AS paid_amount_sum,
       min(created_at) AS first_order_at, max(created_at) AS last_order_at
FROM shop_orders GROUP BY 1
"""


CUSTOMER_ORDER_SUMMARY_SQL = _summary_sql()


def _cohorts_sql() -> str:
    from sokoflow.operators.checkout import CHECKOUT_DECISIONS_CTE, canonical_phone_sql

    return f"""
WITH {CHECKOUT_DECISIONS_CTE},
rows AS (
  SELECT customer_phone AS phone, created_at FROM shop_orders
  UNION ALL SELECT phone_number, ts FROM decisions WHERE accepted
),
weekly AS (
  SELECT DISTINCT {canonical_phone_sql("phone")} AS customer, CAST(date_trunc('week', created_at) AS DATE) AS week
  FROM rows WHERE created_at IS NOT NULL
),
k AS (SELECT * FROM weekly WHERE customer IS NOT NULL),
firsts AS (SELECT customer, min(week) AS cohort_week FROM k GROUP BY customer)
SELECT f.cohort_week, CAST((k.week - f.cohort_week) / 7 AS INTEGER) AS weeks_after, count(*) AS customers
FROM k JOIN firsts f USING (customer) GROUP BY 1, 2
"""


REPEAT_PURCHASE_COHORTS_SQL = _cohorts_sql()


def _order_lookup_sql() -> str:
    from sokoflow.operators.notifications import decode_sql

    return f"""
WITH d AS (SELECT DISTINCT * FROM api_requests WHERE method = 'GET'),
s AS (SELECT nullif(regexp_extract(regexp_extract(path, '^[^?]*', 0), '^/api/orders/([^/]+)$', 1), '') AS seg FROM d),
ids AS (SELECT {decode_sql("seg")} AS order_id FROM s WHERE seg IS NOT NULL),
asked AS (SELECT order_id, count(*) AS request_count FROM ids WHERE order_id IS NOT NULL GROUP BY 1)
SELECT a.order_id, a.request_count, o.order_id IS NOT NULL AS found, o.customer_phone, o.payment_status, o.order_status, o.total_amount
FROM asked a LEFT JOIN shop_orders o USING (order_id)
"""


ORDER_LOOKUP_SQL = _order_lookup_sql()
