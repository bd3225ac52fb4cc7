"""Callbacks that report a payment, checked against what the shop knows: anyone can send one, and the shop believes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.functions import jsonx as J
from sokoflow.functions.phones import canonical_phone
from sokoflow.operators.checkout import accepted_checkouts
from sokoflow.operators.payments import PARSED_BODY, classify_callbacks, classify_replies, is_synthetic, receipt_reuse
from sokoflow.sources.tables import read_tables

CHECKS = ["known_order", "requested", "amount_matches", "phone_matches", "receipt_unique"]


def known_orders(orders: DataFrame, checkouts: DataFrame, replies: DataFrame) -> DataFrame:
    """Stored and accepted orders: (order_id, billed, order_phone, requested), the lowest id where one order_id is stored twice.

    ``requested`` tells whether the gateway ever accepted to ask the customer for the payment.
    """
    reference = F.col("payment_reference")
    stored = orders.select("order_id", "id", F.col("total_amount").alias("billed"), F.col("customer_phone").alias("phone"), F.coalesce((reference != "") & ~is_synthetic(reference), F.lit(False)).alias("has_reference"))
    new = accepted_checkouts(checkouts, orders).select(
        F.col("external_reference").alias("order_id"), F.lit(0).cast("bigint").alias("id"), F.col("amount_value").alias("billed"), F.col("phone_number").alias("phone"), F.lit(False).alias("has_reference")
    )
    one = stored.unionByName(new).groupBy("order_id").agg(F.min_by(F.struct("billed", "phone", "has_reference"), "id").alias("o"))
    asked = classify_replies(replies).filter("verdict = 'accepted'").select("order_id").distinct().withColumn("asked", F.lit(True))
    return one.join(asked, "order_id", "left").select(
        "order_id", "o.billed", canonical_phone(F.col("o.phone")).alias("order_phone"), (F.col("o.has_reference") | F.col("asked").isNotNull()).alias("requested")
    )


def callback_trust_audit(orders: DataFrame, checkouts: DataFrame, replies: DataFrame, polls: DataFrame, callbacks: DataFrame) -> DataFrame:
    """One row per callback that reports a payment, with the outcome of every check; null where a check can't be made."""
    amount = J.member(F.col(PARSED_BODY), "Amount")
    paid = F.round(F.try_variant_get(amount, "$", "decimal(38,18)"), 2)
    claims = classify_callbacks(callbacks, F.when(J.is_number(amount), F.struct(paid.alias("amount"))).alias("paid"), canonical_phone(J.string_member(F.col(PARSED_BODY), "Phone")).alias("phone")).filter("class = 'success'")
    claims = claims.select("seq", F.col("external_reference").alias("order_id"), "paid", "phone", F.when(~F.col("receipt").isin("", "N/A"), F.col("receipt")).alias("receipt"))
    known = known_orders(orders, checkouts, replies).withColumn("known", F.lit(True))
    reused = receipt_reuse(orders, callbacks, polls).select("receipt", F.lit(True).alias("reused"))
    checked = claims.join(known, "order_id", "left").join(reused, "receipt", "left").select(
        "seq", "order_id", F.col("known").isNotNull().alias("known_order"), "requested",
        # A number too large to hold is a wrong amount, not a missing one.
        F.when(F.col("paid").isNotNull() & F.col("billed").isNotNull(), F.coalesce(F.col("paid.amount") == F.col("billed"), F.lit(False))).alias("amount_matches"),
        (F.col("phone") == F.col("order_phone")).alias("phone_matches"),
        F.when(F.col("receipt").isNotNull(), F.col("reused").isNull()).alias("receipt_unique"),
    )
    return checked.withColumn("suspicious", ~F.least(*(F.coalesce(F.col(c), F.lit(True)) for c in CHECKS)))


def run_callback_trust_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return callback_trust_audit(*read_tables(spark, base_dir, "shop_orders", "checkouts", "gateway_replies", "payment_polls", "payment_callbacks"))
