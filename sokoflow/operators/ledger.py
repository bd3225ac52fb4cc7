"""Payments received by webhook against the amounts billed, to find underpaid, overpaid and twice-paid orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.functions import jsonx as J
from sokoflow.operators.checkout import CHECKOUT_DECISIONS_CTE, accepted_checkouts
from sokoflow.operators.payments import PARSED_BODY, classify_callbacks
from sokoflow.sources.tables import read_tables


def received_payments(callbacks: DataFrame) -> DataFrame:
    """One row per payment (order_id, amount): deliveries of an order with one receipt, or else one body, are one payment.

    The amount is that of the earliest delivery, and null if that names no number.
    """
    amount = J.member(F.col(PARSED_BODY), "Amount")
    number = F.when(J.is_number(amount), F.round(F.try_variant_get(amount, "$", "decimal(38,18)"), 2).cast("decimal(20,2)"))
    ok = classify_callbacks(callbacks, number.alias("amount"), "body").filter(F.col("class") == "success")
    receipt = F.when(F.col("receipt") != "", F.col("receipt"))
    return (
        ok.groupBy(F.col("external_reference").alias("order_id"), receipt.alias("__receipt"), F.when(receipt.isNull(), F.col("body")).alias("__body"))
        .agg(F.min_by("amount", F.struct("ts", "seq")).alias("amount"))
        .select("order_id", "amount")
    )


def reconcile_ledger(orders: DataFrame, checkouts: DataFrame, callbacks: DataFrame) -> DataFrame:
    """Per paid order: what was billed, what came in, and whether the two agree (``unclear`` if an amount is unknown)."""
    billed = orders.select("order_id", F.col("total_amount").alias("billed")).unionByName(
        accepted_checkouts(checkouts, orders).select(F.col("external_reference").alias("order_id"), F.col("amount_value").alias("billed"))
    )
    paid = received_payments(callbacks).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("amount").isNull()).alias("unknown_amounts"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("paid"),
    )
    difference = (F.col("paid") - F.col("billed")).cast("decimal(20,2)")
    return billed.join(paid, "order_id").select(
        "order_id", "billed", "payments", "unknown_amounts", "paid", difference.alias("difference"),
        F.when(F.col("unknown_amounts") != 0, "unclear").when(difference == 0, "settled").when(difference < 0, "underpaid").otherwise("overpaid").alias("verdict"),
    )


def run_payment_ledger_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile_ledger(*read_tables(spark, base_dir, "shop_orders", "checkouts", "payment_callbacks"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PAYMENT_LEDGER_RECONCILE_SQL = f"""
WITH {CHECKOUT_DECISIONS_CTE},
billed AS (
  SELECT order_id, total_amount AS billed FROM shop_orders
  UNION ALL SELECT external_reference, amount_value FROM decisions WHERE accepted
), delivery AS (
  SELECT DISTINCT seq, ts, body, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM payment_callbacks
), ok AS (
  SELECT seq, ts, body, j->>'$.ExternalReference' AS order_id,
         CASE WHEN json_type(j, '$.MpesaReceiptNumber') = 'VARCHAR' THEN nullif(j->>'$.MpesaReceiptNumber', '') END AS receipt,
         CASE WHEN json_type(j, '$.Amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN round((j->>'$.Amount')::DECIMAL(30,8), 2)::DECIMAL(20,2) END AS amount
  FROM delivery
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.ExternalReference') = 'VARCHAR' AND j->>'$.Status' = 'SUCCESS'
    AND json_type(j, '$.ResultCode') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND (j->>'$.ResultCode')::DOUBLE = 0
), payment AS (
  SELECT order_id, arg_min_null(amount, (ts, seq)) AS amount
  FROM ok GROUP BY order_id, receipt, CASE WHEN receipt IS NULL THEN body END
), paid AS (
  SELECT order_id, count(*) AS payments, count(*) FILTER (WHERE amount IS NULL) AS unknown_amounts, coalesce(sum(amount), 0) AS paid
  FROM payment GROUP BY order_id
)
SELECT order_id, billed, payments, unknown_amounts, paid, paid - billed AS difference,
       CASE WHEN unknown_amounts <> 0 THEN 'unclear' WHEN paid = billed THEN 'settled' WHEN paid < billed THEN 'underpaid' ELSE 'overpaid' END AS verdict
FROM billed JOIN paid USING (order_id)
"""
