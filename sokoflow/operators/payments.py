"""Payment jobs: reading gateway replies, webhooks and status polls and applying them to stored orders.

Bodies are raw JSON text read through VARIANT, so the gateway's type-strict rules hold exactly:
``ResultCode`` must be the number 0 (not the string), ``success`` the boolean true. Each job that
applies events to orders reduces them per order with ``max_by``/``min_by`` over ``(ts, seq)`` and
joins the result to the stored orders once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.functions import jsonx as J
from sokoflow.functions.once import once, using
from sokoflow.plans.snapshots import write_snapshot
from sokoflow.session import new_output_dir
from sokoflow.sources.tables import read_table
from sokoflow.plans.materialize import materialize

# Prefixes of generated references and receipt numbers.
RECEIPT_PREFIX = "RCPT-"
GENERATED_PREFIX = "GW-"
FALLBACK_PREFIX = "FALLBACK-"
TEST_PREFIX = "TEST-"
SETTLEMENT_DELAY_MS = 5000  # simulated references settle after this age


def _key() -> Column:
    return F.struct(F.col("ts"), F.col("seq"))


def epoch_ms(ts: Column) -> Column:
    """Whole epoch milliseconds of a timestamp (floor)."""
    return F.floor(F.unix_micros(ts) / 1000).cast("bigint")


def stamped(prefix: str, ts: Column) -> Column:
    return F.concat(F.lit(prefix), epoch_ms(ts).cast("string"))


def is_synthetic(reference: Column) -> Column:
    return reference.startswith(TEST_PREFIX) | reference.startswith(FALLBACK_PREFIX)


# ---------------------------------------------------------------- callbacks


PARSED_BODY = "__v"


def classify_callbacks(callbacks: DataFrame, *more: Column) -> DataFrame:
    """One row per distinct callback seq with ``class`` invalid, success or failure."""
    return callback_columns(callbacks.distinct(), *more)


def callback_columns(callbacks: DataFrame, *more: Column) -> DataFrame:
    """Classify each callback row as it stands (no deduplication, so it also runs on streams).

    ``more`` are further columns to return; they can read the parsed body from column ``PARSED_BODY``.
    """
    v = F.col("__v")
    names = {"external_reference": "ExternalReference", "status": "Status", "receipt": "MpesaReceiptNumber"}
    c = callbacks.withColumn("__v", once(J.parse(F.col("body")))).withColumn(
        "__m", once(F.struct(*(using(J.member(v, m), J.string_value).alias(n) for n, m in names.items()), J.as_json_text(J.member(v, "ResultCode")).alias("code")))
    )
    text = {n: F.col(f"__m.{n}") for n in names}
    # Only a member that is no string needs another look: a string is true unless it is empty. Other JSON than objects has no members.
    true = lambda n: F.when(text[n].isNotNull(), text[n] != "").otherwise(J.truthy(v, names[n]))
    success = F.when(text["status"] == "SUCCESS", J.number_equals(v, "ResultCode", 0)).otherwise(F.lit(False))
    cls = F.when(~(true("external_reference") & true("status")), "invalid").when(success, "success").otherwise("failure")
    return c.withColumn("__class", once(cls)).select(
        "seq", "ts", F.col("__class").alias("class"), text["external_reference"].alias("external_reference"), text["status"].alias("status"),
        F.col("__m.code").alias("result_code_text"), text["receipt"].alias("receipt"), *more,
    )


def callback_effects(callbacks: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order with applicable callbacks: final payment status and the last success's receipts."""
    c = classify_callbacks(callbacks).filter(F.col("class") != "invalid")
    known = orders.select(F.col("order_id").alias("external_reference")).distinct()
    c = c.join(known, "external_reference", "left_semi")
    ok = F.col("class") == "success"
    success_key = F.when(ok, _key())
    return c.groupBy(F.col("external_reference").alias("order_id")).agg(
        F.max_by(F.when(ok, "success").otherwise("failed"), _key()).alias("cb_payment_status"),
        F.max(ok.cast("int")).alias("cb_any_success"),
        F.max_by(F.struct(F.col("receipt"), stamped(RECEIPT_PREFIX, F.col("ts")).alias("receipt_number")), success_key).alias("cb_last_success"),
        F.count(F.lit(1)).alias("callbacks_applied"),
    )


def apply_callbacks(orders: DataFrame, callbacks: DataFrame) -> DataFrame:
    """Stored orders after their webhooks: success pays, failure marks the payment failed."""
    eff = callback_effects(callbacks, orders)
    o = orders.join(eff, "order_id", "left")
    paid = F.coalesce(F.col("cb_any_success") == 1, F.lit(False))
    return o.select(
        "order_id",
        F.coalesce("cb_payment_status", "payment_status").alias("payment_status"),
        F.when(paid, "paid").otherwise(F.col("order_status")).alias("order_status"),
        F.when(paid, F.col("cb_last_success.receipt")).otherwise(F.col("mpesa_receipt")).alias("mpesa_receipt"),
        F.when(paid, F.col("cb_last_success.receipt_number")).otherwise(F.col("receipt_number")).alias("receipt_number"),
        F.coalesce("callbacks_applied", F.lit(0)).cast("bigint").alias("callbacks_applied"),
    )


# ---------------------------------------------------------------- gateway replies


def classify_replies(replies: DataFrame) -> DataFrame:
    """Replies with ``verdict`` accepted, rejected or call_failed and the reference they write."""
    r = replies.distinct().withColumn("__v", once(J.parse(F.col("body"))))
    v = F.col("__v")
    accepted = J.is_object(v) & (J.number_equals(v, "ResponseCode", 0) | J.is_true(v, "success"))
    r = r.withColumn("__r", once(F.struct(
        F.when(v.isNull(), "call_failed").when(accepted, "accepted").otherwise("rejected").alias("verdict"),
        F.coalesce(J.truthy_string(v, "TransactionReference"), J.truthy_string(v, "transaction_reference")).alias("given"),
    )))
    verdict, given = F.col("__r.verdict"), F.col("__r.given")
    detail = F.coalesce(J.truthy_string(v, "message"), J.truthy_string(v, "customerMessage"), F.lit("Unknown error"))
    reference = (
        F.when(verdict == "accepted", F.coalesce(given, stamped(GENERATED_PREFIX, F.col("ts"))))
        .when(verdict == "call_failed", stamped(FALLBACK_PREFIX, F.col("ts")))
    )
    return r.select(
        "seq", "ts", "order_id", "body", verdict.alias("verdict"), reference.alias("reference"),
        given.isNotNull().alias("has_given_reference"),
        F.when(verdict == "rejected", detail).alias("detail"),
    )


def apply_replies(orders: DataFrame, replies: DataFrame) -> DataFrame:
    """Stored orders after their payment-request replies, with the last applied reply's seq."""
    r = classify_replies(replies).join(orders.select("order_id"), "order_id", "left_semi")
    writes_ref = F.col("reference").isNotNull()
    eff = r.groupBy("order_id").agg(
        F.max_by(F.col("reference"), F.when(writes_ref, _key())).alias("r_reference"),
        F.max((F.col("verdict") == "rejected").cast("int")).alias("r_rejected"),
        F.max_by(F.col("seq"), _key()).alias("last_reply_seq"),
    )
    o = orders.join(eff, "order_id", "left")
    failed = F.coalesce(F.col("r_rejected") == 1, F.lit(False))
    return o.select(
        "order_id",
        F.coalesce("r_reference", "payment_reference").alias("payment_reference"),
        F.when(failed, "failed").otherwise(F.col("payment_status")).alias("payment_status"),
        F.when(failed, "payment_failed").otherwise(F.col("order_status")).alias("order_status"),
        "last_reply_seq",
    )


# ---------------------------------------------------------------- polls


def orders_by_reference(orders: DataFrame) -> DataFrame:
    """Each non-null payment reference with its lowest-id order and how many orders carry it."""
    return (
        orders.filter(F.col("payment_reference").isNotNull())
        .groupBy("payment_reference")
        .agg(
            F.min("id").alias("id"),
            F.min_by("order_id", "id").alias("order_id"),
            F.count(F.lit(1)).alias("match_count"),
        )
    )


def classify_polls(polls: DataFrame) -> DataFrame:
    """Polls with the reply's status text, receipt, and whether it reports an exact SUCCESS."""
    v = J.parse(F.col("body"))
    p = polls.distinct().withColumn("__v", v)
    status = J.string_member(F.col("__v"), "Status")
    return p.select(
        "seq", "ts", "reference", "body",
        F.col("__v").isNull().alias("call_failed"),
        status.alias("reply_status"),
        F.coalesce(status == "SUCCESS", F.lit(False)).alias("is_success"),
        J.truthy_string(F.col("__v"), "MpesaReceiptNumber").alias("poll_receipt"),
    )


def reconcile_polls(orders: DataFrame, polls: DataFrame) -> DataFrame:
    """Stored orders after status polls: the first exact SUCCESS settles an order not yet successful."""
    refs = orders_by_reference(orders).select(F.col("payment_reference").alias("reference"), "order_id")
    p = classify_polls(polls).filter(F.col("is_success") & ~is_synthetic(F.col("reference"))).join(refs, "reference")
    first = p.groupBy("order_id").agg(
        F.min_by(F.struct("seq", "ts", "poll_receipt"), _key()).alias("first_success")
    )
    o = orders.join(first, "order_id", "left")
    settles = F.col("first_success").isNotNull() & ~F.coalesce(F.col("payment_status") == "success", F.lit(False))
    return o.select(
        "order_id",
        F.when(settles, "success").otherwise(F.col("payment_status")).alias("payment_status"),
        F.when(settles, "confirmed").otherwise(F.col("order_status")).alias("order_status"),
        F.when(settles, F.coalesce(F.col("first_success.poll_receipt"), F.lit("N/A"))).otherwise(F.col("mpesa_receipt")).alias("mpesa_receipt"),
        F.when(settles, stamped(RECEIPT_PREFIX, F.col("first_success.ts"))).otherwise(F.col("receipt_number")).alias("receipt_number"),
        F.when(settles, F.col("first_success.seq")).alias("settled_by_seq"),
    )


def payment_status_report(orders: DataFrame, polls: DataFrame) -> DataFrame:
    """The status the shop answers for each poll, from the stored orders before any poll applies."""
    refs = orders_by_reference(orders).select(F.col("payment_reference").alias("reference"), "order_id", "match_count")
    stored = orders.select("order_id", F.col("payment_status").alias("stored_status"))
    p = classify_polls(polls).join(refs, "reference", "left").join(stored, "order_id", "left")
    status = (
        F.when(F.col("order_id").isNull(), "not_found")
        .when(F.coalesce(F.col("stored_status") == "success", F.lit(False)), "success")
        .when(is_synthetic(F.col("reference")), "pending")
        .when(F.col("call_failed"), "error")
        .when(F.col("reply_status") != "", F.lower("reply_status"))
        .otherwise("pending")
    )
    return p.select("seq", "reference", status.alias("status"), "order_id", F.coalesce("match_count", F.lit(0)).cast("bigint").alias("match_count"))


# ---------------------------------------------------------------- confirmations


def decide_confirmations(orders: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Per confirmation: applied or not_found, and whether its values are the ones the order keeps."""
    known = orders.select("order_id").distinct().withColumn("__known", F.lit(True))
    c = confirmations.distinct().join(known, "order_id", "left")
    applied = F.coalesce(F.col("__known"), F.lit(False))
    last = c.filter(applied).groupBy("order_id").agg(F.max(_key()).alias("__last"))
    return c.join(last, "order_id", "left").select(
        "seq", "ts", "order_id", "estimated_delivery",
        F.when(applied, "applied").otherwise("not_found").alias("outcome"),
        F.coalesce(_key() == F.col("__last"), F.lit(False)).alias("is_last"),
    )


def apply_confirmations(orders: DataFrame, decisions: DataFrame) -> DataFrame:
    last = decisions.filter("is_last").select("order_id", F.col("estimated_delivery").alias("__eta"), F.lit(True).alias("__conf"))
    o = orders.join(last, "order_id", "left")
    conf = F.coalesce(F.col("__conf"), F.lit(False))
    return o.select(
        *[
            F.when(conf, F.lit("confirmed")).otherwise(F.col(c)).alias(c) if c == "order_status"
            else F.when(conf, F.col("__eta")).otherwise(F.col(c)).alias(c) if c == "estimated_delivery"
            else F.col(c)
            for c in orders.columns
        ]
    )


# ---------------------------------------------------------------- audits


def receipt_numbers(callbacks: DataFrame, polls: DataFrame, replies: DataFrame) -> DataFrame:
    """Receipt numbers of settling events and generated references of replies, from event times."""
    cb = classify_callbacks(callbacks).filter(F.col("class") == "success").select(
        F.lit("callback").alias("source"), "seq", stamped(RECEIPT_PREFIX, F.col("ts")).alias("value")
    )
    pl = classify_polls(polls).filter("is_success").select(
        F.lit("poll").alias("source"), "seq", stamped(RECEIPT_PREFIX, F.col("ts")).alias("value")
    )
    r = classify_replies(replies)
    rp = r.filter((F.col("verdict") == "accepted") & ~F.col("has_given_reference")).select(
        F.lit("reply").alias("source"), "seq", F.col("reference").alias("value")
    )
    fb = r.filter(F.col("verdict") == "call_failed").select(F.lit("fallback").alias("source"), "seq", F.col("reference").alias("value"))
    return cb.unionByName(pl).unionByName(rp).unionByName(fb).distinct()


def synthetic_payment_audit(orders: DataFrame, as_of) -> DataFrame:
    """Orders with simulated references and their age against the settlement delay."""
    age = F.floor((F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("created_at")) / 1000).cast("bigint")
    o = orders.filter(is_synthetic(F.col("payment_reference"))).withColumn("age_ms", age)
    past = F.col("age_ms") > SETTLEMENT_DELAY_MS
    return o.select(
        "order_id", "payment_reference", "payment_status", "age_ms",
        past.alias("past_threshold"),
        F.when(~past, F.ceil((F.lit(SETTLEMENT_DELAY_MS) - F.col("age_ms")) / 1000)).cast("bigint").alias("seconds_left"),
    )


def reference_kind(reference: Column) -> Column:
    return (
        F.when(reference.startswith(GENERATED_PREFIX), "generated")
        .when(reference.startswith(FALLBACK_PREFIX), "fallback")
        .when(reference.startswith(TEST_PREFIX), "test")
        .otherwise("gateway")
    )


def payment_reference_collisions(orders: DataFrame) -> DataFrame:
    """Payment references carried by two or more stored orders."""
    return (
        orders.filter(F.col("payment_reference").isNotNull())
        .groupBy("payment_reference")
        .agg(
            F.count(F.lit(1)).alias("match_count"),
            F.sort_array(F.collect_list("order_id")).alias("order_ids"),
            F.sort_array(F.collect_set("payment_status")).alias("statuses"),
        )
        .filter(F.col("match_count") >= 2)
        .select("payment_reference", "match_count", reference_kind(F.col("payment_reference")).alias("kind"), "order_ids", "statuses")
    )


def callback_delivery_dedupe(callbacks: DataFrame) -> DataFrame:
    """Per distinct body: distinct deliveries (seq), logged rows, and their seq and ts range."""
    return callbacks.groupBy("body").agg(
        F.count_distinct("seq").alias("deliveries"),
        F.count(F.lit(1)).alias("logged_rows"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def receipt_reuse(orders: DataFrame, callbacks: DataFrame, polls: DataFrame) -> DataFrame:
    """Receipt codes seen on two or more distinct orders."""
    stored = orders.select(F.col("mpesa_receipt").alias("receipt"), "order_id")
    cb = classify_callbacks(callbacks).filter(F.col("class") == "success").select("receipt", F.col("external_reference").alias("order_id"))
    refs = orders_by_reference(orders).select(F.col("payment_reference").alias("reference"), "order_id")
    pl = classify_polls(polls).filter("is_success").join(refs, "reference").select(F.col("poll_receipt").alias("receipt"), "order_id")
    sightings = stored.unionByName(cb).unionByName(pl).filter(
        F.col("receipt").isNotNull() & (F.col("receipt") != "") & (F.col("receipt") != "N/A") & F.col("order_id").isNotNull()
    )
    return (
        sightings.groupBy("receipt")
        .agg(F.sort_array(F.collect_set("order_id")).alias("order_ids"))
        .select("receipt", F.size("order_ids").cast("bigint").alias("orders"), "order_ids")
        .filter(F.col("orders") >= 2)
    )


# ---------------------------------------------------------------- jobs over a table folder


def _t(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def run_callback_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify_callbacks(*_t(spark, base_dir, "payment_callbacks"))


def run_gateway_reply_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    return apply_replies(*_t(spark, base_dir, "shop_orders", "gateway_replies"))


def run_payment_callback_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    return apply_callbacks(*_t(spark, base_dir, "shop_orders", "payment_callbacks"))


def run_order_by_payment_reference(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders_by_reference(*_t(spark, base_dir, "shop_orders")).select("payment_reference", "id", "order_id", "match_count")


def run_payment_poll_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile_polls(*_t(spark, base_dir, "shop_orders", "payment_polls"))


def run_payment_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_status_report(*_t(spark, base_dir, "shop_orders", "payment_polls"))


def run_order_confirm(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply staff confirmations: write the next orders snapshot and the refused confirmations."""
    orders, confirmations = _t(spark, base_dir, "shop_orders", "order_confirmations")
    out = out_dir or new_output_dir(spark, "order_confirm")
    decisions = materialize(decide_confirmations(orders, confirmations))
    write_snapshot(apply_confirmations(orders, decisions), out, "shop_orders")
    write_snapshot(decisions.filter(F.col("outcome") == "not_found"), out, "refused_confirmations")
    return decisions.select("seq", "order_id", "outcome", "is_last")


def run_receipt_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipt_numbers(*_t(spark, base_dir, "payment_callbacks", "payment_polls", "gateway_replies"))


def latest_order_time(orders: DataFrame):
    """The newest stored created_at: the default 'now' of read-only audits."""
    return orders.agg(F.max("created_at")).first()[0]


def run_synthetic_payment_audit(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    (orders,) = _t(spark, base_dir, "shop_orders")
    return synthetic_payment_audit(orders, as_of if as_of is not None else latest_order_time(orders))


def run_payment_reference_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_reference_collisions(*_t(spark, base_dir, "shop_orders"))


def run_callback_delivery_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    return callback_delivery_dedupe(*_t(spark, base_dir, "payment_callbacks"))


def run_receipt_reuse(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipt_reuse(*_t(spark, base_dir, "shop_orders", "payment_callbacks", "payment_polls"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ORDER_BY_PAYMENT_REFERENCE_SQL = """
SELECT payment_reference, min(id) AS id, arg_min(order_id, id) AS order_id, count(*) AS match_count
FROM shop_orders WHERE payment_reference IS NOT NULL GROUP BY payment_reference
"""

PAYMENT_REFERENCE_COLLISIONS_SQL = """
SELECT payment_reference, count(*) AS match_count,
       CASE WHEN starts_with(payment_reference, 'GW-') THEN 'generated'
            WHEN starts_with(payment_reference, 'FALLBACK-') THEN 'fallback'
            WHEN starts_with(payment_reference, 'TEST-') THEN 'test' ELSE 'gateway' END AS kind,
       list_sort(list(order_id)) AS order_ids,
       list_sort(list_distinct(list(payment_status))) AS statuses
FROM shop_orders WHERE payment_reference IS NOT NULL
GROUP BY payment_reference HAVING count(*) >= 2
"""

CALLBACK_DELIVERY_DEDUPE_SQL = """
SELECT body, count(DISTINCT seq) AS deliveries, count(*) AS logged_rows, min(seq) AS first_seq, max(seq) AS last_seq,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM payment_callbacks GROUP BY body
"""

SYNTHETIC_PAYMENT_AUDIT_SQL = """
WITH o AS (
  SELECT order_id, payment_reference, payment_status,
         floor((epoch_us((SELECT max(created_at) FROM shop_orders)) - epoch_us(created_at)) / 1000)::BIGINT AS age_ms
  FROM shop_orders
  WHERE starts_with(payment_reference, 'TEST-') OR starts_with(payment_reference, 'FALLBACK-')
)
SELECT order_id, payment_reference, payment_status, age_ms, age_ms > 5000 AS past_threshold,
       CASE WHEN NOT age_ms > 5000 THEN ceil((5000 - age_ms) / 1000)::BIGINT END AS seconds_left
FROM o
"""

_MEMBER_TRUTHY = """
CASE json_type(j, '$.{m}')
  WHEN 'VARCHAR' THEN json_extract_string(j, '$.{m}') <> ''
  WHEN 'BOOLEAN' THEN json_extract_string(j, '$.{m}') = 'true'
  WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.{m}') AS DOUBLE) <> 0
  WHEN 'BIGINT' THEN CAST(json_extract(j, '$.{m}') AS DOUBLE) <> 0
  WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.{m}') AS DOUBLE) <> 0
  WHEN 'OBJECT' THEN true WHEN 'ARRAY' THEN true ELSE false END
"""
CALLBACK_CLASSIFY_SQL = f"""
WITH c AS (SELECT DISTINCT seq, ts, body FROM payment_callbacks),
v AS (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS j FROM c),
p AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj FROM v)
SELECT seq, ts,
  CASE WHEN NOT obj OR NOT ({_MEMBER_TRUTHY.format(m="ExternalReference")}) OR NOT ({_MEMBER_TRUTHY.format(m="Status")}) THEN 'invalid'
       WHEN json_type(j, '$.Status') = 'VARCHAR' AND json_extract_string(j, '$.Status') = 'SUCCESS'
            AND json_type(j, '$.ResultCode') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            AND CAST(json_extract(j, '$.ResultCode') AS DOUBLE) = 0 THEN 'success'
       ELSE 'failure' END AS class,
  CASE WHEN obj AND json_type(j, '$.ExternalReference') = 'VARCHAR' THEN json_extract_string(j, '$.ExternalReference') END AS external_reference,
  CASE WHEN obj AND json_type(j, '$.Status') = 'VARCHAR' THEN json_extract_string(j, '$.Status') END AS status,
  CASE WHEN obj AND json_type(j, '$.ResultCode') IS NOT NULL THEN CAST(json_extract(j, '$.ResultCode') AS VARCHAR) END AS result_code_text,
  CASE WHEN obj AND json_type(j, '$.MpesaReceiptNumber') = 'VARCHAR' THEN json_extract_string(j, '$.MpesaReceiptNumber') END AS receipt
FROM p
"""

_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"


def _truthy_string_sql(j: str, member: str) -> str:
    return f"CASE WHEN json_type({j}, '$.{member}') = 'VARCHAR' AND json_extract_string({j}, '$.{member}') <> '' THEN json_extract_string({j}, '$.{member}') END"


# Replies classified in SQL: call failed (no JSON), accepted (ResponseCode the number 0 or success the boolean true), rejected.
REPLIES_CTE = f"""
rv AS (SELECT DISTINCT seq, ts, order_id, body, CASE WHEN json_valid(body) THEN body END::JSON AS j FROM gateway_replies),
rc AS (
  SELECT *, CASE WHEN j IS NULL THEN 'call_failed'
    WHEN json_type(j) = 'OBJECT' AND ((json_type(j, '$.ResponseCode') IN {_NUMBER_TYPES} AND CAST(json_extract(j, '$.ResponseCode') AS DOUBLE) = 0)
                                      OR (json_type(j, '$.success') = 'BOOLEAN' AND json_extract_string(j, '$.success') = 'true')) THEN 'accepted'
    ELSE 'rejected' END AS verdict,
    coalesce({_truthy_string_sql("j", "TransactionReference")}, {_truthy_string_sql("j", "transaction_reference")}) AS given
  FROM rv
),
replies AS (
  SELECT *, CASE WHEN verdict = 'accepted' THEN coalesce(given, 'GW-' || floor(epoch_us(ts) / 1000)::BIGINT)
                 WHEN verdict = 'call_failed' THEN 'FALLBACK-' || floor(epoch_us(ts) / 1000)::BIGINT END AS reference
  FROM rc
)
"""

GATEWAY_REPLY_APPLY_SQL = f"""
WITH {REPLIES_CTE},
k AS (SELECT r.* FROM replies r JOIN shop_orders o USING (order_id)),
ref AS (SELECT order_id, reference FROM (SELECT order_id, reference, row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, seq DESC) AS n FROM k WHERE reference IS NOT NULL) WHERE n = 1),
lst AS (SELECT order_id, seq AS last_reply_seq FROM (SELECT order_id, seq, row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, seq DESC) AS n FROM k) WHERE n = 1),
rej AS (SELECT DISTINCT order_id FROM k WHERE verdict = 'rejected')
SELECT o.order_id, coalesce(ref.reference, o.payment_reference) AS payment_reference,
       CASE WHEN rej.order_id IS NOT NULL THEN 'failed' ELSE o.payment_status END AS payment_status,
       CASE WHEN rej.order_id IS NOT NULL THEN 'payment_failed' ELSE o.order_status END AS order_status,
       lst.last_reply_seq
FROM shop_orders o LEFT JOIN ref USING (order_id) LEFT JOIN lst USING (order_id) LEFT JOIN rej USING (order_id)
"""

PAYMENT_CALLBACK_APPLY_SQL = f"""
WITH cls AS ({CALLBACK_CLASSIFY_SQL}),
k AS (SELECT * FROM cls WHERE class <> 'invalid' AND external_reference IN (SELECT order_id FROM shop_orders)),
lastc AS (SELECT external_reference AS order_id, class FROM (SELECT *, row_number() OVER (PARTITION BY external_reference ORDER BY ts DESC, seq DESC) AS n FROM k) WHERE n = 1),
lasts AS (SELECT external_reference AS order_id, receipt, 'RCPT-' || floor(epoch_us(ts) / 1000)::BIGINT AS receipt_number
          FROM (SELECT *, row_number() OVER (PARTITION BY external_reference ORDER BY ts DESC, seq DESC) AS n FROM k WHERE class = 'success') WHERE n = 1),
cnt AS (SELECT external_reference AS order_id, count(*) AS n FROM k GROUP BY 1)
SELECT o.order_id,
       CASE WHEN lastc.class = 'success' THEN 'success' WHEN lastc.class = 'failure' THEN 'failed' ELSE o.payment_status END AS payment_status,
       CASE WHEN lasts.order_id IS NOT NULL THEN 'paid' ELSE o.order_status END AS order_status,
       CASE WHEN lasts.order_id IS NOT NULL THEN lasts.receipt ELSE o.mpesa_receipt END AS mpesa_receipt,
       CASE WHEN lasts.order_id IS NOT NULL THEN lasts.receipt_number ELSE o.receipt_number END AS receipt_number,
       coalesce(cnt.n, 0) AS callbacks_applied
FROM shop_orders o LEFT JOIN lastc USING (order_id) LEFT JOIN lasts USING (order_id) LEFT JOIN cnt USING (order_id)
"""

POLLS_CTE = """
pv AS (SELECT DISTINCT seq, ts, reference, body, CASE WHEN json_valid(body) THEN body END::JSON AS j FROM payment_polls),
polls AS (
  SELECT *, j IS NULL AS call_failed,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.Status') = 'VARCHAR' THEN json_extract_string(j, '$.Status') END AS reply_status,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.MpesaReceiptNumber') = 'VARCHAR' AND json_extract_string(j, '$.MpesaReceiptNumber') <> ''
              THEN json_extract_string(j, '$.MpesaReceiptNumber') END AS poll_receipt
  FROM pv
),
refs AS (
  SELECT payment_reference AS reference, arg_min(order_id, id) AS order_id, count(*) AS match_count
  FROM shop_orders WHERE payment_reference IS NOT NULL GROUP BY payment_reference
)
"""

PAYMENT_STATUS_REPORT_SQL = f"""
WITH {POLLS_CTE}
SELECT p.seq, p.reference,
  CASE WHEN r.order_id IS NULL THEN 'not_found'
       WHEN o.payment_status = 'success' THEN 'success'
       WHEN starts_with(p.reference, 'TEST-') OR starts_with(p.reference, 'FALLBACK-') THEN 'pending'
       WHEN p.call_failed THEN 'error'
       WHEN p.reply_status <> '' THEN lower(p.reply_status)
       ELSE 'pending' END AS status,
  r.order_id, coalesce(r.match_count, 0) AS match_count
FROM polls p LEFT JOIN refs r USING (reference) LEFT JOIN shop_orders o ON o.order_id = r.order_id
"""

PAYMENT_POLL_RECONCILE_SQL = f"""
WITH {POLLS_CTE},
s AS (
  SELECT r.order_id, p.seq, p.ts, p.poll_receipt,
         row_number() OVER (PARTITION BY r.order_id ORDER BY p.ts, p.seq) AS n
  FROM polls p JOIN refs r USING (reference)
  WHERE p.reply_status = 'SUCCESS' AND NOT (starts_with(p.reference, 'TEST-') OR starts_with(p.reference, 'FALLBACK-'))
),
f AS (SELECT * FROM s WHERE n = 1),
j AS (SELECT o.*, f.seq AS fseq, f.ts AS fts, f.poll_receipt, f.order_id IS NOT NULL AND coalesce(o.payment_status <> 'success', true) AS settles
      FROM shop_orders o LEFT JOIN f USING (order_id))
SELECT order_id,
       CASE WHEN settles THEN 'success' ELSE payment_status END AS payment_status,
       CASE WHEN settles THEN 'confirmed' ELSE order_status END AS order_status,
       CASE WHEN settles THEN coalesce(poll_receipt, 'N/A') ELSE mpesa_receipt END AS mpesa_receipt,
       CASE WHEN settles THEN 'RCPT-' || floor(epoch_us(fts) / 1000)::BIGINT ELSE receipt_number END AS receipt_number,
       CASE WHEN settles THEN fseq END AS settled_by_seq
FROM j
"""

ORDER_CONFIRM_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_confirmations),
k AS (SELECT c.*, c.order_id IN (SELECT order_id FROM shop_orders) AS applied FROM c),
l AS (SELECT seq, row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, seq DESC) AS n FROM k WHERE applied)
SELECT k.seq, k.order_id, CASE WHEN k.applied THEN 'applied' ELSE 'not_found' END AS outcome, coalesce(l.n = 1, false) AS is_last
FROM k LEFT JOIN l USING (seq)
"""

RECEIPT_NUMBERS_SQL = f"""
WITH cls AS ({CALLBACK_CLASSIFY_SQL}), {POLLS_CTE}, {REPLIES_CTE}
SELECT DISTINCT * FROM (
  SELECT 'callback' AS source, seq, 'RCPT-' || floor(epoch_us(ts) / 1000)::BIGINT AS value FROM cls WHERE class = 'success'
  UNION ALL SELECT 'poll', seq, 'RCPT-' || floor(epoch_us(ts) / 1000)::BIGINT FROM polls WHERE reply_status = 'SUCCESS'
  UNION ALL SELECT 'reply', seq, reference FROM replies WHERE verdict = 'accepted' AND given IS NULL
  UNION ALL SELECT 'fallback', seq, reference FROM replies WHERE verdict = 'call_failed'
)
"""
