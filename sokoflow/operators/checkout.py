"""Checkout jobs: validating order requests, inserting pending orders and building gateway requests.

A checkout is one order request. It is valid when its phone has a canonical form, its required
fields are present and within length, its amount is wholly a number and its basket is JSON. Per
``external_reference`` only the first valid checkout by ``(ts, seq)`` becomes an order, and only if
no stored order already has that id. The first valid checkout is found with ``min(struct(ts, seq))``
per reference, an aggregate that combines map-side, so a reference submitted many times is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sokoflow.functions.jsonx import json_type, minify
from sokoflow.functions.jsonx import parse as parse_json
from sokoflow.functions.numbers import whole_price
from sokoflow.functions.once import once
from sokoflow.functions.phones import canonical_phone
from sokoflow.functions.templates import fill
from sokoflow.operators.catalogue import basket_lines
from sokoflow.plans.numbering import max_or_zero, number_rows
from sokoflow.plans.snapshots import write_snapshot
from sokoflow.session import new_output_dir
from sokoflow.sources.schemas import LENGTH_LIMITS
from sokoflow.sources.tables import read_table
from sokoflow.plans.materialize import materialize

REFERENCE_MAX = LENGTH_LIMITS["shop_orders"]["order_id"]
NAME_MAX = LENGTH_LIMITS["shop_orders"]["customer_name"]
PHONE_MAX = LENGTH_LIMITS["shop_orders"]["customer_phone"]

# Reasons a checkout is refused, in the order they are tested.
REJECT_REASONS = ["invalid_phone", "missing_field", "too_long", "bad_amount", "bad_items", "duplicate_reference"]

# Message stored for the customer when a checkout becomes an order.
INITIATED_TEMPLATE = "Payment initiated for order #{order_id}. Amount: KSh {amount}. Please check your phone for M-Pesa prompt."


def _key() -> Column:
    return F.struct(F.col("ts"), F.col("seq"))


def _with_reason(c: DataFrame) -> DataFrame:
    """Checkout rows with ``canonical_phone``, ``amount_value`` and the first failing rule as ``reason``."""
    read = F.struct(
        canonical_phone(F.col("phone_number")).alias("phone"), whole_price(F.col("amount")).alias("amount"), parse_json(F.col("items")).isNotNull().alias("items_ok")
    )
    canon, amount, items_ok = F.col("__read.phone"), F.col("__read.amount"), F.col("__read.items_ok")
    missing = (
        F.col("external_reference").isNull()
        | F.col("customer_name").isNull()
        | F.col("delivery_address").isNull()
        | F.col("items").isNull()
    )
    too_long = (
        (F.length("external_reference") > REFERENCE_MAX)
        | (F.length("customer_name") > NAME_MAX)
        | (F.length("phone_number") > PHONE_MAX)
    )
    reason = (
        F.when(canon.isNull(), "invalid_phone")
        .when(missing, "missing_field")
        .when(too_long, "too_long")
        .when(amount.isNull(), "bad_amount")
        .when(~items_ok, "bad_items")
    )
    return c.withColumn("__read", once(read)).select(*c.columns, canon.alias("canonical_phone"), amount.alias("amount_value"), reason.alias("reason"))


def decide_checkouts(checkouts: DataFrame, orders: DataFrame) -> DataFrame:
    """One decision per checkout: ``outcome`` accepted or rejected with ``reason``, plus parsed fields.

    Rows are checked where they are read. Those with a reference are shuffled once, by reference: the narrow table of stored order ids is
    joined first, and one window over the same partitioning drops identical copies (they sort next to
    each other) and finds the first valid submission, so the full rows (baskets included) cross the
    network once. Rows without a reference are always refused and take a separate,
    small path.
    """
    cols = checkouts.columns
    whole_row = F.struct(*[F.col(c) for c in cols])
    by_ref = Window.partitionBy("external_reference")
    ordered = by_ref.orderBy("ts", "seq", *cols)
    stored = orders.select(F.col("order_id").alias("external_reference")).distinct().withColumn("__stored", F.lit(True))
    refs = _with_reason(checkouts.filter(F.col("external_reference").isNotNull())).join(stored, "external_reference", "left")
    refs = refs.withColumn("__copy", F.coalesce(F.lag(whole_row).over(ordered).eqNullSafe(whole_row), F.lit(False)))
    refs = refs.filter(~F.col("__copy")).drop("__copy")
    first_valid = F.min(F.when(F.col("reason").isNull(), F.struct(F.col("ts"), F.col("seq")))).over(by_ref)
    is_first = F.coalesce(F.struct(F.col("ts"), F.col("seq")) == first_valid, F.lit(False)) & F.col("reason").isNull()
    accepted = is_first & ~F.coalesce(F.col("__stored"), F.lit(False))
    reason = F.when(accepted, F.lit(None).cast("string")).otherwise(F.coalesce(F.col("reason"), F.lit("duplicate_reference")))
    decided = refs.select(
        *cols, "canonical_phone", "amount_value",
        F.when(accepted, "accepted").otherwise("rejected").alias("outcome"), reason.alias("reason"),
    )
    no_ref = _with_reason(checkouts.filter(F.col("external_reference").isNull()).distinct()).select(
        *cols, "canonical_phone", "amount_value", F.lit("rejected").alias("outcome"), F.coalesce(F.col("reason"), F.lit("missing_field")).alias("reason")
    )
    return decided.unionByName(no_ref)


def checkout_outcomes(decisions: DataFrame) -> DataFrame:
    return decisions.select("seq", "external_reference", "outcome", "reason", "canonical_phone")


def accepted_checkouts(checkouts: DataFrame, orders: DataFrame) -> DataFrame:
    return decide_checkouts(checkouts, orders).filter(F.col("outcome") == "accepted")


def new_orders(accepted: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored rows of accepted checkouts: pending, phone as typed, ids after the highest stored id."""
    base = max_or_zero(orders, "id")
    numbered = number_rows(accepted, [F.col("ts"), F.col("seq")], name="__rank", start=base + 1)
    none = F.lit(None).cast("string")
    return numbered.select(
        F.col("__rank").alias("id"),
        F.col("external_reference").alias("order_id"),
        "customer_name",
        F.col("phone_number").alias("customer_phone"),
        none.alias("customer_email"),
        "delivery_address",
        minify(F.col("items")).alias("items"),
        F.col("amount_value").alias("total_amount"),
        none.alias("payment_reference"),
        none.alias("mpesa_receipt"),
        F.lit("pending").alias("payment_status"),
        F.lit("pending").alias("order_status"),
        F.lit(None).cast("timestamp").alias("estimated_delivery"),
        none.alias("receipt_number"),
        F.col("ts").alias("created_at"),
    )


def initiation_messages(accepted: DataFrame) -> DataFrame:
    """The info message each accepted checkout sends, with the amount exactly as typed."""
    message = fill(INITIATED_TEMPLATE, order_id=F.col("external_reference"), amount=F.col("amount"))
    return accepted.select(
        F.lit("checkout").alias("source"),
        "seq",
        F.col("phone_number").alias("customer_phone"),
        F.col("external_reference").alias("order_id"),
        message.alias("message"),
        F.lit("info").alias("type"),
        F.col("ts").alias("created_at"),
    )


def payment_requests(accepted: DataFrame, callback_url: str) -> DataFrame:
    """One gateway payment request per accepted checkout (flat columns)."""
    return accepted.select(
        F.col("external_reference").alias("order_id"),
        F.col("canonical_phone").alias("phone_number"),
        "amount",
        "external_reference",
        F.lit(callback_url).alias("callback_url"),
        F.col("external_reference").alias("meta_order_id"),
        F.col("customer_name").alias("meta_customer_name"),
        F.col("delivery_address").alias("meta_delivery_address"),
    )


def payment_request_documents(requests: DataFrame) -> DataFrame:
    """Requests as the gateway expects them, with the metadata nested, ready to write as JSON."""
    return requests.select(
        "phone_number",
        "amount",
        "external_reference",
        "callback_url",
        F.struct(
            F.col("meta_order_id").alias("order_id"),
            F.col("meta_customer_name").alias("customer_name"),
            F.col("meta_delivery_address").alias("delivery_address"),
        ).alias("metadata"),
    )


def items_json(checkouts: DataFrame) -> DataFrame:
    """Per checkout: whether the basket is one JSON value, its top-level kind and its compact text."""
    v = parse_json(F.col("items"))
    valid = F.col("items").isNotNull() & v.isNotNull()
    return checkouts.select("seq", "items").distinct().select(
        "seq",
        valid.alias("items_valid"),
        F.when(valid, json_type(v)).alias("items_kind"),
        F.when(valid, minify(F.col("items"))).alias("items_canonical"),
    )


def duplicate_checkouts(checkouts: DataFrame, orders: DataFrame) -> DataFrame:
    """References submitted more than once or clashing with a stored order, and which submission won."""
    d = decide_checkouts(checkouts, orders).filter(F.col("external_reference").isNotNull())
    stored = orders.select(F.col("order_id").alias("external_reference")).distinct().withColumn("stored_before", F.lit(True))
    per_ref = d.groupBy("external_reference").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(F.col("reason").isNull() | (F.col("reason") == "duplicate_reference")).alias("valid_submissions"),
        F.max(F.when(F.col("outcome") == "accepted", F.col("seq"))).alias("winner_seq"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    joined = per_ref.join(stored, "external_reference", "left").withColumn("stored_before", F.coalesce("stored_before", F.lit(False)))
    return joined.filter((F.col("submissions") >= 2) | F.col("stored_before")).select(
        "external_reference", "submissions", "valid_submissions", "stored_before", "winner_seq", "first_ts", "last_ts"
    )


def basket_product_demand(accepted: DataFrame) -> DataFrame:
    """Daily units, orders and lines per product from accepted baskets."""
    lines = basket_lines(accepted.select("seq", "ts", "items"))
    return lines.groupBy(F.to_date("ts").alias("day"), "product_id").agg(
        F.sum("line_quantity").alias("units"),
        F.count_distinct("seq").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


def _numeric(v: Column) -> Column:
    s = F.schema_of_variant(v)
    return (s == "BIGINT") | (s == "DOUBLE") | s.startswith("DECIMAL")


def basket_amount_mismatch(accepted: DataFrame) -> DataFrame:
    """Accepted checkouts whose charged amount differs from the sum of their basket lines."""
    v = parse_json(F.col("items"))
    lines = accepted.select("seq", v.alias("__v")).filter(F.schema_of_variant("__v").startswith("ARRAY")).select(
        "seq", F.explode(F.try_variant_get("__v", "$", "array<variant>")).alias("__line")
    )
    price = F.try_variant_get("__line", "$.price", "variant")
    qty = F.try_variant_get("__line", "$.quantity", "variant")
    priced = lines.filter(F.schema_of_variant("__line").startswith("OBJECT") & _numeric(price) & _numeric(qty)).select(
        "seq",
        (F.try_variant_get(price, "$", "decimal(24,6)") * F.try_variant_get(qty, "$", "decimal(24,6)")).alias("__amt"),
    )
    totals = priced.groupBy("seq").agg(F.round(F.sum("__amt"), 2).cast("decimal(20,2)").alias("basket_total"))
    amount = F.col("amount_value").cast("decimal(20,2)")
    return (
        accepted.join(totals, "seq", "left")
        .filter(F.col("basket_total").isNull() | (amount != F.col("basket_total")))
        .select(
            F.col("external_reference").alias("order_id"),
            F.col("amount_value").alias("amount"),
            "basket_total",
            (amount - F.col("basket_total")).cast("decimal(20,2)").alias("difference"),
        )
    )


def orders_newest_first(orders: DataFrame) -> DataFrame:
    """Staff listing of all stored orders, newest first, with the basket repeated as ``items_data``."""
    order = [F.col("created_at").desc_nulls_first(), F.col("id").desc()]
    return number_rows(orders, order).select(
        "position", "id", "order_id", "customer_phone", "total_amount", "payment_status", "order_status", "items",
        F.col("items").alias("items_data"), "created_at",
    )


# ---------------------------------------------------------------- jobs over a table folder


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "checkouts"), read_table(spark, base_dir, "shop_orders")


def run_phone_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct typed phone of the checkout feed with its canonical form and how often it occurs."""
    c = read_table(spark, base_dir, "checkouts")
    canon = canonical_phone(F.col("phone_number"))
    return c.groupBy("phone_number").agg(F.count(F.lit(1)).alias("occurrences")).select(
        "phone_number", canon.alias("canonical_phone_value"), "occurrences"
    ).select(
        "phone_number",
        F.col("canonical_phone_value").alias("canonical"),
        F.col("canonical_phone_value").isNotNull().alias("valid"),
        "occurrences",
    )


def run_checkout_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None, callback_url: str = "https://shop.example/api/payments/callback") -> DataFrame:
    """Accept checkouts: write the next orders snapshot, rejects, initiation messages and the payment outbox."""
    checkouts, orders = _inputs(spark, base_dir)
    out = out_dir or new_output_dir(spark, "checkout_ingest")
    decisions = materialize(decide_checkouts(checkouts, orders))
    accepted = decisions.filter(F.col("outcome") == "accepted")
    write_snapshot(orders.unionByName(new_orders(accepted, orders)), out, "shop_orders")
    write_snapshot(checkout_outcomes(decisions.filter(F.col("outcome") == "rejected")), out, "checkout_rejects")
    write_snapshot(initiation_messages(accepted), out, "new_messages")
    write_json_outbox(payment_requests(accepted, callback_url), out)
    path = write_snapshot(checkout_outcomes(decisions), out, "checkout_outcomes")
    return spark.read.parquet(path)


def write_json_outbox(requests: DataFrame, out: str) -> str:
    path = f"{out}/payment_requests"
    payment_request_documents(requests).write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    return path


def run_order_insert(spark: SparkSession, base_dir: str) -> DataFrame:
    checkouts, orders = _inputs(spark, base_dir)
    return new_orders(accepted_checkouts(checkouts, orders), orders).select(
        "id", "order_id", "customer_name", "customer_phone", "customer_email", "delivery_address",
        "total_amount", "payment_status", "order_status", "created_at",
    )


def run_orders_newest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders_newest_first(read_table(spark, base_dir, "shop_orders"))


def run_order_items_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return items_json(read_table(spark, base_dir, "checkouts"))


def run_payment_request_export(spark: SparkSession, base_dir: str, out_dir: str | None = None, callback_url: str = "https://shop.example/api/payments/callback") -> DataFrame:
    """Write the payment outbox as JSON (metadata nested) and return it read back, flattened."""
    checkouts, orders = _inputs(spark, base_dir)
    out = out_dir or new_output_dir(spark, "payment_request_export")
    path = write_json_outbox(payment_requests(accepted_checkouts(checkouts, orders), callback_url), out)
    back = spark.read.schema(
        "phone_number string, amount string, external_reference string, callback_url string, "
        "metadata struct<order_id:string,customer_name:string,delivery_address:string>"
    ).json(path)
    return back.select(
        F.col("metadata.order_id").alias("order_id"),
        "phone_number",
        "amount",
        "external_reference",
        "callback_url",
        F.col("metadata.order_id").alias("meta_order_id"),
        F.col("metadata.customer_name").alias("meta_customer_name"),
        F.col("metadata.delivery_address").alias("meta_delivery_address"),
    )


def run_duplicate_checkouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_checkouts(*_inputs(spark, base_dir))


def run_basket_product_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return basket_product_demand(accepted_checkouts(*_inputs(spark, base_dir)))


def run_basket_amount_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return basket_amount_mismatch(accepted_checkouts(*_inputs(spark, base_dir)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SPACE = r"[\t\n\x0B\f\r\p{Z}\x{FEFF}]"


def canonical_phone_sql(column: str) -> str:
    """DuckDB expression of the canonical phone of ``column``."""
    v = rf"regexp_replace(regexp_replace({column}, '{_SPACE}+', '', 'g'), '^([^+]*)\+', '\1')"
    return (
        f"CASE WHEN length({v}) = 10 AND starts_with({v}, '0') THEN '254' || substr({v}, 2, 9) "
        f"WHEN length({v}) = 12 AND starts_with({v}, '254') THEN {v} "
        f"WHEN length({v}) = 9 THEN '254' || {v} END"
    )


PHONE_NORMALIZE_SQL = f"""
SELECT phone_number, {canonical_phone_sql("phone_number")} AS canonical,
       ({canonical_phone_sql("phone_number")}) IS NOT NULL AS valid, count(*) AS occurrences
FROM checkouts GROUP BY phone_number
"""

ORDERS_NEWEST_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS position,
       id, order_id, customer_phone, total_amount, payment_status, order_status, items, items AS items_data, created_at
FROM shop_orders
"""

_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def whole_amount_sql(column: str) -> str:
    """DuckDB expression: the text as DECIMAL(10,2) when it is wholly one decimal number, else NULL."""
    t = rf"regexp_replace({column}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
    wide = f"round(try_cast({t} AS DECIMAL(38,18)), 2)"
    return f"CASE WHEN regexp_matches({t}, '^{_DECIMAL}$') AND abs({wide}) < 100000000 THEN {wide}::DECIMAL(10,2) END"


# Checkout decisions in SQL: reasons in order, first valid submission per reference, stored ids refused.
CHECKOUT_DECISIONS_CTE = f"""
c AS (SELECT DISTINCT * FROM checkouts),
v AS (SELECT *, {canonical_phone_sql("phone_number")} AS canonical_phone, {whole_amount_sql("amount")} AS amount_value FROM c),
r AS (
  SELECT *, CASE
    WHEN canonical_phone IS NULL THEN 'invalid_phone'
    WHEN external_reference IS NULL OR customer_name IS NULL OR delivery_address IS NULL OR items IS NULL THEN 'missing_field'
    WHEN length(external_reference) > 50 OR length(customer_name) > 255 OR length(phone_number) > 20 THEN 'too_long'
    WHEN amount_value IS NULL THEN 'bad_amount'
    WHEN NOT json_valid(items) THEN 'bad_items' END AS reason
  FROM v
),
w AS (
  SELECT *, coalesce(reason IS NULL
        AND row_number() OVER (PARTITION BY external_reference, reason IS NULL ORDER BY ts, seq) = 1
        AND external_reference NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL), false) AS accepted
  FROM r
),
decisions AS (
  SELECT *, CASE WHEN accepted THEN 'accepted' ELSE 'rejected' END AS outcome,
         CASE WHEN accepted THEN NULL ELSE coalesce(reason, 'duplicate_reference') END AS final_reason
  FROM w
)
"""

CHECKOUT_INGEST_SQL = f"""
WITH {CHECKOUT_DECISIONS_CTE}
SELECT seq, external_reference, outcome, final_reason AS reason, canonical_phone FROM decisions
"""

ORDER_INSERT_SQL = f"""
WITH {CHECKOUT_DECISIONS_CTE}
SELECT (SELECT coalesce(max(id), 0) FROM shop_orders) + row_number() OVER (ORDER BY ts, seq) AS id,
       external_reference AS order_id, customer_name, phone_number AS customer_phone, NULL::VARCHAR AS customer_email,
       delivery_address, amount_value AS total_amount, 'pending' AS payment_status, 'pending' AS order_status, ts AS created_at
FROM decisions WHERE accepted
"""

PAYMENT_REQUEST_EXPORT_SQL = f"""
WITH {CHECKOUT_DECISIONS_CTE}
SELECT external_reference AS order_id, canonical_phone AS phone_number, amount, external_reference,
       'https://shop.example/api/payments/callback' AS callback_url, external_reference AS meta_order_id,
       customer_name AS meta_customer_name, delivery_address AS meta_delivery_address
FROM decisions WHERE accepted
"""

DUPLICATE_CHECKOUTS_SQL = f"""
WITH {CHECKOUT_DECISIONS_CTE},
g AS (
  SELECT external_reference, count(*) AS submissions, count(*) FILTER (WHERE reason IS NULL) AS valid_submissions,
         external_reference IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) AS stored_before,
         max(seq) FILTER (WHERE accepted) AS winner_seq, min(ts) AS first_ts, max(ts) AS last_ts
  FROM decisions WHERE external_reference IS NOT NULL GROUP BY external_reference
)
SELECT * FROM g WHERE submissions >= 2 OR stored_before
"""

ORDER_ITEMS_JSON_SQL = r"""
WITH c AS (SELECT DISTINCT seq, items FROM checkouts),
v AS (SELECT *, coalesce(items IS NOT NULL AND json_valid(items), false) AS items_valid FROM c)
SELECT seq, items_valid,
       CASE WHEN items_valid THEN CASE json_type(items::JSON)
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END AS items_kind,
       CASE WHEN items_valid THEN regexp_replace(items, '("(?:[^"\\]|\\.)*")|[ \t\n\r]+', '\1', 'g') END AS items_canonical
FROM v
"""

BASKET_PRODUCT_DEMAND_SQL = f"""
WITH {CHECKOUT_DECISIONS_CTE},
lines AS (
  SELECT seq, ts, unnest(CAST(json_extract(items, '$[*]') AS JSON[])) AS line
  FROM decisions WHERE accepted AND json_type(items::JSON) = 'ARRAY'
),
typed AS (
  SELECT seq, ts, CAST(json_extract(line, '$.id') AS BIGINT) AS product_id, CAST(json_extract(line, '$.quantity') AS BIGINT) AS q
  FROM lines WHERE json_type(line) = 'OBJECT'
    AND json_type(line, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(line, '$.quantity') IN ('UBIGINT', 'BIGINT')
)
SELECT CAST(ts AS DATE) AS day, product_id, sum(q)::BIGINT AS units, count(DISTINCT seq) AS orders, count(*) AS lines
FROM typed GROUP BY 1, 2
"""

BASKET_AMOUNT_MISMATCH_SQL = f"""
WITH {CHECKOUT_DECISIONS_CTE},
acc AS (SELECT * FROM decisions WHERE accepted),
lines AS (
  SELECT seq, unnest(CAST(json_extract(items, '$[*]') AS JSON[])) AS line
  FROM acc WHERE json_type(items::JSON) = 'ARRAY'
),
totals AS (
  SELECT seq, round(sum(CAST(json_extract(line, '$.price') AS DECIMAL(24,6)) * CAST(json_extract(line, '$.quantity') AS DECIMAL(24,6))), 2)::DECIMAL(20,2) AS basket_total
  FROM lines WHERE json_type(line) = 'OBJECT'
    AND json_type(line, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_type(line, '$.quantity') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  GROUP BY seq
)
SELECT a.external_reference AS order_id, a.amount_value AS amount, t.basket_total,
       (a.amount_value::DECIMAL(20,2) - t.basket_total)::DECIMAL(20,2) AS difference
FROM acc a LEFT JOIN totals t USING (seq)
WHERE t.basket_total IS NULL OR a.amount_value::DECIMAL(20,2) <> t.basket_total
"""
