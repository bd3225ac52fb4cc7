"""JSON in and out: webhook bodies read as text with bad lines quarantined, results written with nulls kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.functions import jsonx as J
from sokoflow.plans.snapshots import write_snapshot
from sokoflow.session import new_output_dir
from sokoflow.sources.tables import read_table
from sokoflow.plans.materialize import materialize


def read_body_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw request bodies stored one per line in text files, as a ``body`` column."""
    return spark.read.text(path).withColumnRenamed("value", "body")


WEBHOOK_ENVELOPE = "seq bigint, ts timestamp, body string"


def read_webhook_log(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """A webhook capture log: text lines, each a JSON envelope with ``seq``, ``ts`` and the raw ``body``.

    Returns (deliveries with seq, ts and body text; lines whose envelope is unreadable). The body
    stays raw text so that the type-strict checks see it exactly as received.
    """
    lines = spark.read.text(path)
    env = F.from_json(F.col("value"), WEBHOOK_ENVELOPE)
    parsed = lines.select(F.col("value").alias("line"), env.alias("e"))
    good = parsed.filter(F.col("e.seq").isNotNull()).select("e.seq", "e.ts", "e.body")
    bad = parsed.filter(F.col("e.seq").isNull()).select("line")
    return good, bad


def parse_bodies(bodies: DataFrame) -> DataFrame:
    """Typed fields of webhook bodies; text that is not one JSON object is marked ``not_json``."""
    v = J.parse(F.col("body"))
    b = bodies.withColumn("__v", v)
    parsed = J.is_object(F.col("__v"))
    keys = F.array_sort(F.array_distinct(F.json_object_keys(F.col("body"))))
    return b.select(
        *[c for c in bodies.columns if c != "body"],
        parsed.alias("parsed"),
        F.when(parsed, keys).alias("fields"),
        F.when(parsed, J.string_member(F.col("__v"), "ExternalReference")).alias("external_reference"),
        F.when(parsed, J.string_member(F.col("__v"), "Status")).alias("status"),
        F.when(parsed, J.json_type(J.member(F.col("__v"), "ResultCode"))).alias("result_code_type"),
        F.when(parsed, J.string_member(F.col("__v"), "MpesaReceiptNumber")).alias("receipt"),
        F.when(~parsed, F.lit("not_json")).alias("reject_reason"),
        "body",
    )


def json_source(spark: SparkSession, log_path: str, out_dir: str) -> DataFrame:
    """Read a webhook capture log as text lines and parse every body; write unparsable bodies and
    unreadable lines to reject folders; return the typed fields."""
    deliveries, bad_lines = read_webhook_log(spark, log_path)
    parsed = materialize(parse_bodies(deliveries.select("seq", "body")))
    write_snapshot(parsed.filter(~F.col("parsed")).select("seq", "body", "reject_reason"), out_dir, "rejects")
    write_snapshot(bad_lines, out_dir, "unreadable_lines")
    return parsed.drop("body")


def run_json_source(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every logged webhook body of the callback table; write the unparsable ones to a reject folder."""
    out = out_dir or new_output_dir(spark, "json_source")
    parsed = materialize(parse_bodies(read_table(spark, base_dir, "payment_callbacks").select("seq", "body")))
    write_snapshot(parsed.filter(~F.col("parsed")).select("seq", "body", "reject_reason"), out, "rejects")
    return parsed.drop("body")


def json_document(df: DataFrame, json_columns: tuple[str, ...] = ()) -> DataFrame:
    """One JSON object per row with every column present: decimals as two-decimal strings,
    timestamps as ISO-8601 UTC text, and ``json_columns`` embedded as JSON values."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        t = f.dataType.simpleString()
        if f.name in json_columns:
            c = F.try_parse_json(c)
        elif t.startswith("decimal"):
            c = c.cast("string")
        elif t == "timestamp":
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        fields.append(c.alias(f.name))
    return df.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


def write_json(df: DataFrame, path: str, json_columns: tuple[str, ...] = ()) -> str:
    json_document(df, json_columns).write.mode("errorifexists").text(path)
    return path


def run_json_sink(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write stored orders as JSON objects keeping nulls, then read them back and count keys and nulls."""
    out = out_dir or new_output_dir(spark, "json_sink")
    path = write_json(read_table(spark, base_dir, "shop_orders"), f"{out}/shop_orders", ("items",))
    back = spark.read.text(path).select(F.from_json("value", "map<string,string>").alias("m"))
    return back.select(
        F.col("m")["order_id"].alias("order_id"),
        F.size(F.map_keys("m")).cast("int").alias("field_count"),
        F.size(F.filter(F.map_values("m"), lambda x: x.isNull())).cast("int").alias("null_fields"),
    )

_ORDER_COLUMNS = [
    "id", "order_id", "customer_name", "customer_phone", "customer_email", "delivery_address", "items", "total_amount",
    "payment_reference", "mpesa_receipt", "payment_status", "order_status", "estimated_delivery", "receipt_number", "created_at",
]

# Keys and null values per written order; the basket counts as null when it is not a JSON value or is JSON null.
JSON_SINK_SQL = (
    "SELECT order_id, 15 AS field_count, CAST("
    + " + ".join(
        "(CASE WHEN items IS NULL OR NOT json_valid(items) OR json_type(CASE WHEN json_valid(items) THEN items END::JSON) = 'NULL' THEN 1 ELSE 0 END)"
        if c == "items"
        else f"({c} IS NULL)::INTEGER"
        for c in _ORDER_COLUMNS
    )
    + " AS INTEGER) AS null_fields FROM shop_orders"
)

JSON_SOURCE_SQL = """
WITH v AS (SELECT seq, CASE WHEN json_valid(body) THEN body END::JSON AS j FROM payment_callbacks),
p AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS parsed FROM v)
SELECT seq, parsed,
  CASE WHEN parsed THEN list_sort(list_distinct(json_keys(j))) END AS fields,
  CASE WHEN parsed AND json_type(j, '$.ExternalReference') = 'VARCHAR' THEN json_extract_string(j, '$.ExternalReference') END AS external_reference,
  CASE WHEN parsed AND json_type(j, '$.Status') = 'VARCHAR' THEN json_extract_string(j, '$.Status') END AS status,
  CASE WHEN parsed THEN CASE json_type(j, '$.ResultCode') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
       WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN NULL THEN NULL ELSE 'number' END END AS result_code_type,
  CASE WHEN parsed AND json_type(j, '$.MpesaReceiptNumber') = 'VARCHAR' THEN json_extract_string(j, '$.MpesaReceiptNumber') END AS receipt,
  CASE WHEN NOT parsed THEN 'not_json' END AS reject_reason
FROM p
"""
