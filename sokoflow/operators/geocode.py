"""Address lookups: stored reverse-geocoder replies turned into one delivery address line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.functions import jsonx as J
from sokoflow.plans.snapshots import write_snapshot
from sokoflow.session import new_output_dir
from sokoflow.sources.tables import read_table
from sokoflow.plans.materialize import materialize

# Address parts joined into one line, in this order.
ADDRESS_PARTS = ["house_number", "road", "neighbourhood", "suburb", "city", "county", "country"]
DEFAULT_ADDRESS = "Nairobi, Kenya"


def valid_coordinates(lat: Column, lon: Column) -> Column:
    """Both coordinates present as non-empty text; nothing is trimmed or range-checked."""
    return F.coalesce((F.length(lat) > 0) & (F.length(lon) > 0), F.lit(False))


def coordinate_filter(replies: DataFrame) -> DataFrame:
    return replies.select("seq", "lat", "lon", valid_coordinates(F.col("lat"), F.col("lon")).alias("valid"))


def format_address(body: Column) -> tuple[Column, Column]:
    """(address, error) of one reply body."""
    v = J.parse(body)
    addr = J.member(v, "address")
    parts = [J.truthy_string(addr, p) for p in ADDRESS_PARTS]
    joined = F.concat_ws(", ", *parts)
    display = J.truthy_string(v, "display_name")
    has_address = J.is_object(v) & J.truthy(v, "address")
    address = (
        F.when(v.isNull(), F.lit(DEFAULT_ADDRESS))
        .when(has_address, joined)
        .when(J.is_object(v) & display.isNotNull(), display)
        .otherwise(F.lit(DEFAULT_ADDRESS))
    )
    return address, v.isNull()


def address_format(replies: DataFrame) -> DataFrame:
    address, error = format_address(F.col("body"))
    return replies.filter(valid_coordinates(F.col("lat"), F.col("lon"))).select("seq", address.alias("address"), error.alias("error"))


def address_lookup_batch(replies: DataFrame) -> DataFrame:
    address, error = format_address(F.col("body"))
    ok = valid_coordinates(F.col("lat"), F.col("lon"))
    return replies.select(
        "seq", F.when(ok, "resolved").otherwise("rejected").alias("outcome"),
        F.when(ok, address).alias("address"), F.when(ok, error).alias("error"), F.when(ok, F.col("body")).alias("raw"),
    )


def run_coordinate_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return coordinate_filter(read_table(spark, base_dir, "geocode_replies"))


def run_address_format(spark: SparkSession, base_dir: str) -> DataFrame:
    return address_format(read_table(spark, base_dir, "geocode_replies"))


def run_address_lookup_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resolve every lookup; write resolved addresses and rejected lookups separately."""
    out = out_dir or new_output_dir(spark, "address_lookup_batch")
    result = materialize(address_lookup_batch(read_table(spark, base_dir, "geocode_replies")))
    write_snapshot(result.filter(F.col("outcome") == "resolved"), out, "resolved_addresses")
    write_snapshot(result.filter(F.col("outcome") == "rejected").select("seq", "outcome"), out, "rejected_lookups")
    return result


# ---------------------------------------------------------------- reference SQL (DuckDB)

COORDINATE_FILTER_SQL = """
SELECT seq, lat, lon, coalesce(length(lat) > 0 AND length(lon) > 0, false) AS valid FROM geocode_replies
"""

_PARTS_SQL = ", ".join(
    f"CASE WHEN json_type(j, '$.address.{p}') = 'VARCHAR' AND json_extract_string(j, '$.address.{p}') <> '' "
    f"THEN json_extract_string(j, '$.address.{p}') END"
    for p in ADDRESS_PARTS
)
_ADDRESS_CTE = f"""
v AS (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS j FROM geocode_replies),
a AS (
  SELECT *, coalesce(length(lat) > 0 AND length(lon) > 0, false) AS valid,
    CASE WHEN j IS NULL THEN 'Nairobi, Kenya'
         WHEN json_type(j) = 'OBJECT' AND (CASE json_type(j, '$.address')
              WHEN 'VARCHAR' THEN json_extract_string(j, '$.address') <> ''
              WHEN 'BOOLEAN' THEN json_extract_string(j, '$.address') = 'true'
              WHEN 'OBJECT' THEN true WHEN 'ARRAY' THEN true
              WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.address') AS DOUBLE) <> 0
              WHEN 'BIGINT' THEN CAST(json_extract(j, '$.address') AS DOUBLE) <> 0
              WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.address') AS DOUBLE) <> 0
              ELSE false END) THEN concat_ws(', ', {_PARTS_SQL})
         WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.display_name') = 'VARCHAR' AND json_extract_string(j, '$.display_name') <> ''
              THEN json_extract_string(j, '$.display_name')
         ELSE 'Nairobi, Kenya' END AS address,
    j IS NULL AS error
  FROM v
)
"""

ADDRESS_FORMAT_SQL = f"WITH {_ADDRESS_CTE} SELECT seq, address, error FROM a WHERE valid"

ADDRESS_LOOKUP_BATCH_SQL = f"""
WITH {_ADDRESS_CTE}
SELECT seq, CASE WHEN valid THEN 'resolved' ELSE 'rejected' END AS outcome,
       CASE WHEN valid THEN address END AS address, CASE WHEN valid THEN error END AS error, CASE WHEN valid THEN body END AS raw
FROM a
"""
