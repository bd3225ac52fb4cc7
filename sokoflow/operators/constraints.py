"""Declared tables and their column rules: creating absent tables and reporting broken rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.plans.snapshots import hadoop_fs
from sokoflow.session import new_output_dir
from sokoflow.sources.schemas import LENGTH_LIMITS, TABLES
from sokoflow.sources.tables import read_table, table_path

# Columns that must be present, per stored table.
REQUIRED = {
    "products": ["title", "price"],
    "shop_orders": ["order_id", "customer_name", "customer_phone", "delivery_address", "items", "total_amount"],
    "notifications": ["customer_phone", "message"],
    "admin_users": ["email", "password_hash"],
}
UNIQUE = {"shop_orders": ["order_id"], "admin_users": ["email"]}


def _has_table(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def ensure_tables(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """Create each absent table empty with its declared schema; leave existing ones untouched.

    Returns one row per table: table_name, created, row_count after the run.
    """
    rows = []
    for name, path in locations.items():
        if _has_table(spark, path):
            rows.append((name, False, spark.read.schema(TABLES[name]).parquet(path).count()))
        else:
            spark.createDataFrame([], TABLES[name]).write.mode("errorifexists").parquet(path)
            rows.append((name, True, 0))
    return spark.createDataFrame(rows, "table_name string, created boolean, row_count bigint")


def broken_rules(table: str, df: DataFrame) -> DataFrame:
    """One row per broken rule per row: table_name, row_id, rule (column_required, column_too_long, column_not_unique)."""
    checks = []
    for c in REQUIRED.get(table, []):
        checks.append((f"{c}_required", F.col(c).isNull()))
    for c, limit in LENGTH_LIMITS.get(table, {}).items():
        checks.append((f"{c}_too_long", F.coalesce(F.length(c) > limit, F.lit(False))))
    flagged = df.select(
        "id", F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks]), lambda r: r.isNotNull()).alias("rules")
    )
    out = flagged.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.explode("rules").alias("rule"))
    for c in UNIQUE.get(table, []):
        dup = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
        out = out.unionByName(
            df.join(dup.select(c), c, "left_semi").select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit(f"{c}_not_unique").alias("rule"))
        )
    return out


def run_typed_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ensure the four stored tables: the given folder's tables are kept, absent ones are created under ``out_dir``."""
    out = out_dir or new_output_dir(spark, "typed_tables")
    locations = {}
    for name in ("products", "shop_orders", "notifications", "admin_users"):
        given = table_path(base_dir, name)
        locations[name] = given if _has_table(spark, given) else f"{out}/{name}"
    return ensure_tables(spark, locations)


def run_row_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = [broken_rules(t, read_table(spark, base_dir, t)) for t in ("products", "shop_orders", "notifications")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _rules_sql() -> str:
    parts = []
    for table in ("products", "shop_orders", "notifications"):
        for c in REQUIRED.get(table, []):
            parts.append(f"SELECT '{table}' AS table_name, id AS row_id, '{c}_required' AS rule FROM {table} WHERE {c} IS NULL")
        for c, limit in LENGTH_LIMITS.get(table, {}).items():
            parts.append(f"SELECT '{table}', id, '{c}_too_long' FROM {table} WHERE length({c}) > {limit}")
        for c in UNIQUE.get(table, []):
            parts.append(
                f"SELECT '{table}', id, '{c}_not_unique' FROM {table} WHERE {c} IN "
                f"(SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
            )
    return "\nUNION ALL\n".join(parts)


ROW_CONSTRAINTS_SQL = _rules_sql()
