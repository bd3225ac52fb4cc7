"""Tables published by the day their rows were created, so that a run writes only the days it changed.

Each version folder holds the changed days alone. What the table consists of is a list of day folders, each in
the version that last wrote it; whoever publishes the table keeps that list. Nothing written is touched again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sokoflow.plans.snapshots import hadoop_fs, write_snapshot

DAY = "created_day"
UNDATED = "undated"

Days = dict[str, str]


def day_of(time: str) -> Column:
    """The UTC day of a time as text; rows without a time share a day of their own."""
    return F.coalesce(F.date_format(time, "yyyy-MM-dd"), F.lit(UNDATED))


def write_days(df: DataFrame, changed: DataFrame, before: Days | None, root: str, name: str) -> Days:
    """Write the days of ``df`` that ``changed`` (column ``created_at``) names, and return where each day of the table now is.

    ``before`` says where they were; without it, every day is written.
    """
    spark, rows = df.sparkSession, df.withColumn(DAY, day_of("created_at"))
    days = None
    if before is not None:
        days = {r.day for r in changed.select(day_of("created_at").alias("day")).distinct().collect()}  # one short text a day
        rows = rows.filter(F.col(DAY).isin(*days)) if days else rows.limit(0)
    # A day is one file or, if it is large, several.
    path = write_snapshot(rows.hint("rebalance", DAY), root, name, [DAY])
    fs, folder = hadoop_fs(spark, path)
    written = [s.getPath().getName().removeprefix(f"{DAY}=") for s in fs.listStatus(folder) if s.isDirectory()]
    kept = {day: where for day, where in (before or {}).items() if day not in (days or ())}
    return kept | {day: f"{path}/{DAY}={day}" for day in written}


def read_days(spark: SparkSession, schema: StructType, days: Days) -> DataFrame:
    return spark.read.schema(schema).parquet(*days.values()) if days else spark.createDataFrame([], schema)
