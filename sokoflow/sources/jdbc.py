"""The shop tables in a relational database, read and written in parallel over JDBC.

Reads split the table on its ``id`` key into ``num_partitions`` ranges between the smallest and
largest id, so every executor reads one range over its own connection. Arrays, which not every
database stores, travel as JSON text and are parsed back on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sokoflow.sources.schemas import TABLES


def _bounds(spark: SparkSession, url: str, table: str, properties: dict) -> tuple[int, int]:
    q = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=properties).first()
    return int(row[0] or 0), int(row[1] or 0)


def read_jdbc(spark: SparkSession, url: str, table: str, num_partitions: int = 64, properties: dict | None = None) -> DataFrame:
    """Read ``table`` with its declared schema, ``num_partitions`` id ranges in parallel."""
    props = dict(properties or {})
    lo, hi = _bounds(spark, url, table, props)
    raw = spark.read.jdbc(url, table, column="id", lowerBound=lo, upperBound=hi + 1, numPartitions=num_partitions, properties=props)
    raw = raw.toDF(*[c.lower() for c in raw.columns])
    cols = []
    for f in TABLES[table].fields:
        c = F.col(f.name)
        cols.append((F.from_json(c, f.dataType) if isinstance(f.dataType, ArrayType) else c.cast(f.dataType)).alias(f.name))
    return raw.select(*cols)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10000, properties: dict | None = None) -> None:
    """Write ``df`` to ``table``; each partition uses one connection and batched inserts."""
    out = df.select(*[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name) for f in df.schema.fields])
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    out.write.jdbc(url, table, mode=mode, properties=props)
