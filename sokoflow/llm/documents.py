"""Reading the document tables, and small helpers that the text operators share.

A word is a run of characters other than the six ASCII white-space characters; that is what
``bytes.split()`` gives on UTF-8 text, and ``words`` says the same as a column expression.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"


def read_documents(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    docs = read_named(spark, base_dir, "documents")
    return docs.select(*columns) if columns else docs


def read_named(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def unused_names(docs: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores in front as it takes to differ from the columns of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    most = max((len(c) - len(c.lstrip("_")) for c in taken), default=0)
    return [n if n.lower() not in taken else "_" * (most + 1) + n for n in names]


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold 0..folds-1 of a document, by the CRC-32 of its id as text; a null id is in no fold."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")), F.lit(folds))


def is_fold(doc_id: str, folds: int, wanted: int) -> Column:
    """Whether the document is in the held-out fold; false for a null id."""
    return F.coalesce(fold(doc_id, folds) == wanted, F.lit(False))


def words(text: Column) -> Column:
    """The words of a text as an array; null and empty texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")


def utf8(batch: pa.RecordBatch, column: str) -> Iterable[bytes]:
    """The texts of an Arrow batch as UTF-8 bytes, one at a time; null gives empty bytes."""
    values = batch.column(batch.schema.get_field_index(column))
    return ((v.as_buffer().to_pybytes() if v.is_valid else b"") for v in values.cast(pa.large_binary()))
