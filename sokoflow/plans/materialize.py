"""Cutting lineage by writing an intermediate result as a Parquet table in the shared folder.

A written table is computed once, survives the loss of any executor, and is read back with column
statistics that adaptive execution uses to plan the following joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sokoflow.plans.snapshots import hadoop_fs
from sokoflow.session import new_output_dir


_written: ContextVar[list[str] | None] = ContextVar("stage_tables_to_delete", default=None)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    path = new_output_dir(df.sparkSession, f"stages/{name}")
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the stage tables that ``materialize`` writes inside this block when the block ends, also by an error.

    For runs that write all their results: a DataFrame that still reads a stage fails after the block.
    """
    written: list[str] = []
    token = _written.set(written)
    try:
        yield
    finally:
        _written.reset(token)
        for path in written:
            fs, p = hadoop_fs(spark, path)
            fs.delete(p, True)


class Stages:
    """The stage tables of one run, so that those no longer read can be deleted before the run ends.

    Only folders this object wrote are ever deleted. A stage that a returned DataFrame still reads
    has to stay: name it in ``keep`` when dropping the rest.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._root, self._paths = spark, new_output_dir(spark, f"stages/{job}"), {}

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self._root}/{len(self._paths):04d}"
        df.write.mode("errorifexists").parquet(path)
        out = self._spark.read.parquet(path)
        self._paths[id(out)] = (path, out)
        return out

    def drop(self, *stages: DataFrame) -> None:
        for stage in stages:
            path, _ = self._paths[id(stage)]
            if path is not None:
                fs, p = hadoop_fs(self._spark, path)
                fs.delete(p, True)
                self._paths[id(stage)] = (None, stage)

    def drop_all(self, keep: tuple[DataFrame, ...] = ()) -> None:
        kept = {id(k) for k in keep}
        self.drop(*(stage for _, stage in list(self._paths.values()) if id(stage) not in kept))
