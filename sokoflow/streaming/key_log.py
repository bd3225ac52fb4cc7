"""A log of keyed rows that a stream appends to, from which a batch reads only the rows of its own keys.

Every micro-batch appends a run of rows. Whenever ``FAN`` runs in a row are complete they are merged into
a longer one, and ``FAN`` of those into a longer one still, so that any history consists of few runs: at most
``FAN - 1`` of each length. A merged run is dealt by the hash of its key into slices of equal size, one
folder each. A lookup opens only the slices its keys fall in. What it reads grows with the number of keys
and the logarithm of the history, not with the history.

Which runs there are follows from the number of the batch alone. A batch that is retried after a failure
writes the same runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.plans.snapshots import hadoop_fs

FAN = 8
SLICE_ROWS = 50_000
LOOKUP_KEYS = 10_000  # with more keys than this, a lookup reads every slice


class KeyLog:
    """Rows of ``schema`` (a DDL string) with a string column ``key``, in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, fan: int = FAN, slice_rows: int = SLICE_ROWS):
        self._spark, self._path, self._schema, self._fan, self._slice_rows = spark, path, schema, fan, slice_rows

    def _folders(self, path: str) -> list[str]:
        fs, folder = hadoop_fs(self._spark, path)
        return [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()] if fs.exists(folder) else []

    def _batch(self, batch: int) -> str:
        return f"{self._path}/batches/{batch:09d}"

    def _run(self, first: int, size: int) -> str:
        return self._batch(first) if size == 1 else f"{self._path}/merged/{first:09d}-{first + size - 1:09d}"

    def _runs(self, end: int) -> list[str]:
        """The longest complete runs that make up the batches before ``end``."""
        runs = []
        while end:
            size = 1
            while end % (size * self._fan) == 0:
                size *= self._fan
            end -= size
            runs.append(self._run(end, size))
        return runs

    def _read(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths) if paths else self._spark.createDataFrame([], self._schema)

    def _write_slices(self, rows: DataFrame, path: str) -> None:
        slices = rows.count() // self._slice_rows + 1
        dealt = rows.withColumn("slice", F.pmod(F.xxhash64("key"), F.lit(slices))).repartition("slice").sortWithinPartitions("slice", "key")
        dealt.write.mode("overwrite").partitionBy("slice").parquet(f"{path}/of={slices}")

    def load(self, rows: DataFrame) -> None:
        """Put rows before those of all batches, unless a complete load is there already."""
        path = f"{self._path}/loaded"
        fs, done = hadoop_fs(self._spark, f"{path}/_loaded")
        if not fs.exists(done):
            self._write_slices(rows, path)
            fs.create(done).close()

    def append(self, rows: DataFrame, batch: int) -> None:
        """Write the rows of a batch; a second attempt replaces the first."""
        rows.sortWithinPartitions("key").write.mode("overwrite").parquet(self._batch(batch))

    def merge(self, batch: int) -> None:
        """Merge the runs that ``batch`` completes; call it once the batch has done all else."""
        size, end = self._fan, batch + 1
        while end % size == 0:
            shorter = [self._run(end - size + i * size // self._fan, size // self._fan) for i in range(self._fan)]
            rows = self._read([p for run in shorter for p in self._slices_of(run, None)])
            self._write_slices(rows, self._run(end - size, size))
            size *= self._fan

    def _slices_of(self, run: str, hashes: list[int] | None) -> list[str]:
        """The folders of a run that can hold keys with these hashes (None: all)."""
        inside = self._folders(run)
        if not inside:  # a batch, in one piece
            fs, folder = hadoop_fs(self._spark, run)
            return [run] if fs.exists(folder) else []
        path, slices = f"{run}/{inside[0]}", int(inside[0].removeprefix("of="))
        wanted = None if hashes is None else {f"slice={h % slices}" for h in hashes}
        return [f"{path}/{s}" for s in self._folders(path) if wanted is None or s in wanted]

    def lookup(self, keys: DataFrame, upto: int) -> DataFrame:
        """The rows, loaded or of batches up to ``upto``, whose key is in the column ``key`` of ``keys``."""
        found = [r.h for r in keys.select(F.xxhash64("key").alias("h")).distinct().limit(LOOKUP_KEYS + 1).collect()]
        hashes = found if len(found) <= LOOKUP_KEYS else None
        runs = [f"{self._path}/loaded", self._batch(upto), *self._runs(upto)]
        rows = self._read([p for run in runs for p in self._slices_of(run, hashes)])
        return rows.join(keys.select("key"), "key", "left_semi")

    def appended(self) -> DataFrame:
        """The rows of all batches."""
        return self._spark.read.schema(self._schema).option("recursiveFileLookup", "true").parquet(f"{self._path}/batches")
