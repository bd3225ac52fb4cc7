"""Exact k-means of embedding vectors on whole numbers, with distances ruled out by Ptolemy's inequality.

For any four points q, c, s and t, Ptolemy's inequality gives

    d(q, c) * d(s, t) >= | d(q, s) * d(c, t) - d(q, t) * d(c, s) |

so the distances of a vector and of a centroid to two fixed pivots bound their own distance from below. The
pivots are the centroids of the start. Each vector's distances to them are worked out once and stored beside
it; a round only needs those of the new centroids. A centroid whose bound exceeds the distance to one already
measured is passed over, all others are measured exactly. Bounds are rounded down, so the clusters are those of
a full search.

Every round adds up each task's vectors by cluster before anything is shuffled; the new centroids are divided
out on whole numbers of any size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sokoflow.llm.documents import read_named
from sokoflow.plans.materialize import Stages

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
SCALE = 64  # a component becomes the whole number floor(SCALE * x)
LARGEST = 1 << 27  # whole numbers up to this keep every squared distance within 64 bits
ROUNDING = 1e-9  # far above the relative error of a bound


@dataclass(frozen=True)
class Centroids:
    """Current centroids, and what their bounds need: distances to the pivots, and between the pivots of each pair."""

    points: np.ndarray
    to_pivots: np.ndarray
    pairs: list[tuple[int, int, float]]

    def bounds(self, cached: np.ndarray) -> np.ndarray:
        """For vectors with the ``cached`` distances to the pivots, a lower bound of the squared distance to each centroid."""
        best = np.zeros((len(cached), len(self.points)))
        for s, t, apart in self.pairs:
            one, other = np.outer(cached[:, s], self.to_pivots[:, t]), np.outer(cached[:, t], self.to_pivots[:, s])
            np.maximum(best, (np.abs(one - other) - ROUNDING * (one + other)) / apart, out=best)
        return best * best * (1 - ROUNDING)

    def nearest(self, vectors: np.ndarray, cached: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector and its squared distance; of equally near ones the first."""
        bounds = self.bounds(cached)
        cluster = cached[:, : len(self.points)].argmin(axis=1)  # a centroid tends to stay near the pivot it began as
        distance = _squared(vectors, self.points[cluster])
        for c, point in enumerate(self.points):
            left = np.flatnonzero((bounds[:, c] <= distance) & (cluster != c))
            found = _squared(vectors[left], point)
            nearer = (found < distance[left]) | ((found == distance[left]) & (c < cluster[left]))
            cluster[left[nearer]], distance[left[nearer]] = c, found[nearer]
        return cluster, distance


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def _distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([_squared(vectors, p) for p in points], axis=1).astype(float))


def centroids(points: np.ndarray, pivots: np.ndarray) -> Centroids:
    """Bounds use pivots 0 and 1, 2 and 3, and so on; a pair of equal pivots says nothing and is left out."""
    between = _distances(pivots, pivots)
    pairs = [(s, s + 1, float(between[s, s + 1])) for s in range(0, len(pivots) - 1, 2) if between[s, s + 1]]
    return Centroids(points, _distances(points, pivots), pairs)


def _whole_numbers(dimensions: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(vec_id, embedding) comes in; vectors that can be used go out as 32-bit whole numbers."""
    for batch in batches:
        right = pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), dimensions), False)
        ids, lists = batch.column(0).filter(right), batch.column(1).filter(right)
        x = lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
        usable = (np.abs(x) <= LARGEST / SCALE - 1).all(axis=1)
        vectors = np.floor(x[usable] * SCALE).astype("<i4")
        yield pa.RecordBatch.from_arrays([ids.filter(pa.array(usable)), _rows(vectors)], names=["vec_id", "vector"])


def _rows(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values], pa.binary())


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _cache_pivots(pivots: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _matrix(batch.column(1), "<i4", pivots.shape[1]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, _rows(_distances(vectors, pivots))], names=[*batch.schema.names, "to_pivots"])


def _assign(model: Centroids, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        vectors = _matrix(batch.column(1), "<i4", model.points.shape[1]).astype(np.int64)
        yield batch.column(0), vectors, *model.nearest(vectors, _matrix(batch.column(2), "<f8", model.to_pivots.shape[1]))


def _add_up(model: Centroids, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of a task's vectors by cluster and component; component -1 is their number."""
    sums = np.zeros((len(model.points), 1 + model.points.shape[1]), np.int64)
    for _, vectors, cluster, _ in _assign(model, batches):
        np.add.at(sums, cluster, np.insert(vectors, 0, 1, axis=1))
    for cluster in np.flatnonzero(sums[:, 0]):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(sums.shape[1], cluster, np.int32)), pa.array(np.arange(-1, sums.shape[1] - 1, dtype=np.int32)), pa.array(sums[cluster])], names=["cluster", "component", "total"]
        )


def _label(model: Centroids, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, _, cluster, distance in _assign(model, batches):
        yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])


def _moved(cached: DataFrame, model: Centroids) -> np.ndarray:
    """The centroids after one round; one without vectors stays."""
    added = cached.mapInArrow(partial(_add_up, model), "cluster int, component int, total long")
    sums = added.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()  # clusters by components
    total = {(r.cluster, r.component): int(r.total) for r in sums}
    points = model.points.copy()
    for (cluster, component), value in total.items():
        if component >= 0:
            points[cluster, component] = value // total[cluster, -1]
    return points


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS) -> DataFrame:
    """Cluster the vectors of ``embeddings`` (vec_id, embedding).

    Rows (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256): the nearest centroid, the squared
    distance to it, the sums of these over the cluster and over all, and a digest of the centroid. Distances are
    those of the components as ``floor(SCALE * x)``. Vectors of another length are left out, and so are those with
    a null, a NaN or a component of two million or more. The first centroids are the vectors whose digests of
    ``1:<vec_id>`` come first; vectors without an id come last. With fewer vectors than ``clusters``, each is a
    centroid at first. Repeated rows count each time, and an empty table gives no rows.
    """
    stages = Stages(embeddings.sparkSession, "vector_clusters")
    wanted = embeddings.select("vec_id", "embedding")
    kind = wanted.schema["vec_id"].dataType.simpleString()
    whole = wanted.mapInArrow(partial(_whole_numbers, dimensions), f"vec_id {kind}, vector binary")
    digest = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    start = whole.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect()
    if not start:
        return embeddings.sparkSession.createDataFrame([], f"vec_id {kind}, {_RESULT}")
    pivots = _matrix(pa.array([r.vector for r in start]), "<i4", dimensions).astype(np.int64)
    cached = stages.write(whole.mapInArrow(partial(_cache_pivots, pivots), f"vec_id {kind}, vector binary, to_pivots binary"))
    points = pivots
    for _ in range(rounds):
        points = _moved(cached, centroids(points, pivots))
    labelled = stages.write(cached.mapInArrow(partial(_label, centroids(points, pivots)), f"vec_id {kind}, cluster int, distance long"))
    stages.drop(cached)
    inertia = {r.cluster: r.inertia for r in labelled.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points.tolist()]
    of_cluster = F.element_at(F.array(*(F.struct(F.lit(inertia.get(c, 0)).cast("long").alias("inertia"), F.lit(d).alias("digest")) for c, d in enumerate(digests))), F.col("cluster") + 1)
    return labelled.select(
        "vec_id", "cluster", "distance", of_cluster["inertia"].alias("cluster_inertia"), F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster["digest"].alias("centroid_sha256")
    )


_RESULT = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def run_vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return cluster_vectors(read_named(spark, base_dir, "embeddings"))
