"""Centroid clustering of vectors in exact integers, by scalar lookup tables.

Components are turned into integers once. A round then needs no arithmetic per vector: for each
dimension a table holds the squared difference between every integer that occurs and every
centroid, and distances are sums of looked-up rows. Sums and counts of the members come back
per cluster and dimension, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from wikipulse.llm.storage import stored

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
#: Integers beyond this would overflow a distance.
_LARGEST = 1 << 27


def integer_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``, the integers floor(``scale`` * x), of the vectors that have exactly
    ``dimensions`` components, all of them finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where((F.size("embedding") == dimensions) & finite).select("vec_id", whole.alias("v"))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    if len(values) and max(-int(values.min()), int(values.max())) > _LARGEST:
        raise OverflowError(f"components must stay within {_LARGEST} after scaling")
    return values


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest centroid, the smaller number on ties."""
    distances = np.zeros((len(values), len(centroids)), np.int64)
    for d in range(values.shape[1]):
        occurring, place = np.unique(values[:, d], return_inverse=True)
        distances += ((occurring[:, None] - centroids[:, d]) ** 2)[place]
    best = distances.argmin(1)
    return best, distances[np.arange(len(values)), best]


def _first_centroids(vectors: DataFrame, clusters: int, seed: str) -> np.ndarray:
    """The vectors whose seeded ids have the smallest SHA-256, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.where("vec_id IS NOT NULL").orderBy(order, "v").limit(clusters).select("v").collect()
    return np.array([r["v"] for r in rows], np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floored mean of its vectors; one without vectors stays."""
    clusters, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            values = _matrix(batch.column(0), dimensions)
            if len(values):
                best, _ = nearest(values, centroids)
                order = np.argsort(best, kind="stable")
                found, starts = np.unique(best[order], return_index=True)
                sums[found] += np.add.reduceat(values[order], starts)
                counts += np.bincount(best, minlength=clusters)
        used = np.flatnonzero(counts)
        if len(used):
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(used, dimensions), pa.int32()), pa.array(np.tile(np.arange(dimensions), len(used)), pa.int32()),
                                              pa.array(sums[used].reshape(-1)), pa.array(np.repeat(counts[used], dimensions))], names=["cluster", "d", "total", "n"])

    totals = (vectors.select("v").mapInArrow(run, "cluster int, d int, total long, n long")
              .groupBy("cluster", "d").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    moved = centroids.copy()
    for row in totals.collect():  # clusters x dimensions
        moved[row["cluster"], row["d"]] = row["total"] // row["n"]
    return moved


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = nearest(_matrix(batch.column(1), centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType
    return vectors.select("vec_id", "v").mapInArrow(run, T.StructType().add("vec_id", id_type).add("cluster", "integer").add("distance", "long"))


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    scale: int = SCALE, seed: str = "2") -> DataFrame:
    """Per vector: ``vec_id``, ``cluster``, the squared ``distance`` to its centroid, the sum of
    distances in its cluster (``cluster_inertia``) and in all (``inertia``), and ``centroid``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Vectors of another
    length, or with a null or non-finite component, are left out; no vectors give no rows. With
    fewer vectors than ``clusters``, each starts a cluster. Repeated rows count each time; one
    without an id belongs to a cluster but never starts one. Components beyond 2**27 after
    scaling raise an error, since their distances would overflow.
    """
    ready = stored(integer_vectors(vectors, dimensions, scale), "vectors")
    centroids = _first_centroids(ready, clusters, seed)
    if not len(centroids):
        return _assigned(ready.limit(0), np.zeros((1, dimensions), np.int64)).selectExpr(
            "*", "distance AS cluster_inertia", "distance AS inertia", "CAST(NULL AS ARRAY<BIGINT>) AS centroid")
    for _ in range(rounds):
        centroids = _moved(ready, centroids)
    found = stored(_assigned(ready, centroids), "clusters")
    sums = {r["cluster"]: r["n"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    rows = [(k, n, sum(sums.values()), centroids[k].tolist()) for k, n in sums.items()]
    facts = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")

