"""Centroid clustering of integer vectors with lower bounds from pivot pairs.

For points q and o and two pivots p and s, Ptolemy's inequality gives
d(q,o) >= |d(q,p) d(o,s) - d(q,s) d(o,p)| / d(p,s).  Distances from every
vector to the pivots are computed once and stored; centroids, which are few,
are measured afresh in each round.  Centroids whose bound is above the best
distance found are skipped, all others are compared in exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.corpus import stored
from cartlens.sources.tables import read_table

ROUNDING = 1e-9  # far above the error of a bound computed in doubles
LARGEST_LONG = (1 << 63) - 1


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, vector): each component x of complete vectors as the integer floor(scale * x).

    Vectors of another length or with null, NaN or infinite components are
    left out.  Integers are held within the range whose squared distances
    fit 64 bits (134,217,728 either way for 64 dimensions).
    """
    limit = min(isqrt((1 << 62) // dimensions) // 2, (1 << 31) - 1)
    complete = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))

    def whole(x):
        scaled = F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(limit))), F.lit(-float(limit))))
        return scaled.cast("int")

    kept = vectors.where(F.when(F.size("embedding") == dimensions, complete).otherwise(False))
    return kept.select("vec_id", F.transform("embedding", whole).alias("vector"))


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """One row per point, one column per other."""
    return np.stack([np.square(points - other).sum(axis=1) for other in others], axis=1)


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Squared lower bounds of the distances between vectors and centroids.

    Pivots 0 and 1 are a pair, 2 and 3 the next and so on.
    """
    near, pivot_gaps = np.sqrt(to_pivots), np.sqrt(squared_distances(pivots, pivots))
    far = np.sqrt(squared_distances(centroids, pivots))
    bounds = np.zeros((len(to_pivots), len(centroids)))
    for p in range(0, len(pivots) - 1, 2):
        s = p + 1
        if pivot_gaps[p, s]:
            one, two = near[:, [p]] * far[:, s], near[:, [s]] * far[:, p]
            np.maximum(bounds, (np.abs(one - two) - ROUNDING * (one + two)) / pivot_gaps[p, s], out=bounds)
    return np.square(bounds) * (1 - ROUNDING)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each vector's nearest centroid; of equally near ones the smallest number."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    cluster = bounds.argmin(axis=1)
    distance = np.square(vectors - centroids[cluster]).sum(axis=1)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= distance) & (cluster != number))
        found = np.square(vectors[rows] - centroid).sum(axis=1)
        better = (found < distance[rows]) | ((found == distance[rows]) & (number < cluster[rows]))
        cluster[rows[better]], distance[rows[better]] = number, found[better]
    return cluster, distance


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            gaps = squared_distances(matrix(batch.column(1)), pivots)
            ends = np.arange(len(gaps) + 1, dtype=np.int32) * len(pivots)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(gaps.ravel()))], ["vec_id", "vector", "to_pivots"]
            )

    return vectors.mapInArrow(measure, "vec_id long, vector array<int>, to_pivots array<long>")


def moved_centroids(measured: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid moved to floor(sum / count) of its vectors; one without vectors stays.

    A task sends one row per centroid and component, whatever it read.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in filter(len, batches):
            vectors = matrix(batch.column(0))
            cluster, _ = nearest(vectors, matrix(batch.column(1)), centroids, pivots)
            np.add.at(sums, cluster, vectors)
            counts += np.bincount(cluster, minlength=len(centroids))
        numbers, places = np.indices(sums.shape)
        columns = [numbers.ravel(), places.ravel(), sums.ravel(), np.repeat(counts, sums.shape[1])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "place", "total", "members"])

    parts = measured.select("vector", "to_pivots").mapInArrow(add_up, "cluster long, place long, total long, members long")
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect():
        if row.members:
            moved[row.cluster, row.place] = row.total // row.members
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance), centroids): the nearest centroid of every vector after ``rounds`` moves.

    ``vectors`` has vec_id and embedding; see `whole_vectors` for those left
    out.  The first centroids, which also serve as pivots, are the vectors
    whose id hashes lowest with ``seed``.  ``distance`` is squared.  A vector
    that is repeated counts, and comes back, as often as it occurs; with
    fewer vectors than ``clusters`` there are fewer centroids, and none for
    an empty table.  Other columns are ignored.
    """
    whole = whole_vectors(vectors, dimensions, scale)
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    starts = whole.orderBy(by_hash, "vector").limit(clusters).collect()
    pivots = np.array([row.vector for row in starts], np.int64).reshape(len(starts), dimensions)
    schema = "vec_id long, cluster int, distance long"
    if not starts:
        return vectors.sparkSession.createDataFrame([], schema), pivots
    measured = stored(with_pivot_distances(whole, pivots), "pivot-distances")
    centroids = pivots
    for _ in range(rounds):
        centroids = moved_centroids(measured, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cluster, distance = nearest(matrix(batch.column(1)), matrix(batch.column(2)), centroids, pivots)
            columns = [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return measured.mapInArrow(assign, schema), centroids


def cluster_digests(vectors: DataFrame) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every complete vector.

    Inertia is the sum of squared distances, of a cluster and of all; a sum
    beyond 64 bits is given as the largest 64-bit integer.
    """
    assigned, centroids = cluster_vectors(vectors)
    assigned = stored(assigned, "clusters")
    sums = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("total")).collect()}
    summary = [
        (number, min(sums.get(number, 0), LARGEST_LONG), min(sum(sums.values()), LARGEST_LONG), ",".join(map(str, centroid)))
        for number, centroid in enumerate(centroids.tolist())
    ]
    described = vectors.sparkSession.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid string")
    described = described.withColumn("centroid_sha256", F.sha2(F.col("centroid").cast("binary"), 256)).drop("centroid")
    # One row per centroid, so the broadcast side has a fixed size.
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def run_cluster_digests(spark: SparkSession, root: str) -> DataFrame:
    """Cluster all embeddings."""
    return cluster_digests(read_table(spark, root, "embeddings"))
