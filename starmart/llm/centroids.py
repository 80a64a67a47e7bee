"""Exact k-means over whole-number vectors, skipping most distances by bounds from centroid history.

Every vector remembers its distance to each centroid and the round in which it was measured. A
centroid has since moved by the norm of its total displacement, so the distance has changed by no
more than that. Displacements are taken from the history of centroids instead of being summed
up round by round, which keeps the bounds tight when centroids move to and fro. Only where the
bounds can't tell the nearest centroid are distances measured again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import stored
from starmart.sources.tables import read_table

DIMENSIONS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
#: Whole components stay below this, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
#: Share by which bounds are widened, far above the rounding error of the distances.
SLACK = 1e-9

STATE = "vec_id long, point array<int>, cluster int, distances array<double>, measured array<int>"


def whole_points(rows: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id and ``point``, floor(scale * component), of the vectors that have ``dimensions`` components.

    Vectors that are null or hold a component that is null, not finite, or at least LARGEST after
    scaling are left out. Repeated rows count each.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    sound = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    kept = rows.where((F.size("embedding") == dimensions) & sound)
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("point"))


def first_centroids(points: DataFrame, clusters: int, seed: int = 3) -> np.ndarray:
    """The points with the smallest hashes of seed and id; fewer if there are fewer points."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = points.select(order.alias("hash"), "point").orderBy("hash", "point").limit(clusters).collect()
    return np.array([r["point"] for r in chosen], np.int64)


def _squared(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = points - centroid
    return np.einsum("ij,ij->i", apart, apart)


def nearest(points: np.ndarray, cluster: np.ndarray, distances: np.ndarray, measured: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Clusters of points under the last centroids of ``history``; ties go to the smaller number.

    ``distances`` and ``measured`` (points x centroids) hold the last distances and their rounds, and
    are brought up to date where bounds failed. ``history`` is rounds x centroids x components.
    """
    now, numbers = len(history) - 1, np.arange(history.shape[1])
    moved = np.linalg.norm((history[now] - history).astype(float), axis=2)[measured, numbers]
    low, high = (distances - moved) * (1 - SLACK) - SLACK, (distances + moved) * (1 + SLACK) + SLACK
    most = high[np.arange(len(points)), cluster]
    unsure = low <= most[:, None]
    unsure[unsure.sum(axis=1) == 1] = False  # only the own centroid can be nearest
    squares = np.full(distances.shape, np.iinfo(np.int64).max)
    for j in numbers:
        rows = np.flatnonzero(unsure[:, j])
        squares[rows, j] = _squared(points[rows], history[now, j])
        distances[rows, j], measured[rows, j] = np.sqrt(squares[rows, j]), now
    return np.where(unsure.any(axis=1), squares.argmin(axis=1), cluster)


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel(), kind))


def _assigner(history: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Brings the state of vectors up to the last round of ``history``; the first round measures all."""

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, k = batch.num_rows, history.shape[1]
            points = _matrix(batch["point"], n).astype(np.int64)
            if "cluster" in batch.schema.names:
                cluster = batch["cluster"].to_numpy()
                distances, measured = _matrix(batch["distances"], n).copy(), _matrix(batch["measured"], n).copy()
                cluster = nearest(points, cluster, distances, measured, history)
            else:
                squares = np.stack([_squared(points, c) for c in history[-1]], axis=1)
                cluster, distances, measured = squares.argmin(axis=1), np.sqrt(squares), np.zeros((n, k), np.int32)
            columns = [batch["vec_id"], batch["point"], pa.array(cluster, pa.int32()), _lists(distances, pa.float64()), _lists(measured, pa.int32())]
            yield pa.record_batch(columns, ["vec_id", "point", "cluster", "distances", "measured"])

    return assigned


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Row counts and component sums of each cluster, once for each task."""
    counts: dict[int, int] = {}
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        points, cluster = _matrix(batch["point"], batch.num_rows), batch["cluster"].to_numpy()
        for j in np.unique(cluster).tolist():
            own = points[cluster == j]
            counts[j] = counts.get(j, 0) + len(own)
            sums[j] = sums.get(j, 0) + own.sum(axis=0, dtype=np.int64)
    rows = [(j, i, counts[j], total) for j, own in sums.items() for i, total in enumerate(own.tolist())]
    if rows:
        columns = zip(*rows, strict=True)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.int32(), pa.int64(), pa.int64()], strict=True)], ["cluster", "component", "n", "total"])


def _means(state: DataFrame, before: np.ndarray) -> np.ndarray:
    """Componentwise floor of each cluster's mean; clusters without vectors keep their centroid."""
    sums = state.select("point", "cluster").mapInArrow(_sums, "cluster int, component int, n long, total long").groupBy("cluster", "component")
    after = before.copy()
    for r in sums.agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():  # clusters x components rows
        after[r["cluster"], r["component"]] = int(r["total"]) // r["n"]
    return after


def cluster_points(points: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster and distance (squared) of every point, and the final centroids.

    ``points``: vec_id, point (whole numbers, all of one length). A round's state is kept by Spark
    until the next one is there. If an executor is lost, its share is computed anew from the stored
    points through the rounds so far, with the same result, as the centroids of all rounds are fixed.
    An empty table gives no rows and no centroids.
    """
    points = stored(points, "whole-points")
    centroids = first_centroids(points, clusters)
    if not len(centroids):
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    history, state = centroids[None], points
    for _ in range(rounds):
        newer = state.mapInArrow(_assigner(history), STATE).persist(StorageLevel.MEMORY_AND_DISK)
        history = np.concatenate([history, _means(newer, history[-1])[None]])
        state.unpersist()
        state = newer
    final = history[-1]

    def with_distance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _assigner(history)(batches):
            cluster = batch["cluster"].to_numpy()
            squares = _squared(_matrix(batch["point"], batch.num_rows).astype(np.int64), final[cluster])
            yield pa.record_batch([batch["vec_id"], batch["cluster"], pa.array(squares, pa.int64())], ["vec_id", "cluster", "distance"])

    found = stored(state.mapInArrow(with_distance, "vec_id long, cluster int, distance long"), "clusters")
    state.unpersist()
    return found, final


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every embedding, with its distance, the clusters' inertia and a digest of the centroid."""
    found, centroids = cluster_points(whole_points(read_table(spark, source_dir, "embeddings")))
    digests = [(j, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for j, c in enumerate(centroids.tolist())]
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # a row for each cluster
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    facts = sums.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
