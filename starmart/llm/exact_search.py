"""Exact nearest rows by inner product, with a pivot table to skip most of the work.

The distances of every vector to some pivots are computed once. For a query and a candidate
they bound the distance between the two from below, by the largest difference over all pivots,
and so bound the inner product from above. The candidates with the highest bounds are evaluated
first; all whose bound lies below the worst score kept by then are skipped, as none can be better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import stored
from starmart.sources.tables import read_table

PIVOTS = 32
#: Vectors on either side that one task compares at a time, about.
BLOCK_ROWS = 4096
#: Candidates of a block that are evaluated first.
FIRST = 64
#: Products of whole numbers are exact in floating point below this sum.
EXACT = float(1 << 53)


def whole_vectors(rows: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and ``vector``, floor(scale * component); rows that repeat both count once.

    Rows without an id, without a vector, or with a component that is null or not finite are left out.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    known = rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return known.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).distinct()


def with_pivot_distances(vectors: DataFrame) -> DataFrame:
    """Add ``to_pivots``, the distances to PIVOTS rows (the first by a hash of the id) of the same length."""
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(PIVOTS).collect()
    pivots = [np.array(r["vector"]) for r in chosen]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, own in batch.groupby(batch["vector"].map(len)):
                data = np.stack(own["vector"])
                table = [np.linalg.norm(data - p, axis=1) for p in pivots if len(p) == length]
                yield own.assign(to_pivots=list(np.stack(table, axis=1)) if table else [[]] * len(own))

    measured = vectors.mapInPandas(measure, "vec_id long, vector array<double>, to_pivots array<double>")
    return stored(measured, "pivot-distances")


def best_of_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows for each query within one block, ties to the smaller id; a query's own id is left out."""
    found: list[tuple[int, int, int]] = []
    if not len(queries) or not len(rows):
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    rows = rows.sort_values("vec_id", kind="stable")
    ids, data, table = rows["vec_id"].to_numpy(), np.stack(rows["vector"]), np.ascontiguousarray(np.stack(rows["to_pivots"]).T)
    squares = np.einsum("ij,ij->i", data, data)
    exact = max(squares.max(initial=0), max(float(np.dot(v, v)) for v in queries["vector"])) < EXACT
    whole = data if exact else data.astype(np.int64)
    for query, vector, distances in zip(queries["vec_id"], queries["vector"], queries["to_pivots"], strict=True):
        square = float(np.dot(vector, vector))
        apart = np.abs(table - distances[:, None]).max(axis=0, initial=0) * (1 - 1e-9)
        bound = (square + squares - apart * apart) / 2
        bound[ids == query] = -np.inf
        first = np.argpartition(-bound, FIRST)[:FIRST] if len(bound) > FIRST else np.arange(len(bound))
        mine = vector if exact else vector.astype(np.int64)
        worst = np.sort(whole[first] @ mine)[-k] if len(first) >= k and np.isfinite(bound[first]).all() else -np.inf
        left = np.flatnonzero((bound + 1e-6 * (1 + np.abs(bound)) >= worst) & np.isfinite(bound))
        scores = (whole @ mine)[left] if 2 * len(left) > len(bound) else whole[left] @ mine
        if len(scores) > k:
            high = scores >= np.partition(scores, -k)[-k]
            left, scores = left[high], scores[high]
        best = np.lexsort((ids[left], -scores))[:k]
        found += [(query, i, int(s)) for i, s in zip(ids[left[best]].tolist(), scores[best].tolist(), strict=True)]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest_rows(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the ``k`` highest inner products of each query with all vectors.

    Both sides have vec_id, vector and to_pivots. They meet in blocks of bounded size, each in a
    group of its own. An id with several vectors is searched with the least of them, and vectors
    are only compared with ones of their own length.
    """
    queries = queries.groupBy("vec_id").agg(F.min(F.struct("vector", "to_pivots")).alias("v")).select("vec_id", "v.*")
    across, down = (max(1, -(-side.count() // BLOCK_ROWS)) for side in (queries, vectors))

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        return side.select("*", F.size("vector").alias("length"), block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    keys = ["length", "across", "down"]
    left = dealt(queries, "across", across, "down", down).groupBy(*keys)
    right = dealt(vectors, "down", down, "across", across).groupBy(*keys)
    found = left.cogroup(right).applyInPandas(lambda a, b: best_of_block(a, b, k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", place.cast("int").alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches, among all embeddings, of those whose id is divisible by 20."""
    vectors = with_pivot_distances(whole_vectors(read_table(spark, source_dir, "embeddings")))
    return nearest_rows(vectors.where("vec_id % 20 = 0"), vectors)
