"""Cluster embeddings around centroids in whole-number arithmetic, with the same result on any cluster.

Components become integers, of which few different ones occur in each dimension. A round
therefore tabulates the squared difference of every occurring value to every centroid
once per batch; a vector's distances are then read from the tables and added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import materialize, ship_package

#: Vectors whose distances are held in memory together.
_BLOCK = 4096


def quantize(vectors: DataFrame, dims: int, levels: int) -> DataFrame:
    """(vec_id, values): the usable vectors with component x as floor(levels * x)."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    doubles = F.col("embedding").cast("array<double>")
    return vectors.select("vec_id", doubles.alias("x")).where((F.size("x") == dims) & F.forall("x", finite)).select(
        "vec_id", F.transform("x", lambda x: F.floor(x * F.lit(float(levels))).cast("long")).alias("values")
    )


def _values(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("values").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller one on ties, and its squared distance."""
    distances = np.zeros((len(values), len(centroids)), np.int64)
    for dim in range(values.shape[1]):
        occurring, row = np.unique(values[:, dim], return_inverse=True)
        table = (occurring[:, None] - centroids[None, :, dim]) ** 2
        distances += table[row]
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(values)), best]


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    """(batch, values, nearest centroids, distances) of all rows, in blocks."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK):
            block = batch.slice(start, _BLOCK)
            values = _values(block, centroids.shape[1])
            yield block, values, *nearest(values, centroids)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: each becomes the floor of its vectors' mean; empty ones stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for _, values, cluster, _ in _assigned(batches, centroids):
            count += np.bincount(cluster, minlength=len(centroids))
            np.add.at(total, cluster, values)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(centroids)), "n": count, "sums": list(total)})

    parts = vectors.select("values").mapInArrow(sums, "cluster long, n long, sums array<long>")
    dims = range(centroids.shape[1])
    found = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[d]) for d in dims]).alias("sums"))
    moved = centroids.copy()
    for row in found.where("n > 0").collect():
        moved[row["cluster"]] = [total // row["n"] for total in row["sums"]]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, levels: int = 256, seed: int = 2,
) -> DataFrame:
    """Assign every usable vector of (vec_id, embedding) to one of ``clusters`` centroids.

    Vectors that are NULL, have another length than ``dims`` or hold a NULL or non-finite
    component are left out. Centroids start as the vectors with the smallest hashes of
    ``seed:vec_id``; with fewer vectors than ``clusters`` there are fewer centroids. Repeated
    rows count as often as they occur; other columns are ignored. Squared distances must fit
    64 bits, which holds for components below 10^6.

    Returns (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256). Only
    the centroids and one sum per centroid and dimension ever reach the driver.
    """
    ship_package()
    stored = materialize(quantize(vectors, dims, levels), "quantized-vectors")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = stored.orderBy(rank.asc_nulls_last(), "vec_id", "values").limit(clusters).collect()
    centroids = np.array([row["values"] for row in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if first else 0):
        centroids = _moved(stored, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, cluster, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays(
                [block.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    id_type = stored.schema["vec_id"].dataType.simpleString()
    assigned = materialize(stored.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "vector-clusters")
    inertia = {r["cluster"]: r["d"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = assigned.sparkSession.createDataFrame(
        [(c, d, sum(inertia.values()), hashes[c]) for c, d in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
