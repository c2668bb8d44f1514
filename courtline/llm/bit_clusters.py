"""Centroid clustering of 64-component vectors in exact integer arithmetic on bit planes.

Components become integers, and each bit plane of a vector's 64 components is packed into
one unsigned 64-bit number. The dot product of two vectors is then a sum over pairs of
their planes: the number of bits that both have set, times the two planes' weights. That
gives exact distances, so a result never depends on how rows were dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import Scratch, ship_package

COMPONENTS = 64
#: Most bits of a component; with more, a squared distance could pass 63 bits.
WIDEST = 28


def weights(width: int) -> np.ndarray:
    """What a bit of each plane is worth in two's complement: the last plane carries the sign."""
    worth = np.int64(1) << np.arange(width, dtype=np.int64)
    worth[-1] = -worth[-1]
    return worth


def as_planes(vectors: np.ndarray, width: int) -> np.ndarray:
    """One row of ``width`` packed planes per row of integers."""
    bits = (vectors[:, None, :] >> np.arange(width)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def dot_products(planes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The exact dot product of every vector with every centroid, both given as planes."""
    worth = weights(planes.shape[1])
    found = np.zeros((len(planes), len(centroids)), np.int64)
    for own, own_worth in zip(planes.T, worth, strict=True):
        shared = sum(
            np.bitwise_count(own[:, None] & other) * other_worth
            for other, other_worth in zip(centroids.T, worth, strict=True)
        )
        found += own_worth * shared
    return found


def component_sums(planes: np.ndarray) -> np.ndarray:
    """The componentwise sum of vectors given as planes, from how often each bit is set."""
    octets = np.ascontiguousarray(planes).view(np.uint8).reshape(*planes.shape, 8)
    return weights(planes.shape[1]) @ np.unpackbits(octets, axis=2, bitorder="little").sum(axis=0, dtype=np.int64)


def nearest(planes: np.ndarray, squares: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
    own = (centroids * centroids).sum(axis=1)
    far = squares[:, None] - 2 * dot_products(planes, as_planes(centroids, planes.shape[1])) + own
    best = far.argmin(axis=1)
    return best, far[np.arange(len(far)), best]


def _planes_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    joined = b"".join(batch.column("planes").to_pylist())
    return np.frombuffer(joined, "<u8").reshape(batch.num_rows, -1), batch.column("square").to_numpy()


def _packed(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """``id``, ``planes`` and ``square``, the squared length, of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("vector").flatten().to_numpy().reshape(-1, COMPONENTS)
                whole = np.floor(scale * values).astype(np.int64)
                planes = [row.tobytes() for row in as_planes(whole, width)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(planes, pa.binary()), pa.array((whole * whole).sum(axis=1))],
                    ["id", "planes", "square"],
                )

    return vectors.mapInArrow(run, f"id {vectors.schema['id'].dataType.simpleString()}, planes binary, square long")


def _moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: floored means of their vectors, unchanged where they have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                planes, squares = _planes_of(batch)
                best, _ = nearest(planes, squares, centroids)
                sizes += np.bincount(best, minlength=len(centroids))
                for cluster in np.unique(best):
                    sums[cluster] += component_sums(planes[best == cluster])
        if sizes.any():
            clusters = pa.array(np.arange(len(centroids), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([clusters, pa.array(sizes), pa.array(list(sums))], ["cluster", "size", "sums"])

    # Each task sends one row per cluster, whatever it read.
    parts = packed.mapInArrow(run, "cluster int, size long, sums array<long>").select(
        "cluster", "size", F.posexplode("sums").alias("place", "value")
    )
    exact = "decimal(38,0)"
    totals = parts.groupBy("cluster", "place").agg(F.sum(F.col("value").cast(exact)), F.sum(F.col("size").cast(exact)))
    moved = centroids.copy()
    for cluster, place, value, size in totals.collect():
        if size:
            moved[cluster, place] = int(value) // int(size)
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Per vector: its id, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    A component x becomes the integer floor(scale * x). The first centroids are the
    vectors whose ids, written after ``seed:``, have the smallest SHA-256. Each round
    assigns every vector to its nearest centroid (squared Euclidean distance, ties to
    the smaller number) and moves the centroids to the floored means of their vectors.
    Inertia is the distance summed over a cluster and over all.

    Vectors that are null, have another length than 64, or hold null, NaN or infinite
    components are left out, and so are absent from the result. Rows that repeat an id
    each count. Rows without an id count too, but are the last choice for a first
    centroid. Fewer vectors than clusters give fewer centroids. Components of 2**27 or
    more after scaling are refused, as distances would pass 64 bits.
    """
    ship_package(vectors.sparkSession)
    scratch = Scratch(vectors.sparkSession)
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    kept = given.where(
        (F.size("vector") == COMPONENTS)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    least, most = kept.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    ends = [floor(scale * value) for value in (least, most) if value is not None]
    width = 1 + max((max(end, -end - 1).bit_length() for end in ends), default=0)
    if width > WIDEST:
        raise ValueError(f"components need {width} bits after scaling, and distances are exact up to {WIDEST}")

    packed = scratch.table(_packed(kept, width, scale))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = packed.orderBy(order.asc_nulls_last(), "planes").limit(clusters).select("planes").collect()
    bits = np.frombuffer(b"".join(bytes(row.planes) for row in first), np.uint8).reshape(len(first), width, 8)
    planes = np.unpackbits(bits, axis=2, bitorder="little").astype(np.int64)
    centroids = np.einsum("w,kwc->kc", weights(width), planes)
    for _ in range(rounds if len(first) else 0):
        moved = _moved(packed, centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best, far = nearest(*_planes_of(batch), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(best.astype(np.int32)), pa.array(far)], ["id", "cluster", "distance"]
                )

    id_type = packed.schema["id"].dataType.simpleString()
    placed = scratch.table(packed.mapInArrow(assigned, f"id {id_type}, cluster int, distance long"))
    sums = dict(placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    facts = [
        (cluster, int(total), int(sum(sums.values())), sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest())
        for cluster, total in sums.items()
    ]
    # One row per cluster.
    described = vectors.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return scratch.finish(placed.join(F.broadcast(described), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    ))
