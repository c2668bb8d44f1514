"""Approximate nearest neighbours from a forest of random-projection trees.

The trees are fitted on a bounded sample, and every vector is then filed under one
leaf of each tree. A query descends all trees at once through one priority queue and
visits the leaves that it lies closest to; their vectors are ranked by exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.common import map_batches, ship_package, written


@dataclass
class Forest:
    """Complete binary trees: node ``n`` splits by ``normals[tree, n] @ v > cuts[tree, n]``, its children are 2n+1 and 2n+2."""

    normals: np.ndarray
    cuts: np.ndarray
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered across trees."""
        trees = len(self.normals)
        found = np.empty((len(vectors), trees), np.int64)
        for tree in range(trees):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", self.normals[tree, node], vectors) > self.cuts[tree, node]
                node = 2 * node + 1 + side
            found[:, tree] = node - (2**self.depth - 1) + tree * 2**self.depth
        return found

    def search(self, vector: np.ndarray, visits: int) -> list[int]:
        """The ``visits`` leaves, of any trees, that the vector is nearest to.

        Distance to a leaf is the sum of squared margins of the splits crossed on the way.
        """
        inner = 2**self.depth - 1
        margins = self.normals @ vector - self.cuts
        queue = [(0.0, tree, 0) for tree in range(len(self.normals))]
        found: list[int] = []
        while queue and len(found) < visits:
            far, tree, node = heapq.heappop(queue)
            if node >= inner:
                found.append(node - inner + tree * (inner + 1))
                continue
            margin = float(margins[tree, node])
            near = 2 * node + (2 if margin > 0 else 1)
            heapq.heappush(queue, (far, tree, near))
            heapq.heappush(queue, (far + margin * margin, tree, 4 * node + 3 - near))
        return found


def fit_forest(sample: np.ndarray, trees: int, depth: int, seed: int = 7) -> Forest:
    """Each node splits its part of the sample at the median of a random projection."""
    rng = np.random.default_rng(seed)
    size = sample.shape[1] if sample.ndim == 2 else 0
    nodes = 2**depth - 1
    normals = rng.standard_normal((trees, nodes, size)).astype("f4")
    normals /= np.linalg.norm(normals, axis=2, keepdims=True) + 1e-12
    cuts = np.zeros((trees, nodes), "f4")
    for tree in range(trees):
        parts = {0: np.arange(len(sample))}
        for node in range(nodes):
            part = parts.pop(node)
            projected = sample[part] @ normals[tree, node]
            if len(part):
                cuts[tree, node] = np.median(projected)
            over = projected > cuts[tree, node]
            if 2 * node + 2 < 2 * nodes + 1:
                parts[2 * node + 1], parts[2 * node + 2] = part[~over], part[over]
    return Forest(normals, cuts, depth)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows as (id, v), v in double; without null, empty or zero vectors and those with null or non-finite parts."""
    value = F.col(vector_col).cast("array<double>")
    infinite = float("inf")
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)) & F.exists(value, lambda x: x != 0)
    return vectors.where(F.col(id_col).isNotNull() & F.coalesce(fine, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), value.alias("v")
    )


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    k: int = 5,
    trees: int = 4,
    leaf_rows: int = 600,
    share: float = 0.25,
    sample_rows: int = 20_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the largest cosine to each row that the SQL condition ``is_query`` picks.

    The forest is fitted on ``sample_rows`` rows at most, chosen by a hash of their ids;
    all rows are filed and searched. A query visits ``share`` of all leaves, eight at
    least. Vectors that form clusters do with a small share; with no structure at all,
    a quarter finds about 95 of 100 true neighbours. Returns ``query_id, rank, vec_id, score``, ties to the smaller id, and
    all other rows where there are no more than ``k``. Vectors of another length than most
    distinct ones have, null, zero or non-finite ones take no part. Equal vectors are filed once with their
    ``k + 1`` smallest ids, which is all that a result can show of them. Of rows with a
    repeated id and vector, one counts.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, id_col, vector_col)
    by_vector = Window.partitionBy("v").orderBy("id")
    distinct = written(
        rows.distinct()
        .withColumn("nth", F.row_number().over(by_vector))
        .where(F.col("nth") <= k + 1)
        .groupBy("v")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    lengths = distinct.groupBy(F.size("v").alias("size")).count()
    size, total = lengths.orderBy(F.desc("count"), "size").first() or (0, 0)
    alike = distinct.where(F.size("v") == size)
    picked = alike.orderBy(F.xxhash64(F.element_at("ids", 1))).limit(sample_rows).select("v").toPandas()["v"]
    sample = np.array(list(picked), "f8").reshape(len(picked), size)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    depth = max(0, min(int(np.log2(max(1, total / leaf_rows))), int(np.log2(max(1, len(sample) / 8)))))
    visits = max(8, round(share * trees * 2**depth))
    forest = spark.sparkContext.broadcast(fit_forest(sample, trees, depth))

    def unit(vector: list[float]) -> np.ndarray:
        array = np.array(vector)
        return array / np.linalg.norm(array)

    def filed(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for vector, ids in incoming:
            if len(vector) == size:
                for leaf in forest.value.leaves(unit(vector)[None])[0].tolist():
                    yield leaf, ids, vector

    def asked(incoming: Iterator[tuple]) -> Iterator[tuple]:
        for vector, ids in incoming:
            if len(vector) == size:
                for leaf in forest.value.search(unit(vector), visits):
                    yield leaf, ids, vector

    leaf_schema = "leaf long, ids array<long>, v array<double>"
    queries = (
        rows.where(F.expr(is_query.replace(id_col, "id"))).distinct().select("v", F.array("id").alias("ids"))
    )

    def ranked(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """Candidates of one leaf: each query's best ``k``, with exact scores."""
        found = []
        if len(asking) and len(held):
            candidates = np.stack(held["v"])
            lengths = np.sqrt(np.einsum("ij,ij->i", candidates, candidates))
            for query, vector in zip(asking["ids"], asking["v"], strict=True):
                scores = np.einsum("ij,j->i", candidates, vector) / (lengths * np.sqrt(np.einsum("i,i->", vector, vector)))
                best = np.argsort(-scores, kind="stable")[: k + 1]
                best = np.flatnonzero(scores >= scores[best[-1]])
                pairs = [(query[0], i, float(scores[at])) for at in best for i in held["ids"].iloc[at] if i != query[0]]
                found += sorted(pairs, key=lambda pair: (-pair[2], pair[1]))[:k]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    ship_package(spark)
    candidates = (
        map_batches(queries, asked, leaf_schema).groupBy("leaf")
        .cogroup(map_batches(distinct.select("v", "ids"), filed, leaf_schema).groupBy("leaf"))
        .applyInPandas(ranked, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
