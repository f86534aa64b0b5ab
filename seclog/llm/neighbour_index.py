"""Approximate nearest neighbours over learned partitions.

The neighbour graph of a bounded sample is cut into equal parts so that neighbours stay together.
A small classifier learns which part a vector belongs to. It files every vector under one part,
and sends a query to its most probable parts, where all vectors are compared exactly. How many
parts a query visits is set on held-out vectors of the sample, for a wanted share of neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seclog.llm.rows import quoted, stored
from seclog.session import ship_package

#: Vectors the partitions are learned from, chosen by a hash of their ids.
SAMPLE = 8192
#: Vectors and queries compared in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """Indices of each row's ``k`` nearest other rows; rows have length 1."""
    out = np.empty((len(x), k), np.int64)
    for low in range(0, len(x), 1024):
        near = x[low:low + 1024] @ x.T
        near[np.arange(len(near)), np.arange(low, low + len(near))] = -2
        out[low:low + 1024] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for every row: equal in size, with as many neighbours in one part as can be had."""
    part = np.zeros(len(x), np.int64)
    rng, groups = np.random.default_rng(3), [np.arange(len(x))]
    while len(groups) < parts:  # begin with halves along random directions
        largest = groups.pop(int(np.argmax([len(g) for g in groups])))
        order = largest[np.argsort(x[largest] @ rng.standard_normal(x.shape[1]).astype(x.dtype), kind="stable")]
        groups += [order[:len(order) // 2], order[len(order) // 2:]]
    for k, g in enumerate(groups):
        part[g] = k
    room = -(-len(x) * 21 // (20 * parts))
    rows = np.repeat(np.arange(len(x)), graph.shape[1])
    for _ in range(rounds):
        votes = np.zeros((len(x), parts), np.float32)
        np.add.at(votes, (rows, part[graph.ravel()]), 1)
        np.add.at(votes, (graph.ravel(), part[rows]), 1)
        wish, free = np.argsort(-votes, axis=1, kind="stable"), np.full(parts, room)
        new = part.copy()
        for row in np.argsort(-votes.max(1), kind="stable"):
            new[row] = next(p for p in wish[row] if free[p])
            free[new[row]] -= 1
        if np.array_equal(new, part):
            break
        part = new
    return part


class Router:
    """Softmax regression on a vector and its random features: probability of each part."""

    def __init__(self, x: np.ndarray, targets: np.ndarray, hidden: int = 128, steps: int = 300):
        rng = np.random.default_rng(5)
        self.mix = (rng.standard_normal((x.shape[1], hidden)) / 2).astype(np.float32)
        h, m, v = self._features(x), 0.0, 0.0
        self.weights = np.zeros((h.shape[1], targets.shape[1]), np.float32)
        for step in range(1, steps + 1):
            p = self._softmax(h @ self.weights)
            gradient = h.T @ (p - targets) / len(x) + 1e-5 * self.weights
            m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
            self.weights -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def _features(self, x: np.ndarray) -> np.ndarray:
        x = x.astype(np.float32)
        return np.concatenate([np.ones((len(x), 1), np.float32), x * np.float32(np.sqrt(x.shape[1])), np.maximum(x @ self.mix * np.float32(np.sqrt(x.shape[1])), 0)], 1)

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def ranked(self, x: np.ndarray) -> np.ndarray:
        """Parts in order of probability for every row."""
        return np.argsort(-(self._features(x) @ self.weights), axis=1, kind="stable")


def learn(x: np.ndarray, neighbours: int, wanted_recall: float) -> tuple[Router | None, int]:
    """The router and the number of parts a query visits."""
    parts = min(32, len(x) // 64)
    if parts < 2:
        return None, 1
    test = np.arange(len(x)) % 8 == 0
    known = x[~test]
    k = min(10, len(known) - 1)
    graph = neighbour_graph(known, k)
    part = balanced_parts(known, graph, parts)
    targets = np.eye(parts, dtype=np.float32)[np.concatenate([part[:, None], part[graph]], 1)].mean(1)
    router = Router(known, targets)
    near = np.argpartition(-(x[test] @ known.T), min(neighbours, len(known)) - 1, axis=1)[:, :neighbours]
    home = router.ranked(known)[:, 0]
    place = np.argsort(router.ranked(x[test]), axis=1)  # rank of each part for each query
    visits = np.take_along_axis(place, home[near], 1)
    return router, next(n for n in range(1, parts + 1) if n == parts or (visits < n).mean() >= wanted_recall)


def nearest(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> pd.DataFrame:
    """Exact ``k`` nearest by cosine in double precision, without a query's own row; ties to smaller ids."""
    length, size = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), np.sqrt(np.einsum("ij,ij->i", queries, queries))
    out = []
    unit = vectors / length[:, None]
    for q in range(len(queries)):
        rough = unit @ (queries[q] / size[q])
        rough[ids == query_ids[q]] = -np.inf
        count = min(k, int(np.isfinite(rough).sum()))
        if not count:
            continue
        least = np.partition(rough, len(rough) - count)[len(rough) - count]
        near = np.flatnonzero(rough >= least - 1e-9)
        exact = np.einsum("ij,j->i", vectors[near], queries[q]) / (length[near] * size[q])
        best = np.lexsort((ids[near], -exact))[:count]
        out.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, wanted_recall: float = 0.97, id_col: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows of ``vectors`` found for each query.

    Both tables have an id and a vector. A row takes no part if its id or vector is NULL, or
    if the vector is zero, holds NULL or a non-finite number, or has another length than most.
    With fewer than ``k`` candidates all are returned.

    Parts are dealt into blocks by row count, and queries visit every block of their parts, so
    a part with a third of all vectors is spread over as many tasks as its size asks for.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(df: DataFrame, name: str) -> DataFrame:
        x = F.col("x")
        whole = df.select(F.col(quoted(id_col)).cast("long").alias(name), F.col(quoted(vector)).cast("array<double>").alias("x"))
        return whole.where(F.col(name).isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0))

    rows = usable(vectors, "id")
    length = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = rows.where(F.size("x") == length["n"]), usable(queries, "id").where(F.size("x") == length["n"])
    sample = rows.orderBy(F.xxhash64("id", "x")).limit(SAMPLE).toPandas()
    x = np.array(sample["x"].tolist())
    router, visits = learn((x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32), k, wanted_recall)

    def parts(number: int):
        @F.pandas_udf("array<int>")
        def route(x: pd.Series) -> pd.Series:
            if router is None or not len(x):
                return pd.Series([[0]] * len(x))
            x = np.array(x.tolist())
            return pd.Series(list(router.ranked(x / np.linalg.norm(x, axis=1, keepdims=True))[:, :number]))
        return route("x")

    filed = stored(rows.select("id", "x", parts(1)[0].alias("part")), "filed-vectors")
    sent = stored(asked.select("id", "x", F.explode(parts(visits)).alias("part")), "sent-queries")

    def blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        return df.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))  # one row per part

    grid = F.broadcast(blocks(filed, BLOCK_VECTORS, "rows").join(blocks(sent, BLOCK_QUERIES, "cols"), "part"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return (df.join(grid, "part").withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    def compare(_key, block: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(ask):
            return nearest(np.zeros((0, 1)), np.zeros(0), np.zeros((0, 1)), np.zeros(0), k)
        return nearest(np.array(block["x"].tolist()), block["id"].to_numpy(), np.array(ask["x"].tolist()), ask["id"].to_numpy(), k)

    key = ["part", "rows", "cols"]
    found = (dealt(filed, "rows", "cols").groupBy(*key).cogroup(dealt(sent, "cols", "rows").groupBy(*key))
             .applyInPandas(compare, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
