"""Approximate nearest neighbours by inner product, with balanced posting lists.

Vectors are clustered around centroids and stored in posting lists. A vector near a boundary is
replicated to several lists. A search finds the closest centroids by walking a neighbour graph
in memory, or by comparing with all of them where a large part is wanted. It keeps the lists whose
distance is within a ratio of the closest one, and compares the query with all vectors of those
lists. In many dimensions the neighbours of a vector are spread over a share of all lists, so the
lists searched grow with the lists there are. Spark brings queries and lists together by a shuffle. Long
lists and lists with many queries are split into blocks, so no task holds an unbounded group.

The largest inner product becomes the smallest distance when every vector gets one more
component that brings it to the largest length of all.
"""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiscope.llm.stages import stored

_BLOCK_VECTORS, _BLOCK_QUERIES = 8192, 2048


class CentroidGraph(NamedTuple):
    """Centroids, the closest others of each, the mean squared distance of their vectors, and the
    largest vector length."""

    centroids: np.ndarray
    links: np.ndarray
    spreads: np.ndarray
    longest: float

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` closest centroids found for each point, closest first, and their
        squared distances (infinite where fewer were reached)."""
        n, size = len(points), len(self.centroids)
        rows = np.arange(n)
        squares = (self.centroids**2).sum(1)
        own = (points**2).sum(1)[:, None]
        reached = np.full((n, size), np.inf, np.float32)
        width = min(width, size)
        walk = width * self.links.shape[1] < size
        entries = np.arange(0, size, int(size**0.5) if walk else 1)
        reached[:, entries] = own + squares[entries] - 2 * points @ self.centroids[entries].T
        unopened = reached.copy()
        for _ in range(2 * width if walk else 0):
            at = unopened.argmin(1)
            limit = np.partition(reached, width - 1, 1)[:, width - 1]
            go = np.flatnonzero(unopened[rows, at] <= np.minimum(limit, np.finfo(np.float32).max))
            if not len(go):
                break
            unopened[go, at[go]] = np.inf
            near = self.links[at[go]]
            new = np.isinf(reached[go[:, None], near])
            distance = own[go] + squares[near] - 2 * np.einsum("nd,nkd->nk", points[go], self.centroids[near])
            r, k = np.nonzero(new)
            reached[go[r], near[r, k]] = unopened[go[r], near[r, k]] = distance[r, k]
        found = np.argpartition(reached, width - 1, 1)[:, :width]
        distances = np.take_along_axis(reached, found, 1)
        order = np.argsort(distances, 1, kind="stable")
        return np.take_along_axis(found, order, 1), np.maximum(np.take_along_axis(distances, order, 1), 0)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (as doubles) of the vectors that can be compared.

    Null, empty and zero vectors take no part, nor do those with a null or non-finite component.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null")
    return rows.where(F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with the component that brings each to the length ``longest``."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest]).astype(np.float32)


def fit_centroids(vectors: DataFrame, list_rows: int = 400, sample_rows: int = 50_000, most_lists: int = 4096) -> CentroidGraph:
    """Centroids for lists of about ``list_rows`` vectors, by k-means on a bounded sample.

    ``sample_rows`` bounds the vectors brought to the driver, and ``most_lists`` the centroids that
    every task holds in memory; beyond it, lists grow longer.
    """
    total, longest = vectors.agg(F.count("*"), F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)))).first()
    share = min(1.0, sample_rows / max(total, 1))
    chosen = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    sample = chosen.select("embedding").toArrow().column("embedding").combine_chunks()
    if not len(sample):
        return CentroidGraph(np.zeros((1, 1), np.float32), np.zeros((1, 1), np.int64), np.zeros(1), 0.0)
    points = np.unique(_lifted(_matrix(sample), longest), axis=0)
    lists = min(most_lists, max(1, total // list_rows), len(points))
    random = np.random.default_rng(0)
    centroids = points[random.choice(len(points), lists, replace=False)]
    for _ in range(10):
        nearest = np.concatenate([((centroids**2).sum(1) - 2 * part @ centroids.T).argmin(1) for part in np.array_split(points, len(points) // 4096 + 1)])
        counts = np.bincount(nearest, minlength=lists)
        order = np.argsort(nearest, kind="stable")
        some = np.flatnonzero(counts)
        starts = np.concatenate([[0], np.cumsum(counts[some])[:-1]])
        centroids[some] = np.add.reduceat(points[order], starts) / counts[some, None]
        # An empty list takes over a random point, which splits a crowded region.
        centroids[counts == 0] = points[random.choice(len(points), int((counts == 0).sum()))]
    spreads = np.bincount(nearest, ((points - centroids[nearest]) ** 2).sum(1), lists) / np.maximum(counts, 1)
    distances = (centroids**2).sum(1) - 2 * centroids @ centroids.T
    np.fill_diagonal(distances, np.inf)
    links = np.argsort(distances, 1)[:, : min(16, max(lists - 1, 1))]
    return CentroidGraph(centroids, links, spreads, float(longest))


def _list_of(
    rows: DataFrame, graph: CentroidGraph, id_name: str, most: int, ratio: float, held: np.ndarray | None = None, least: int = 0
) -> DataFrame:
    """Each vector with the lists whose distance is within ``ratio`` of the closest one's.

    For queries, ``held`` has the number of vectors in each list. They get lists that together hold
    ``least`` vectors, however far those are, and one close to a centroid counts as far from it as
    the vectors of that list are on average: their neighbours may be in other lists all the same.
    """

    def run(batches):
        for batch in batches if graph.longest else ():
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                vectors = _matrix(part.column("embedding"))
                if held is not None:
                    vectors = vectors * (graph.longest / np.sqrt((vectors**2).sum(1, keepdims=True)))
                lists, distances = graph.search(_lifted(vectors, graph.longest), most)
                closest = distances[:, :1]
                if held is not None:
                    closest = np.maximum(closest, graph.spreads[lists[:, :1]])
                near = distances <= ratio**2 * closest + 1e-6
                if held is not None:
                    near |= np.cumsum(held[lists], 1) - held[lists] < least
                row, k = np.nonzero(np.isfinite(distances) & near)
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_name).take(pa.array(row)), part.column("embedding").take(pa.array(row)), pa.array(lists[row, k])],
                    [id_name, "embedding", "list"],
                )

    return rows.select(id_name, "embedding").mapInArrow(run, f"{id_name} long, embedding array<double>, list long")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    copies: int = 3,
    boundary: float = 1.1,
    probes: int = 24,
    reach: float = 1.5,
    share: float = 0.2,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, but not itself.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1, ties to the
    smaller id), ``vec_id`` and ``score`` (in double precision). A vector stands in up to ``copies``
    lists whose distance is within ``boundary`` times the closest; a query searches up to
    ``probes`` lists, or the part ``share`` of all lists if that is more, within ``reach`` times, and
    always enough of them to find ``k`` others. Unusable vectors take no part (see
    ``usable_vectors``), repeated ids count once, and other columns are ignored.
    """
    vectors = usable_vectors(vectors).dropDuplicates(["vec_id"])
    queries = usable_vectors(queries).dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "query_id")
    graph = fit_centroids(vectors)
    members = stored(_list_of(vectors, graph, "vec_id", copies, boundary), "posting-lists")
    held = np.zeros(len(graph.centroids), np.int64)
    for row in members.groupBy("list").count().collect():
        held[row["list"]] = row["count"]
    least = copies * (k + 1)  # Each vector is there up to ``copies`` times, and the query may be one.
    enough = int(np.searchsorted(np.cumsum(np.sort(held)), least)) + 1
    most = max(probes, ceil(share * len(held)), enough)
    asked = stored(_list_of(queries, graph, "query_id", most, reach, held, least), "probes")
    # How many blocks each list's vectors and queries make: at most one row for each centroid.
    blocks = members.groupBy("list").agg(F.ceil(F.count("*") / _BLOCK_VECTORS).alias("parts"))
    sides = asked.groupBy("list").agg(F.ceil(F.count("*") / _BLOCK_QUERIES).alias("sides"))
    sizes = F.broadcast(blocks.join(sides, "list"))

    def dealt(rows: DataFrame, own: str, other: str, id_name: str) -> DataFrame:
        """Every row in one block of its own side and in all blocks of the other."""
        rows = rows.join(sizes, "list").withColumn("own", F.pmod(F.xxhash64(id_name), F.col(own)))
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return rows.select("list", F.col("own").alias(own[:-1]), F.col("other").cast("long").alias(other[:-1]), id_name, "embedding")

    def search(key: tuple, asked: pa.Table, members: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and members.num_rows:
            ids = members.column("vec_id").to_numpy()
            table = _matrix(members.column("embedding").combine_chunks())
            for query, vector in zip(asked.column("query_id").to_pylist(), _matrix(asked.column("embedding").combine_chunks())):
                # Not a matrix product, which may round equal vectors differently.
                scores = np.einsum("nd,d->n", table, vector)
                scores[ids == query] = -np.inf
                least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                at = np.flatnonzero((scores >= least) & (scores > -np.inf))
                at = at[np.lexsort((ids[at], -scores[at]))][:k]
                out.append((np.full(len(at), query), ids[at], scores[at]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    asked = dealt(asked, "sides", "parts", "query_id").groupBy("list", "part", "side")
    members = dealt(members, "parts", "sides", "vec_id").groupBy("list", "part", "side")
    found = asked.cogroup(members).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
