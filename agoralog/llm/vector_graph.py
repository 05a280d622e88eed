"""Approximate nearest neighbours over robustly pruned directed graphs, one per shard."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agoralog.session import staged

FAR = np.float32(np.inf)
PRUNED_AT_ONCE = 200
SEARCHED_AT_ONCE = 1000


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest points each greedy search reaches, nearest first, with squared distances.

    All searches advance together: each expands the nearest point in its beam
    that it has not expanded yet, until none is left. Missing places hold -1.
    """
    n, rows = len(queries), np.arange(len(queries))
    lengths = np.einsum("ij,ij->i", points, points)
    beam = np.full((n, width), -1, np.int64)
    away = np.full((n, width), FAR, np.float32)
    done = np.zeros((n, width), bool)
    # Missing neighbours (-1) fall on the spare last place.
    seen = np.zeros((n, len(points) + 1), bool)
    beam[:, 0], seen[:, start] = start, True
    away[:, 0] = lengths[start] - 2 * queries @ points[start]
    while True:
        open_ = ~done & (beam >= 0)
        at = open_.argmax(axis=1)
        live = np.flatnonzero(open_[rows, at])
        if not len(live):
            break
        done[live, at[live]] = True
        near = edges[beam[live, at[live]]]
        fresh = (near >= 0) & ~seen[live[:, None], near]
        seen[live[:, None], near] = True
        gap = lengths[near] - 2 * np.matmul(points[near], queries[live, :, None])[:, :, 0]
        gap = np.where(fresh, gap, FAR).astype(np.float32)
        all_away = np.concatenate((away[live], gap), axis=1)
        order = np.argsort(all_away, axis=1, kind="stable")[:, :width]
        away[live] = np.take_along_axis(all_away, order, 1)
        beam[live] = np.where(away[live] < FAR, np.take_along_axis(np.concatenate((beam[live], near), axis=1), order, 1), -1)
        done[live] = np.take_along_axis(np.concatenate((done[live], np.zeros_like(fresh)), axis=1), order, 1)
    return beam, away + np.einsum("ij,ij->i", queries, queries)[:, None]


def robust_prune(points: np.ndarray, nodes: np.ndarray, near: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Choose up to ``degree`` diverse neighbours for each node from its candidates ``near`` (-1: none).

    The nearest candidate is kept, and all that lie nearer to it, by the
    factor ``slack``, than to the node are dropped; then the next is taken.
    """
    near = np.where(near == nodes[:, None], -1, near)
    near = np.sort(near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    kept = np.full((len(nodes), degree), -1, np.int64)
    for first in range(0, len(nodes), PRUNED_AT_ONCE):
        part = slice(first, first + PRUNED_AT_ONCE)
        found, own = points[near[part]], points[nodes[part]]
        away = ((found - own[:, None]) ** 2).sum(axis=2)
        away[near[part] < 0] = FAR
        lengths = np.einsum("ijk,ijk->ij", found, found)
        between = np.matmul(found, found.transpose(0, 2, 1))
        between *= -2
        between += lengths[:, :, None]
        between += lengths[:, None, :]
        rows = np.arange(len(found))
        for place in range(degree):
            best = away.argmin(axis=1)
            live = away[rows, best] < FAR
            if not live.any():
                break
            kept[first + np.flatnonzero(live), place] = near[part][rows, best][live]
            away[slack**2 * between[rows, best] <= away] = FAR
            away[rows, best] = FAR
    return kept


def build_graph(points: np.ndarray, degree: int = 32, width: int = 48, slack: float = 1.2) -> tuple[np.ndarray, int]:
    """Neighbours of every point (-1: none) and the point where searches start.

    Points enter in batches of growing size. A greedy search for each proposes
    neighbours, pruning keeps diverse ones, and links back are pruned alike
    where a point has more than ``degree``.
    """
    n = len(points)
    edges = np.full((n, degree), -1, np.int64)
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = np.random.default_rng(0).permutation(n)
    order = order[order != start]
    at = 0
    while at < len(order):
        batch = order[at : at + max(1, min(at + 1, 400))]
        at += len(batch)
        found, _ = beam_search(points, edges, start, points[batch], width)
        edges[batch] = robust_prune(points, batch, found, degree, slack)
        source, target = np.repeat(batch, degree), edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        # Where too many points link to one, the nearest go on to its pruning.
        by_target = np.lexsort((((points[source] - points[target]) ** 2).sum(axis=1), target))
        source, target = source[by_target], target[by_target]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(nodes), min(int(count.max()), 4 * degree)), -1, np.int64)
        place = np.arange(len(target)) - np.repeat(first, count)
        fits = place < back.shape[1]
        back[np.repeat(np.arange(len(nodes)), count)[fits], place[fits]] = source[fits]
        both = -np.sort(-np.concatenate((edges[nodes], back), axis=1), axis=1)
        # Two points that found each other are linked once.
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
        both = -np.sort(-both, axis=1)
        crowded = both[:, degree] >= 0
        edges[nodes[~crowded]] = both[~crowded, :degree]
        edges[nodes[crowded]] = robust_prune(points, nodes[crowded], both[crowded], degree, slack)
    return edges, start


def _matrix(column) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


class _Shard:
    """One shard's points and graph, ready for searches."""

    def __init__(self, points: pd.DataFrame, longest: float):
        self.exact, self.ids = _matrix(points["vector"]), points["ids"].to_numpy()
        rest = np.sqrt(np.maximum(longest - (self.exact**2).sum(axis=1), 0.0))
        self.near = np.concatenate((self.exact, rest[:, None]), axis=1).astype(np.float32)
        self.edges = np.stack(points["edges"].to_numpy()).astype(np.int64)
        self.start = int(points["entry"].to_numpy().astype(bool).argmax())

    def search(self, asked: pd.DataFrame, k: int, width: int) -> pd.DataFrame:
        """``(query_id, ids, score)`` of at least the ``k + 1`` nearest points found for each query."""
        query = _matrix(asked["vector"])
        beam, _ = beam_search(self.near, self.edges, self.start, np.pad(query, ((0, 0), (0, 1))).astype(np.float32), width)
        score = np.where(beam >= 0, np.einsum("ijk,ik->ij", self.exact[beam], query), -np.inf)
        # Every place that ties with the last one wanted goes on, so that ids decide.
        last = np.sort(score, axis=1)[:, max(0, score.shape[1] - k - 1)]
        row, place = np.nonzero((score >= last[:, None]) & (beam >= 0))
        return pd.DataFrame({"query_id": asked["query_id"].to_numpy()[row].astype(np.int64), "ids": self.ids[beam[row, place]], "score": score[row, place]})


def _search_shards(batches: Iterator[pd.DataFrame], longest: float, k: int, width: int) -> Iterator[pd.DataFrame]:
    """Answer the queries of each shard from the points that come before them."""
    key, parts, shard = None, [], None
    for batch in batches:
        for new_key, rows in batch.groupby(["size", "shard"]):
            if new_key != key:
                key, parts, shard = new_key, [], None
            is_point = rows["place"].notna()
            if is_point.any():
                parts.append(rows[is_point])
            asked = rows[~is_point]
            if not parts and shard is None or asked.empty:
                continue
            if shard is None:
                shard, parts = _Shard(pd.concat(parts), longest), []
            for at in range(0, len(asked), SEARCHED_AT_ONCE):
                yield shard.search(asked.iloc[at : at + SEARCHED_AT_ONCE], k, width)


def nearest_by_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 6000,
    width: int = 96,
) -> DataFrame:
    """``(query_id, rank, id, score)``: for each query, the ``k`` rows with the largest inner product found.

    Both tables hold ids and vectors. A row is no candidate for the query with
    its own id. Scores are inner products of the original vectors in double
    precision; ties go to the smaller id. Rows with a null id, or with a
    vector that is null, zero or holds a null, infinite or NaN component, take
    no part. Vectors of different lengths never meet.

    Equal vectors are indexed once with their ``k + 1`` least ids, which are all
    that can be among the nearest. Vectors are dealt to shards of about
    ``shard_rows`` by hash. One more component makes all vectors equally long,
    so that the largest product is the least distance, and each shard builds a
    pruned graph over them. Every query searches every shard. A shard is read
    once, however many queries there are, and only its own points and one batch of
    queries are in memory at a time.
    """
    spark = vectors.sparkSession
    index = staged(_distinct(vectors, k + 1, id_col, vector_col), "vectors")
    wanted = _usable(queries, id_col, vector_col)
    facts = index.agg(F.count(F.lit(1)).alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("longest")).first()
    if not facts.n:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    shards = math.ceil(facts.n / shard_rows)
    longest = float(facts.longest)

    def index_shard(rows: pd.DataFrame) -> pd.DataFrame:
        points = _matrix(rows["vector"])
        rest = np.sqrt(np.maximum(longest - (points**2).sum(axis=1), 0.0))
        edges, start = build_graph(np.concatenate((points, rest[:, None]), axis=1).astype(np.float32))
        return rows.assign(place=np.arange(len(rows)), entry=np.arange(len(rows)) == start, edges=list(edges.astype(np.int32)))

    shard = [F.size("vector").alias("size"), F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard")]
    index = index.select("*", *shard)
    fields = "ids array<long>, vector array<double>, size int, shard long"
    graph = staged(
        index.groupBy("size", "shard").applyInPandas(index_shard, f"{fields}, place long, entry boolean, edges array<int>"), "graph"
    )

    asked = wanted.select(F.col("id").alias("query_id"), "vector", F.size("vector").alias("size"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    # A shard's points come before its queries, which then pass by in batches.
    both = graph.unionByName(asked, allowMissingColumns=True).repartition(shards, "size", "shard")
    ordered = both.sortWithinPartitions("size", "shard", F.asc_nulls_last("place"))
    found = ordered.mapInPandas(partial(_search_shards, longest=longest, k=k, width=width), "query_id long, ids array<long>, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.select("query_id", F.explode("ids").alias("id"), "score")
        .filter(F.col("id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _distinct(rows: DataFrame, most: int, id_col: str, vector_col: str) -> DataFrame:
    """Each distinct vector once, with its ``most`` least ids."""
    least = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = _usable(rows, id_col, vector_col).withColumn("n", least).filter(F.col("n") <= most)
    return first.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")).select("ids", "vector")
