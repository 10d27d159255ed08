"""Approximate nearest neighbours by cosine, with a pruned graph per shard.

Vectors are dealt to shards of bounded size. In each, a directed graph is
grown batch by batch: a greedy search on the graph so far proposes neighbours
for the new vectors, and a candidate stays a neighbour unless one already kept
is closer to it by the factor ``SLACK``. That keeps few but diverse edges,
which a beam search then follows for each query. Every query visits every
shard, and the best of all shards are its neighbours.

Copies of one vector share a node, which carries the smallest ids: of copies,
which are equally near, only those can be among the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.session import WorkTables, ship_package, table

NEAREST = 5
EDGES = 32
SLACK = 1.2
BUILD_BEAM = 64
SEARCH_BEAM = 128
SHARD_ROWS = 8_192
BATCH = 256
QUERY_STEP = 50


class Graph:
    """A searchable graph over unit vectors (float32, a row each)."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.edges = np.full((len(vectors), EDGES), -1, np.int32)
        centre = vectors.mean(axis=0)
        order = np.random.default_rng(5).permutation(len(vectors))
        entry = int(np.argmax(vectors @ centre))
        order = np.concatenate(([entry], order[order != entry]))
        self.entry, done = entry, min(BATCH, len(order))
        first = order[:done]
        self._connect(first, np.broadcast_to(first, (done, done)))
        while done < len(order):
            batch = order[done : done + min(BATCH, max(32, done // 8))]
            self._connect(batch, self.search(vectors[batch], BUILD_BEAM))
            done += len(batch)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """The ``beam`` nodes nearest to each query that a greedy search finds, nearest first, padded by -1."""
        rows = np.arange(len(queries))[:, None]
        nodes = np.full((len(queries), beam), -1, np.int64)
        near = np.full((len(queries), beam), -np.inf, np.float32)
        spent = np.zeros((len(queries), beam), bool)
        seen = np.zeros((len(queries), len(self.vectors)), bool)
        nodes[:, 0], near[:, 0], seen[:, self.entry] = self.entry, queries @ self.vectors[self.entry], True
        width = min(4, beam)
        while True:
            waiting = np.where(spent | (nodes < 0), -np.inf, near)
            best = np.argpartition(-waiting, width - 1, axis=1)[:, :width] if width < beam else np.broadcast_to(np.arange(beam), near.shape)
            open_nodes = waiting[rows, best] > -np.inf
            busy = np.flatnonzero(open_nodes.any(axis=1))
            if not len(busy):
                return nodes
            spent[rows, best] = True
            reached = self.edges[np.where(open_nodes, nodes[rows, best], 0)[busy]]
            reached = np.where(open_nodes[busy][:, :, None], reached, -1).reshape(len(busy), -1).astype(np.int64)
            reached = np.sort(reached, axis=1)
            fresh = (reached >= 0) & ~seen[busy[:, None], reached]
            fresh[:, 1:] &= reached[:, 1:] != reached[:, :-1]
            line, column = np.nonzero(fresh)
            found = reached[line, column]
            seen[busy[line], found] = True
            likeness = np.full(reached.shape, -np.inf, np.float32)
            likeness[line, column] = np.einsum("ij,ij->i", self.vectors[found], queries[busy[line]])
            both_nodes = np.concatenate((nodes[busy], np.where(fresh, reached, -1)), axis=1)
            both_near = np.concatenate((near[busy], likeness), axis=1)
            both_spent = np.concatenate((spent[busy], np.zeros(fresh.shape, bool)), axis=1)
            keep = np.argsort(-both_near, axis=1, kind="stable")[:, :beam]
            lines = np.arange(len(busy))[:, None]
            nodes[busy], near[busy], spent[busy] = both_nodes[lines, keep], both_near[lines, keep], both_spent[lines, keep]

    def _pruned(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Up to ``EDGES`` diverse neighbours per node out of its candidates (-1: none)."""
        usable = (candidates >= 0) & (candidates != nodes[:, None])
        points = self.vectors[np.maximum(candidates, 0)]
        distance = np.where(usable, 1 - np.einsum("ncd,nd->nc", points, self.vectors[nodes]), np.inf)
        order = np.argsort(distance, axis=1)
        lines = np.arange(len(nodes))[:, None]
        candidates, distance, points = candidates[lines, order], distance[lines, order], points[lines, order]
        open_ones, kept = np.isfinite(distance), np.zeros(candidates.shape, np.int64)
        out = np.full((len(nodes), EDGES), -1, np.int32)
        for turn in range(candidates.shape[1]):
            chosen = np.flatnonzero(open_ones[:, turn] & (kept[:, 0] < EDGES))
            if not len(chosen):
                continue
            out[chosen, kept[chosen, 0]] = candidates[chosen, turn]
            kept[chosen, 0] += 1
            between = 1 - np.einsum("ncd,nd->nc", points[chosen], points[chosen, turn])
            open_ones[chosen] &= SLACK * between > distance[chosen]
        return out

    def _connect(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        """Give new nodes their edges, and their neighbours edges back."""
        self.edges[nodes] = self._pruned(nodes, candidates)
        sources, targets = np.repeat(nodes, EDGES), self.edges[nodes].ravel()
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order], targets[order]
        changed, firsts, counts = np.unique(targets, return_index=True, return_counts=True)
        for start in range(0, len(changed), BATCH):
            part = slice(start, start + BATCH)
            back = np.full((len(changed[part]), counts[part].max()), -1, np.int64)
            line = np.repeat(np.arange(len(back)), counts[part])
            column = np.arange(len(line)) - np.repeat(firsts[part] - firsts[part][0], counts[part])
            back[line, column] = sources[firsts[part][0] : firsts[part][0] + len(line)]
            have = self.edges[changed[part]].astype(np.int64)
            back[(back[:, :, None] == have[:, None, :]).any(axis=2)] = -1
            self.edges[changed[part]] = self._pruned(changed[part], np.concatenate((have, back), axis=1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=-1) / np.sqrt((a * a).sum(axis=-1) * (b * b).sum(axis=-1))


def _search_shards(nearest: int):
    """Rows arrive by shard, its vectors before the queries; each query leaves with the shard's best."""

    def best(graph: Graph, ids: list, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        rows = []
        for start in range(0, len(queries), BATCH):
            block = queries[start : start + BATCH]
            found = graph.search(_unit(block).astype(np.float32), SEARCH_BEAM)[:, : 4 * nearest]
            for query_id, query, nodes in zip(query_ids[start : start + BATCH].tolist(), block, found):
                nodes = nodes[nodes >= 0]
                scores = _cosine(vectors[nodes], query[None, :])
                ranked = sorted((-s, v) for s, node in zip(scores.tolist(), nodes.tolist()) for v in ids[node] if v != query_id)
                rows.extend((query_id, v, -s) for s, v in ranked[:nearest])
        columns = list(zip(*rows)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    def matrix(rows: pa.RecordBatch) -> np.ndarray:
        return rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, gathered, graph, ids, vectors = None, [], None, [], None
        for batch in batches:
            shards = batch.column("shard").to_numpy(zero_copy_only=False)
            is_query = batch.column("is_query").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.concatenate(([True], (shards[1:] != shards[:-1]) | (is_query[1:] != is_query[:-1]), [True]))) if len(shards) else [0]
            for a, b in zip(cuts[:-1], cuts[1:]):
                rows = batch.slice(a, b - a)
                if shards[a] != shard:
                    shard, gathered, graph = shards[a], [], None
                if not is_query[a]:
                    gathered.append(rows)
                elif gathered:
                    if graph is None:
                        ids = [i for part in gathered for i in part.column("ids").to_pylist()]
                        vectors = np.concatenate([matrix(part) for part in gathered])
                        graph = Graph(_unit(vectors).astype(np.float32))
                    query_ids = np.array([i[0] for i in rows.column("ids").to_pylist()])
                    yield best(graph, ids, vectors, query_ids, matrix(rows))

    return search


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``nearest`` vectors found for each query, by cosine, ties to the smaller id.

    Both inputs have vec_id and embedding; other columns are ignored. Returns
    query_id, rank from 1, vec_id and score, the cosine in double precision. A
    query is no neighbour of itself. Vectors that are null, zero or hold a null
    or non-finite component take no part, and only vectors of a query's own
    length are compared with it.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work = WorkTables(spark, "neighbours")
    clean = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull() & _usable(F.col("vector"))
    )
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = clean(vectors).distinct().withColumn("copy", copies).filter(F.col("copy") <= nearest + 1)
    nodes = work.save(nodes.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    lengths = {r["length"]: -(-r["count"] // shard_rows) for r in nodes.groupBy(F.size("vector").alias("length")).count().collect()}
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shards_of = F.create_map(*(F.lit(x) for pair in lengths.items() for x in pair))[F.size("vector")]
    most = max(lengths.values())
    first = F.size("vector").cast("long") * most
    dealt = nodes.select((first + F.pmod(F.xxhash64("vector"), shards_of)).alias("shard"), F.lit(False).alias("is_query"), "ids", "vector")
    asked = clean(queries).distinct().filter(shards_of.isNotNull())
    asked = asked.select(F.explode(F.sequence(first, first + shards_of - 1)).alias("shard"), F.lit(True).alias("is_query"), F.array("vec_id").alias("ids"), "vector")
    by_shard = dealt.unionByName(asked).repartition(sum(lengths.values()), "shard").sortWithinPartitions("shard", "is_query")
    found = work.save(by_shard.mapInArrow(_search_shards(nearest), "query_id long, vec_id long, score double"))
    work.drop(nodes)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """Neighbours of every vector whose id is divisible by ``QUERY_STEP``, among the whole ``embeddings`` table."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))
