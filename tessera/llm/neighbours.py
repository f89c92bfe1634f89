"""Approximate nearest neighbours by inner product: an NN-descent graph and greedy search in it.

A neighbour of a neighbour is likely a neighbour.  Every node keeps a list of its nearest
nodes so far.  In each round a node introduces the members of its list, and the nodes that
list it, to each other; a node keeps whoever is nearer than its farthest.  Rounds are Spark
joins: nodes are dealt over blocks, each block gets the vectors that its lists name, once,
and sends every node the best it found.  The number of blocks follows the number of nodes,
so a task's share stays the same.  Rounds end when hardly any list gains a member.

A query starts at its own node and moves on to the neighbours of the nearest nodes it knows,
until a step finds none that are nearer.

Equal vectors are one node, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType

from tessera.session import materialize

NODE = "id long, vec binary, near binary, score binary"
BLOCK_NODES = 8192
# The graph is done when a round changes less than this share of all places on the lists.
FEW = 0.001
INTRODUCED = 12


def _longs(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values, np.int64).tobytes()


def _vectors(column: pa.Array) -> np.ndarray:
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.float32).reshape(len(column), -1)


def _best(owner: np.ndarray, other: np.ndarray, score: np.ndarray, size: int) -> pa.RecordBatch:
    """The ``size`` highest-scored others of each owner, without repetition."""
    order = np.lexsort((other, -score, owner))
    owner, other, score = owner[order], other[order], score[order]
    # Equal pairs have equal scores up to rounding, and so stand side by side or nearly so.
    new = np.append(True, (owner[1:] != owner[:-1]) | (other[1:] != other[:-1]))[: len(owner)]
    owner, other, score = owner[new], other[new], score[new]
    first = np.searchsorted(owner, owner)
    keep = np.arange(len(owner)) - first < size
    owner, other, score = owner[keep], other[keep], score[keep]
    ids, starts = np.unique(owner, return_index=True)
    ends = [*starts[1:].tolist(), len(owner)]
    spans = list(zip(starts.tolist(), ends)) if len(ids) else []
    near = [_longs(other[a:b]) for a, b in spans]
    scores = [score[a:b].astype(np.float32).tobytes() for a, b in spans]
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(near, pa.binary()), pa.array(scores, pa.binary())], ["id", "near", "score"])


def _merged(size: int):
    @F.arrow_udf("near binary, score binary")
    def merge(lists: pa.Array) -> pa.Array:
        near, score = [], []
        for found in lists.to_pylist():
            ids = np.frombuffer(b"".join(x["near"] for x in found), np.int64)
            values = np.frombuffer(b"".join(x["score"] for x in found), np.float32)
            order = np.lexsort((ids, -values))
            _, first = np.unique(ids[order], return_index=True)
            order = order[np.sort(first)][:size]
            near.append(_longs(ids[order]))
            score.append(values[order].tobytes())
        return pa.StructArray.from_arrays([pa.array(near, pa.binary()), pa.array(score, pa.binary())], ["near", "score"])

    return merge


def _update(nodes: DataFrame, proposals: DataFrame, size: int) -> DataFrame:
    """Merge proposed neighbours ``(id, near, score)`` into the nodes' lists."""
    known = proposals.union(nodes.select("id", "near", "score").where("near is not null"))
    lists = known.groupBy("id").agg(F.collect_list(F.struct("near", "score")).alias("lists"))
    joined = nodes.select("id", "vec", F.col("near").alias("old")).join(lists, "id", "left").withColumn("m", _merged(size)(F.coalesce("lists", F.array())))
    return materialize(joined.select("id", "vec", "m.near", "m.score", _gained(F.col("m.near"), F.col("old")).alias("gained")), "neighbour-graph")


def _gained(near: Column, old: Column) -> Column:
    """How many members of a list are new."""

    @F.arrow_udf("long")
    def gained(near: pa.Array, old: pa.Array) -> pa.Array:
        return pa.array([0 if a == b else len(np.setdiff1d(np.frombuffer(a, np.int64), np.frombuffer(b or b"", np.int64))) for a, b in zip(near.to_pylist(), old.to_pylist())], pa.int64())

    return gained(near, old)


def _acquaint(nodes: DataFrame, size: int, seed: int, groups: int) -> DataFrame:
    """First neighbours: the nearest among about a thousand nodes that a seeded hash puts together."""

    def compare(group: pa.Table) -> pa.Table:
        ids, vectors = group.column("id").to_numpy(), _vectors(group.column("vec").combine_chunks())
        score = vectors @ vectors.T
        np.fill_diagonal(score, -np.inf)
        count = min(size, len(ids) - 1)
        if count < 1:
            return pa.Table.from_batches([_best(ids[:0], ids[:0], score[0, :0], size)])
        top = np.argpartition(-score, count - 1, 1)[:, :count]
        return pa.Table.from_batches([_best(np.repeat(ids, count), ids[top].ravel(), np.take_along_axis(score, top, 1).ravel(), size)])

    return nodes.select(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(groups)).alias("g"), "id", "vec").groupBy("g").applyInArrow(compare, "id long, near binary, score binary")


def _round(nodes: DataFrame, size: int, blocks: int) -> DataFrame:
    """Introduce the nodes on each list, and those that have its owner on theirs, to each other."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("near").to_pylist()
            own = np.repeat(batch.column("id").to_numpy(), [len(x) // 8 for x in near])
            other = np.frombuffer(b"".join(near), np.int64)
            host, guest = np.append(own, other), np.append(other, own)
            yield pa.RecordBatch.from_arrays([pa.array((host % blocks).astype(np.int32)), pa.array(host), pa.array(guest)], ["block", "host", "guest"])

    def introduce(met: pa.Table, known: pa.Table) -> pa.Table:
        ids = known.column("id").to_numpy()
        order = np.argsort(ids)
        ids, vectors = ids[order], _vectors(known.column("vec").combine_chunks())[order]
        least = known.column("least").to_numpy()[order]
        host, guest = met.column("host").to_numpy(), np.searchsorted(ids, met.column("guest").to_numpy())
        order = np.lexsort((guest, host))
        host, guest = host[order], guest[order]
        new = np.append(True, (host[1:] != host[:-1]) | (guest[1:] != guest[:-1]))
        host, guest = host[new], guest[new]
        # A host that very many list introduces them in parties of a bounded size.
        place = np.arange(len(host)) - np.searchsorted(host, host)
        cut = np.flatnonzero(np.append(True, host[1:] != host[:-1]) | (place % (3 * size) == 0))
        found, held = [], 0
        for a, b in zip(cut.tolist(), [*cut[1:].tolist(), len(host)]):
            party = guest[a:b]
            score = vectors[party] @ vectors[party].T
            np.fill_diagonal(score, -np.inf)
            count = min(INTRODUCED, len(party) - 1)
            if count < 1:
                continue
            top = np.argpartition(-score, count - 1, 1)[:, :count]
            best = np.take_along_axis(score, top, 1)
            good = best > least[party][:, None]
            found.append((np.repeat(party, count)[good.ravel()], party[top][good], best[good]))
            held += len(found[-1][0])
        if not held:
            return pa.Table.from_batches([_best(ids[:0], ids[:0], least[:0], size)])
        one, two, score = (np.concatenate(x) for x in zip(*found))
        return pa.Table.from_batches([_best(ids[one], ids[two], score, size)])

    met = nodes.select("id", "near").mapInArrow(meet, "block int, host long, guest long")
    needed = met.select(F.col("block").alias("to"), F.col("guest").alias("id")).distinct()
    known = needed.join(nodes.select("id", "vec", _farthest(F.col("score"), size).alias("least")), "id")
    return met.groupBy("block").cogroup(known.groupBy("to")).applyInArrow(introduce, "id long, near binary, score binary")


def _farthest(score: Column, size: int) -> Column:
    """The score a newcomer must beat to enter a full list."""

    @F.arrow_udf("float")
    def least(scores: pa.Array) -> pa.Array:
        return pa.array([float(np.frombuffer(s, np.float32)[-1]) if len(s) == 4 * size else -np.inf for s in scores.to_pylist()], pa.float32())

    return least(score)


def neighbour_graph(nodes: DataFrame, size: int = 56, rounds: int | None = None) -> DataFrame:
    """The graph of ``nodes (id, vec)``: each with its ``size`` nearest found and their scores, nearest first.

    Rounds go on until hardly any list changes, or for at most ``rounds``.
    """
    graph = materialize(nodes.select("id", "vec", F.lit(None).cast("binary").alias("near"), F.lit(None).cast("binary").alias("score")), "neighbour-nodes")
    count = graph.count()
    blocks, groups = -(-count // BLOCK_NODES) or 1, -(-8 * count // BLOCK_NODES) or 1
    # Two ways of putting nodes together link the groups of either.
    graph = _update(graph, _acquaint(graph, size // 2, 1, groups).union(_acquaint(graph, size // 2, 2, groups)), size)
    done = 0
    while done != rounds:
        graph = _update(graph, _round(graph, size, blocks), size)
        done += 1
        if (graph.agg(F.sum("gained")).first()[0] or 0) <= FEW * size * count:
            break
    return graph.drop("gained")


@F.arrow_udf(ArrayType(LongType()))
def _ids(column: pa.Array) -> pa.Array:
    lists = column.to_pylist()
    ends = np.cumsum([0, *(len(x) // 8 for x in lists)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(lists), np.int64)))


@F.arrow_udf(FloatType())
def _product(one: pa.Array, two: pa.Array) -> pa.Array:
    return pa.array(np.einsum("ij,ij->i", _vectors(one), _vectors(two)))


def greedy_search(graph: DataFrame, queries: DataFrame, size: int = 56, width: int = 5) -> DataFrame:
    """The nearest nodes found for ``queries (id)``, which are nodes of the graph: ``(id, near array<long>)``.

    A query holds the ``size`` nearest nodes it has seen.  Each step looks at the neighbours of
    those among its ``width`` nearest that it has not looked at before, until there are none.
    So a step makes a fixed number of pairs for each query, whatever the size of the graph.
    """
    to_do = F.array_except(F.slice("near", 1, width), "seen")
    held = graph.join(queries, "id", "left_semi").select(F.col("id").alias("query"), _ids("near").alias("near"))
    held = materialize(held.withColumn("seen", F.array().cast("array<long>")).withColumn("next", to_do), "greedy-search")
    vectors, settled = graph.select("id", "vec"), []
    while True:
        settled.append(held.where("size(next) = 0"))
        held = held.where("size(next) > 0")
        if not held.limit(1).count():
            break
        reached = held.select("query", F.explode("next").alias("id")).join(graph.select("id", "near"), "id").select("query", F.explode(_ids("near")).alias("id"))
        pairs = reached.union(held.select("query", F.explode("near"))).where("id <> query").distinct()
        both = pairs.join(vectors, "id").join(vectors.select(F.col("id").alias("query"), F.col("vec").alias("asked")), "query")
        scored = both.select("query", F.struct((-_product("asked", "vec")).alias("far"), "id").alias("found"))
        # At most (width + 1) * size nodes for each query.
        nearest = F.slice(F.array_sort(F.collect_list("found")), 1, size).getField("id")
        found = scored.groupBy("query").agg(nearest.alias("near"))
        seen = held.select("query", F.concat("seen", "next").alias("seen"))
        held = materialize(found.join(seen, "query").withColumn("next", to_do), "greedy-search")
    return reduce(DataFrame.union, settled).select(F.col("query").alias("id"), "near")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 56, rounds: int | None = None) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other rows of each row where ``is_query`` holds.

    Ranks start at 1; ties go to the smaller id.  Scores are inner products in double
    precision.  Rows with a null id take no part, nor do vectors that are null, zero, of
    another length than most, or hold a null or non-finite component.  Repeated rows count once.
    """
    v = F.col("v")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("asks")).where(F.col("vec_id").isNotNull() & sound)
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").select("n").first()
    rows = rows.where(F.size("v") == (length[0] if length else 0)).distinct()
    first = rows.groupBy("v").agg(F.min("vec_id").alias("node"))
    placed = materialize(rows.join(first, "v"), "vector-nodes")

    @F.arrow_udf("binary")
    def pack(column: pa.Array) -> pa.Array:
        return pa.array([np.asarray(x, np.float32).tobytes() for x in column.to_pylist()], pa.binary())

    graph = neighbour_graph(placed.where("vec_id = node").select(F.col("node").alias("id"), pack("v").alias("vec")), size, rounds)
    asked = placed.where("asks").select(F.col("node").alias("id")).distinct()
    found = greedy_search(graph, asked, size).select(F.col("id").alias("node"), F.explode("near").alias("near"))
    found = found.union(asked.select("id", "id"))
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest.
    least = Window.partitionBy("node").orderBy("vec_id")
    copies = placed.withColumn("copy", F.row_number().over(least)).where(F.col("copy") <= k + 1).select(F.col("node").alias("near"), "vec_id")
    heads = placed.where("vec_id = node")
    product = F.aggregate(F.zip_with("v", "w", lambda x, y: x * y), F.lit(0.0), lambda a, b: a + b)
    scored = found.join(heads.select("node", "v"), "node").join(heads.select(F.col("node").alias("near"), F.col("v").alias("w")), "near").select("node", "near", product.alias("score"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    pairs = placed.where("asks").select(F.col("vec_id").alias("query_id"), "node").join(scored, "node").join(copies, "near").where("vec_id <> query_id")
    return pairs.select("query_id", F.row_number().over(nearest).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
