"""Nearest neighbours by inner product over sharded, robustly pruned graphs.

A search of a graph finds most of a query's nearest vectors, but fewer where lengths differ much
or vectors lie in tight groups.  Its answer is therefore checked: the score that it reached rules
out most cells of the shard, and vectors of the other cells are compared with the query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood.session import materialize

#: Vectors of one graph, and queries that meet a graph in one task.
SHARD_ROWS = 8192
DEGREE = 32
BEAM = 64
#: An edge is dropped if a kept neighbour is this much nearer to its end than the vector itself.
RELAXATION = 1.2

#: Cells of a shard that the check of an answer opens or rules out as a whole.
CELLS = 64

#: Tasks that build or search graphs at most; each works on one graph after another.
MAX_TASKS = 10_000


def build_index(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per shard: its vectors, the graph over them and the ids behind each vector.

    Rows are dealt to shards of about ``SHARD_ROWS`` by a hash of the id; every valid row is
    indexed.  A shard holds vectors of one length, since others have no inner product.
    Ids or vectors that are null, and vectors that are zero or hold null or non-finite numbers,
    take no part.  Equal vectors share one node of a graph.
    """
    rows = valid_vectors(vectors, id_col, vector_col)
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    return materialize(
        rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
        .withColumn("width", F.size("vector")).repartition(min(shards, MAX_TASKS), "width", "shard")
        .groupBy("width", "shard").applyInArrow(
            _build_shard, "shard int, width int, vectors binary, graph binary, ids binary, ends binary"))


def valid_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be searched."""
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", usable) & F.exists("vector", lambda x: x != 0))


def search(index: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest indexed vectors of each query other than the one with its own id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in
    double precision; ties go to the smaller id.  Queries meet every shard of their own length
    in blocks, and a shard answers each query with one row.
    """
    queries = valid_vectors(queries, id_col, vector_col)
    blocks = max(1, -(-queries.count() // SHARD_ROWS))
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # Two numbers for every SHARD_ROWS vectors.
    shards = F.broadcast(index.select("width", F.col("shard").alias("shard")))
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                    .withColumn("width", F.size("vector")).join(shards, "width"))
    meeting = ("width", "shard", "block")
    tasks = min(index.count() * blocks, MAX_TASKS) or 1
    spread = lambda rows: rows.repartition(tasks, *meeting).groupBy(*meeting)
    answers = spread(asked).cogroup(spread(graphs)).applyInArrow(
        lambda left, right: _search_shard(left, right, k), "query_id long, hits array<struct<score:double,id:long>>")
    best = F.slice(F.array_sort(F.flatten(F.collect_list("hits")), lambda a, b: F.when(
        a.score != b.score, F.when(a.score > b.score, -1).otherwise(1)).otherwise(
        F.when(a.id < b.id, -1).when(a.id > b.id, 1).otherwise(0))), 1, k)
    return answers.groupBy("query_id").agg(best.alias("hits")).select(
        "query_id", F.posexplode("hits").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), "hit.score")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors as they are if of single precision, else in double precision."""
    values = column.combine_chunks()
    values = values if isinstance(values, pa.Array) else values.chunk(0)
    numbers = values.flatten().to_numpy(zero_copy_only=False)
    return numbers.astype(np.float32 if numbers.dtype == np.float32 else np.float64).reshape(len(values), -1)


def _scaled(points: np.ndarray, axis: int | None = None) -> np.ndarray:
    """The points divided by a power of two (each its own, with ``axis``), so that single precision holds them."""
    largest = np.abs(points).max(axis=axis, keepdims=True, initial=0)
    return np.ldexp(points, -np.frexp(largest)[1])


def _build_shard(table: pa.Table) -> pa.Table:
    points, member = np.unique(_matrix(table.column("vector")), axis=0, return_inverse=True)
    ids = table.column("id").to_numpy()
    order = np.lexsort((ids, member.ravel()))
    ends = np.cumsum(np.bincount(member.ravel(), minlength=len(points)))
    graph = build_graph(lift(points))
    return pa.table({
        "shard": pa.array([table.column("shard")[0].as_py()], pa.int32()),
        "width": pa.array([points.shape[1]], pa.int32()),
        "vectors": pa.array([points.tobytes()]), "graph": pa.array([graph.tobytes()]),
        "ids": pa.array([ids[order].astype(np.int64).tobytes()]), "ends": pa.array([ends.astype(np.int64).tobytes()])})


def lift(points: np.ndarray) -> np.ndarray:
    """Add a coordinate that gives all vectors one length, so that the largest inner product
    with a query is also the smallest distance."""
    points = _scaled(points)
    lengths = (points.astype(np.float64) ** 2).sum(axis=1)
    extra = np.sqrt(np.maximum(lengths.max(initial=0) - lengths, 0))
    return np.concatenate([points, extra[:, None]], axis=1).astype(np.float32)


def build_graph(points: np.ndarray) -> np.ndarray:
    """Out-neighbours of every point, -1 where it has fewer than ``DEGREE``.

    Points enter in batches no larger than the graph.  A beam search over the graph so far
    proposes neighbours, pruning keeps diverse ones, and each new edge is also offered in the
    other direction.  Node 0 is where searches start.
    """
    n = len(points)
    graph = np.full((n, DEGREE), -1, np.int32)
    done = min(n, 64)
    first = np.arange(done)
    near = np.argsort(-points[:done] @ points[:done].T, axis=1)
    graph[:done] = _prune(points, first, near, first)
    while done < n:
        new = np.arange(done, min(n, 2 * done, done + 1024))
        found, _ = beam_search(points, graph, points[new], BEAM)
        graph[new] = _prune(points, new, found, new)
        source, target = np.repeat(new, DEGREE), graph[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        changed, starts, sizes = np.unique(target[order], return_index=True, return_counts=True)
        offered = np.full((len(changed), sizes.max()), -1, np.int32)
        offered[np.repeat(np.arange(len(changed)), sizes),
                np.arange(len(order)) - np.repeat(starts, sizes)] = source[order]
        for low in range(0, len(changed), 1024):
            part = slice(low, low + 1024)
            both = np.concatenate([graph[changed[part]], offered[part]], axis=1)
            graph[changed[part]] = _prune(points, changed[part], both, changed[part])
        done = int(new[-1]) + 1
    return graph


def _prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Keep ``DEGREE`` candidates per node: first those not much nearer to a kept one than to the
    node, then the nearest others, without which some nodes could not be reached."""
    missing = (candidates < 0) | (candidates == own[:, None])
    distance = _distances(points[nodes], points[candidates])
    distance[missing] = np.inf
    order = np.argsort(distance, axis=1, kind="stable")[:, :2 * BEAM]
    candidates = np.take_along_axis(candidates, order, axis=1)
    distance = np.take_along_axis(distance, order, axis=1)
    alive = np.isfinite(distance)
    turn = np.where(alive, 1, 2)
    count = np.zeros(len(nodes), int)
    for j in range(candidates.shape[1]):
        rows = np.flatnonzero(alive[:, j] & (count < DEGREE))
        if len(rows):
            turn[rows, j] = 0
            count[rows] += 1
            between = _distances(points[candidates[rows, j]], points[candidates[rows, j + 1:]])
            alive[rows, j + 1:] &= RELAXATION**2 * between > distance[rows, j + 1:]
    chosen = np.argsort(turn, axis=1, kind="stable")[:, :DEGREE]
    kept = np.full((len(nodes), DEGREE), -1, np.int32)
    kept[:, :chosen.shape[1]] = np.where(np.take_along_axis(turn, chosen, axis=1) < 2,
                                         np.take_along_axis(candidates, chosen, axis=1), -1)
    return kept


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances of each row's vector to the row's candidates."""
    inner = np.matmul(right, left[:, :, None])[:, :, 0]
    return np.maximum((left**2).sum(axis=1)[:, None] + (right**2).sum(axis=2) - 2 * inner, 0)


def beam_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes a greedy search reaches for each query, and their distances."""
    rows = np.arange(len(queries))
    nodes = np.full((len(queries), beam), -1, np.int32)
    distance = np.full((len(queries), beam), np.inf, np.float32)
    nodes[:, 0] = 0
    distance[:, 0] = _distances(queries, np.broadcast_to(points[:1], (len(queries), 1, points.shape[1])))[:, 0]
    closed = np.zeros(nodes.shape, bool)
    active = rows
    while len(active):
        open_distance = np.where(closed[active], np.inf, distance[active])
        at = open_distance.argmin(axis=1)
        going = np.isfinite(open_distance[np.arange(len(active)), at])
        active, at = active[going], at[going]
        if not len(active):
            break
        closed[active, at] = True
        near = graph[nodes[active, at]]
        known = (near[:, :, None] == nodes[active][:, None, :]).any(axis=2) | (near < 0)
        reached = _distances(queries[active], points[near])
        reached[known] = np.inf
        merged = np.concatenate([distance[active], reached], axis=1)
        order = np.argsort(merged, axis=1, kind="stable")[:, :beam]
        distance[active] = np.take_along_axis(merged, order, axis=1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], np.where(known, -1, near)], axis=1), order, axis=1)
        closed[active] = np.take_along_axis(
            np.concatenate([closed[active], np.zeros(near.shape, bool)], axis=1), order, axis=1)
    return nodes, distance


def make_cells(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """The members, centre and radius of every cell; a point lies in the cell of the nearest of ``CELLS`` points."""
    pivots = points[::-(-len(points) // CELLS)]
    nearest = ((pivots**2).sum(axis=1) - 2 * points @ pivots.T).argmin(axis=1)
    cells = []
    for number in np.unique(nearest):
        members = np.flatnonzero(nearest == number)
        centre = points[members].mean(axis=0)
        cells.append((members, centre, np.sqrt(((points[members] - centre)**2).sum(axis=1).max())))
    return cells


def complete(points: np.ndarray, cells: list, queries: np.ndarray, found: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query the ``k`` nodes of largest inner product, and all that tie with the last.

    ``found`` are the nodes that a graph search reached, -1 where there are fewer.  A cell is
    opened for the queries to which it may hold a node as near as the ``k``-th of those.
    """
    scores = np.full((len(queries), len(points)), -np.inf)
    rows, at = np.nonzero(found >= 0)
    scores[rows, found[rows, at]] = np.einsum("ij,ij->i", queries[rows], points[found[rows, at]])
    reached = np.sort(np.where(found >= 0, np.take_along_axis(scores, np.maximum(found, 0), axis=1), -np.inf), axis=1)
    lengths = np.sqrt((queries**2).sum(axis=1))
    # More than the rounding of any sum here.
    slack = 8 * (points.shape[1] + 8) * np.finfo(float).eps * lengths * np.sqrt((points**2).sum(axis=1).max())
    floor = (reached[:, -k] if found.shape[1] >= k else np.full(len(queries), -np.inf)) - slack
    for members, centre, radius in cells:
        open_to = np.flatnonzero(queries @ centre + lengths * radius + slack >= floor)
        if len(open_to):
            scores[np.ix_(open_to, members)] = queries[open_to] @ points[members].T
    nearest = []
    for score, least, margin in zip(scores, floor, slack):
        nodes = np.flatnonzero((score >= least) & (score > -np.inf))
        if len(nodes) > k:
            nodes = nodes[score[nodes] >= np.partition(score[nodes], -k)[-k] - margin]
        nearest.append(nodes)
    return nearest


def _search_shard(asked: pa.Table, graphs: pa.Table, k: int) -> pa.Table:
    schema = pa.schema([("query_id", pa.int64()),
                        ("hits", pa.list_(pa.struct([("score", pa.float64()), ("id", pa.int64())])))])
    if not asked.num_rows or not graphs.num_rows:
        return schema.empty_table()
    get = lambda name, kind: np.frombuffer(graphs.column(name)[0].as_py(), kind)
    graph = get("graph", np.int32).reshape(-1, DEGREE)
    ids, ends = get("ids", np.int64), get("ends", np.int64)
    width = graphs.column("width")[0].as_py()
    stored = graphs.column("vectors")[0].as_py()
    points = np.frombuffer(stored, f"f{len(stored) // (len(ends) * width)}").reshape(-1, width)
    starts = ends - np.diff(ends, prepend=0)
    lifted, scaled = lift(points), _scaled(points).astype(np.float64)
    cells = make_cells(scaled)
    own, queries = asked.column("id").to_numpy(), _matrix(asked.column("vector"))
    answers = []
    for low in range(0, len(queries), 1024):
        part = queries[low:low + 1024]
        found, _ = beam_search(lifted, graph, np.pad(_scaled(part, 1).astype(np.float32), ((0, 0), (0, 1))), max(BEAM, k + 1))
        # One more than asked for, since a query may find itself.
        nearest = complete(scaled, cells, _scaled(part, 1).astype(np.float64), found, k + 1)
        for query, node, self_id in zip(part.astype(np.float64), nearest, own[low:low + 1024]):
            score = points[node].astype(np.float64) @ query
            copies = np.minimum(ends[node] - starts[node], k + 1)
            score = np.repeat(score, copies)
            at = np.repeat(starts[node], copies) + np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            order = np.lexsort((ids[at], -score))
            order = order[ids[at][order] != self_id][:k]
            answers.append([{"score": s, "id": i} for s, i in zip(score[order].tolist(), ids[at][order].tolist())])
    return pa.table({"query_id": own, "hits": answers}, schema=schema)
