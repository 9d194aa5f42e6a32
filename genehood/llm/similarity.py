"""Exact Jaccard similarity join of documents, and near-duplicate removal built on it.

Jaccard distance is a metric, so pivots split a set of documents into Voronoi regions,
and the triangle inequality tells which documents near a border must also enter the
neighbouring region.  Unrelated texts all lie at distance 1 from any pivot, where no
pivot can part them; so the corpus is first cut into *cells*: documents that agree on
all shingles of one hash class.  Linked documents share a cell, and documents joined by
cells form the outermost regions, which the pivots then split recursively.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genehood.llm.components import connected_components
from genehood.llm.hashing import mix, shingle_sets, small_batches
from genehood.session import materialize

#: Hash classes examined per document and size band.  Two linked documents miss each other
#: in all of them with a probability below 1e-7 at the very threshold, far less above it.
CLASSES = 48
#: Documents of one region joined by one task; larger regions are joined block by block.
REGION_ROWS = 3000
#: Regions of at most so many documents are compared directly.
LEAF_ROWS = 256
PIVOTS = 8


def similar_documents(docs: DataFrame, percent: int, words: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Class of every document under links of at least ``percent`` % shingle overlap.

    Returns ``id_col``, ``n_shingles`` (distinct runs of ``words`` words; a shorter text is
    one shingle), ``component_id`` (the smallest id reachable over links) and ``n_links``
    (other distinct texts it is linked with).  Null and wordless texts have no shingles and
    link with nothing.  Rows without an id come back with a null component and link nothing;
    rows repeating an id come back once each, as copies.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    signed = materialize(docs.mapInArrow(
        lambda batches: _signatures(batches, percent, words),
        "id long, n long, print long, cells array<long>"))
    sets = materialize(signed.where("n > 0 and id is not null").groupBy("n", "print").agg(
        F.min("id").alias("node"), F.min_by("cells", "id").alias("cells")))
    cells = sets.select("node", F.explode("cells").alias("cell"))
    near = materialize(
        cells.groupBy("cell").agg(F.min("node").alias("a"), F.count("*").alias("members"))
        .where("members > 1").drop("members")
        .join(cells, "cell").where("a <> node").select("a", F.col("node").alias("b")).distinct())
    regions = connected_components(near).select("node", F.col("component").alias("region"))
    links = materialize(_join_regions(docs, regions, percent, words))
    joined = connected_components(links.where("b is not null").select("a", "b"))
    smallest = joined.groupBy("component").agg(F.min("node").alias("component_id"))
    degree = links.where("b is null").groupBy(F.col("a").alias("node")).agg(
        F.sum("found").alias("n_links"))
    classes = (sets.select("n", "print", "node")
               .join(joined.join(smallest, "component").drop("component"), "node", "left")
               .join(degree, "node", "left"))
    return (signed.select("id", "n", "print").join(classes, ["n", "print"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "node", "id"))
                    .alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without all but the smallest id of each class of similar texts.

    Rows without an id stay; of rows repeating an id and text, all or none stay.
    """
    classes = similar_documents(docs, percent, words, id_col, text_col)
    gone = classes.where(F.col("component_id") < F.col(id_col)).select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti")


def _size_bands(n: int, percent: int) -> list[tuple[int, int]]:
    """Bands of set sizes that a set of ``n`` shares with its possible partners.

    Band ``t`` holds the sizes whose partners' larger set is in step ``t``; each comes with
    the most elements by which two linked sets of the band can differ.
    """
    edges = _band_edges(percent)
    step = int(np.searchsorted(edges, n, "right")) - 1
    bands = [step]
    if n * 100 >= edges[step + 1] * percent:
        bands.append(step + 1)
    return [(t, 2 * (edges[t + 1] - 1) * (100 - percent) // (100 + percent)) for t in bands]


def _band_edges(percent: int) -> list[int]:
    """Lower ends of the size steps; each spans two factors of the similarity."""
    if percent not in _EDGES:
        edges = [1]
        while edges[-1] < 1 << 40:
            edges.append(max(edges[-1] + 1, int(edges[-1] * (100 / percent) ** 2)))
        _EDGES[percent] = edges
    return _EDGES[percent]


_EDGES: dict[int, list[int]] = {}


def _signatures(batches: Iterator[pa.RecordBatch], percent: int, words: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = shingle_sets(batch.column("text").to_pylist(), words)
        cells = [_cells(s, percent) for s in sets]
        yield pa.RecordBatch.from_arrays([
            batch.column("id").cast(pa.int64()),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array(np.array([mix(s ^ np.uint64(len(s))).sum(dtype=np.uint64) for s in sets],
                              np.uint64).view(np.int64)),
            pa.ListArray.from_arrays(
                pa.array(np.cumsum([0] + [len(c) for c in cells]), pa.int32()),
                pa.array(np.concatenate([np.empty(0, np.uint64), *cells]).view(np.int64))),
        ], ["id", "n", "print", "cells"])


def _cells(values: np.ndarray, percent: int) -> np.ndarray:
    """About ``CLASSES`` hashes per size band: equal for sets that agree on a hash class.

    With one class more than linked sets can have differences, a class stays untouched with
    probability 1/e or more.  Small sets have few classes and get several divisions.
    """
    found = []
    for band, most in _size_bands(len(values), percent) if len(values) else []:
        if not most:
            continue  # only equal sets can link there
        classes = most + 1
        turns = -(-CLASSES // classes)
        mixed = mix(values[None, :] ^ np.arange(1, turns + 1, dtype=np.uint64)[:, None] * np.uint64(band + 1))
        own = ((mixed >> np.uint64(20)) % np.uint64(classes)).astype(np.int64)
        own += classes * np.arange(turns)[:, None]
        kept = own < (CLASSES if classes > CLASSES else turns * classes)
        size = CLASSES if classes > CLASSES else turns * classes
        sums = np.zeros(size, np.uint64)
        np.add.at(sums, own[kept], mix(mixed[kept]))
        # Nearly empty classes agree between unrelated texts; the fuller ones suffice.
        least = 3 if _band_edges(percent)[band] >= 4 * classes else 2
        full = np.flatnonzero(np.bincount(own[kept], minlength=size) >= least)
        found.append(mix(sums[full] + mix((full + size * (band + 1)).astype(np.uint64))))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _join_regions(docs: DataFrame, regions: DataFrame, percent: int, words: int) -> DataFrame:
    """Links inside every region: spanning pairs ``(a, b)`` and link counts ``(a, null, found)``."""
    blocks = materialize(regions.groupBy("region").agg(
        F.ceil(F.count("*") / REGION_ROWS).cast("int").alias("blocks")))
    placed = regions.join(blocks, "region").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # Blocks of a large region meet pairwise: block i goes to all tasks (i, j) and (j, i).
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = placed.withColumn("other", other).select(
        "node", "region", "block", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"))
    rows = docs.join(tasks, F.col("id") == F.col("node")).select(
        "region", "low", "high", "block", "node", "text")
    return rows.groupBy("region", "low", "high").applyInArrow(
        lambda table: _join_task(table, percent, words), "a long, b long, found long")


def _join_task(table: pa.Table, percent: int, words: int) -> pa.Table:
    ids, first = np.unique(table.column("node").to_numpy(), return_index=True)
    blocks = table.column("block").to_numpy()[first]
    texts = table.column("text").take(pa.array(first)).to_pylist()
    sets = shingle_sets(texts, words)
    pairs = linked_pairs(sets, percent)
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    if low != high:
        pairs = pairs[blocks[pairs[:, 0]] != blocks[pairs[:, 1]]]
    roots = _spanning_pairs(len(sets), pairs)
    degree = np.bincount(pairs.ravel(), minlength=len(sets))
    linked = np.flatnonzero(degree)
    return pa.table({
        "a": pa.array(np.concatenate([ids[roots[:, 0]], ids[linked]]), pa.int64()),
        "b": pa.concat_arrays([pa.array(ids[roots[:, 1]], pa.int64()), pa.nulls(len(linked), pa.int64())]),
        "found": pa.array(np.concatenate([np.ones(len(roots), np.int64), degree[linked]]), pa.int64()),
    })


def linked_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """All index pairs whose sets overlap by at least ``percent`` % of their union."""
    sizes = np.array([len(s) for s in sets], np.int64)
    found = _split_by_pivots(sets, sizes, np.arange(len(sets)), percent)
    return np.unique(np.concatenate([np.empty((0, 2), np.int64), *found]), axis=0)


def _split_by_pivots(sets: list[np.ndarray], sizes: np.ndarray, members: np.ndarray,
                     percent: int) -> list[np.ndarray]:
    if len(members) <= LEAF_ROWS:
        return [_compare_all(sets, sizes, members, members, percent)]
    pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
    common = _overlaps(sets, members, pivots)
    distance = 1 - common / (sizes[members][:, None] + sizes[pivots][None, :] - common)
    # x and y within r: where y is nearest to q, d(x, q) <= d(x, nearest) + 2 r.
    reach = distance.min(axis=1, keepdims=True) + 2 * (1 - percent / 100) + 1e-9
    inside = distance <= reach
    if inside.sum() > 2 * len(members):
        step = 4 * LEAF_ROWS
        parts = [members[i:i + step] for i in range(0, len(members), step)]
        return [_compare_all(sets, sizes, a, b, percent) for i, a in enumerate(parts) for b in parts[i:]]
    regions = [members[inside[:, k]] for k in range(PIVOTS)]
    if max(map(len, regions)) > 0.9 * len(members):
        return [_compare_all(sets, sizes, members, members, percent)]
    return [pairs for region in regions if len(region) > 1
            for pairs in _split_by_pivots(sets, sizes, region, percent)]


def _overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the pairwise intersections, from incidence matrices over slices of the shingles."""
    values = [np.concatenate([sets[i] for i in side]) for side in (left, right)]
    rows = [np.repeat(np.arange(len(side)), [len(sets[i]) for i in side]) for side in (left, right)]
    shared = np.intersect1d(*values)
    common = np.zeros((len(left), len(right)), np.float32)
    places = []
    for value, row in zip(values, rows):
        at = np.minimum(np.searchsorted(shared, value), max(len(shared) - 1, 0))
        hit = shared[at] == value if len(shared) else np.zeros(len(value), bool)
        order = np.argsort(at[hit], kind="stable")
        places.append((at[hit][order], row[hit][order]))
    for start in range(0, len(shared), 4096):
        parts = []
        for (at, row), side in zip(places, (left, right)):
            a, b = np.searchsorted(at, [start, start + 4096])
            matrix = np.zeros((len(side), min(4096, len(shared) - start)), np.float32)
            matrix[row[a:b], at[a:b] - start] = 1
            parts.append(matrix)
        common += parts[0] @ parts[1].T
    return common.astype(np.int64)


def _compare_all(sets: list[np.ndarray], sizes: np.ndarray, left: np.ndarray, right: np.ndarray,
                 percent: int) -> np.ndarray:
    common = _overlaps(sets, left, right)
    union = sizes[left][:, None] + sizes[right][None, :] - common
    i, j = np.nonzero((100 * common >= percent * union) & (union > 0))
    pairs = np.stack([left[i], right[j]], axis=1)
    return np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1)


def _spanning_pairs(n: int, pairs: np.ndarray) -> np.ndarray:
    """One pair per document and the root of its component, from all pairs of a task."""
    root = np.arange(n)
    while len(pairs):
        a, b = root[pairs[:, 0]], root[pairs[:, 1]]
        low = np.minimum(a, b)
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    moved = np.flatnonzero(root != np.arange(n))
    return np.stack([root[moved], moved], axis=1)
