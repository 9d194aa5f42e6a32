"""Uniform random shuffle of a table into shards of exactly equal size."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood.session import materialize

#: Each source partition permutes its own rows; more partitions than this are joined first.
MAX_SOURCES = 1024
#: Rows of a shard that one task permutes; larger shards consist of several such blocks.
BLOCK_ROWS = 4_000_000


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Every assignment of rows to shards and slots is equally likely, and shard sizes differ by
    one at most.  The numbers of rows that each source partition sends to each block of a
    shard are drawn first (multivariate hypergeometric); each partition then permutes its
    rows and deals them out by these numbers, and each block permutes what it received.
    No task sees more than a partition or a block.  Repeated rows and nulls are rows like others.
    Columns of ``rows`` that are called ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    part, row = "__source_part", "__source_row"
    draw = lambda step: F.xxhash64(F.lit(seed), F.lit(step), F.col(row))
    # Permuted where they are, the rows travel only once, to their block.
    placed = materialize(rows.coalesce(MAX_SOURCES).withColumn(part, F.spark_partition_id())
                         .withColumn(row, F.monotonically_increasing_id())
                         .withColumn("__draw", draw(1)).sortWithinPartitions("__draw", row).drop("__draw")
                         .withColumn("__rank", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1))
    counts = {r[part]: r["count"] for r in placed.groupBy(part).count().collect()}
    blocks = shard_blocks(sum(counts.values()), shards)
    sent = communication_matrix(list(counts.values()), [b["rows"] for b in blocks], seed)
    deals = [{"__source": source, "__ends": np.cumsum(line).tolist()} for source, line in zip(counts, sent)]
    table = lambda records, schema: spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema}>>")))
    dealt = (placed.join(table(deals, "__source:int,__ends:array<bigint>"), F.col(part) == F.col("__source"))
             .withColumn("__block", F.size(F.filter("__ends", lambda end: end < F.col("__rank"))))
             .withColumn("__draw", draw(2)))
    slot = F.expr("row_number() OVER (PARTITION BY __block ORDER BY __draw, __source_row)") - 1
    targets = table(blocks, "block:int,shard:int,first:bigint").toDF("__target", "__shard", "__first")
    return (dealt.withColumn("__slot", slot).join(targets, F.col("__block") == F.col("__target"))
            .select(*[placed[f"`{c}`"] for c in rows.columns if c.lower() not in ("shard", "slot")], F.col("__shard").alias("shard"),
                    (F.col("__first") + F.col("__slot")).alias("slot")))


def shard_blocks(total: int, shards: int, block_rows: int = BLOCK_ROWS) -> list[dict[str, int]]:
    """Blocks of all shards with their shard, first slot and exact size."""
    blocks = []
    for shard in range(shards):
        size = total // shards + (shard < total % shards)
        parts = max(1, -(-size // block_rows))
        edges = [size * k // parts for k in range(parts + 1)]
        blocks += [{"block": len(blocks) + k, "shard": shard, "first": edges[k], "rows": edges[k + 1] - edges[k]}
                   for k in range(parts)]
    return blocks


def communication_matrix(sources: list[int], targets: list[int], seed: int) -> np.ndarray:
    """Rows sent from each source to each target under a uniformly random permutation."""
    random = np.random.default_rng(seed)
    room = np.array(targets, np.int64)
    sent = np.zeros((len(sources), len(targets)), np.int64)
    for i, rows in enumerate(sources):
        left, behind = rows, int(room.sum())
        for j, free in enumerate(room.tolist()):
            behind -= free
            sent[i, j] = _hypergeometric(random, free, behind, left)
            left -= int(sent[i, j])
        room -= sent[i]
    return sent


def _hypergeometric(random: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """Good items among ``drawn`` of ``good + bad``; NumPy's own draw ends at 10**9 items."""
    if good + bad < 10**9:
        return int(random.hypergeometric(good, bad, drawn))
    low, high = max(0, drawn - bad), min(good, drawn)
    share = good / (good + bad)
    reach = 12 * (drawn * share * (1 - share)) ** 0.5 + 12
    k = np.arange(max(low, int(drawn * share - reach)), min(high, int(drawn * share + reach)) + 1, dtype=float)
    steps = np.log(good - k[:-1]) + np.log(drawn - k[:-1]) - np.log(k[1:]) - np.log(bad - drawn + k[1:])
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.exp(logs - logs.max())
    return int(random.choice(k, p=weights / weights.sum()))
