"""Order-dependent computations that stay balanced when one group is huge.

A plain ``Window.partitionBy(group)`` sends a whole group to one task: one large
protein file or one crowded scaffold would then be sorted by a single core.
These helpers cut each group into blocks of its numeric order column
(``order // block``), do the per-row work inside each block, and repair the
block edges from a small per-block table that holds one row per block.  The
per-block table is windowed by group, but it is ``block`` times smaller than
the data, so even a group holding a third of all rows stays cheap.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genehood.session import materialize

# Lines of one file, or gene ordinals of one scaffold, handled by one block.
DEFAULT_BLOCK = 1 << 16

_BLK = "_blk"


def _block(order: str, block: int) -> Column:
    return F.floor(F.col(order) / F.lit(block)).cast("long")


def carry_forward_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column,
    out: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the largest ``value`` over rows of the same ``keys`` whose
    ``order`` is at most this row's (ties included); NULL when there is none.

    With ``value`` set only on marker rows (record headers, cluster starts) and
    equal to their ``order``, ``out`` names the last marker at or before each
    row, which assigns every row to the segment it belongs to.  Only rows
    before the first marker of their block look at earlier blocks.
    """
    keys = list(keys)
    within = (Window.partitionBy(*keys, _BLK).orderBy(order)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    tagged = (df.withColumn(_BLK, _block(order, block))
                .withColumn("_val", value)
                .withColumn("_local", F.max("_val").over(within)))
    done = tagged.filter(F.col("_local").isNotNull()).withColumn(out, F.col("_local"))
    before = (Window.partitionBy(*keys).orderBy(_BLK)
              .rowsBetween(Window.unboundedPreceding, -1))
    blocks = (tagged.groupBy(*keys, _BLK).agg(F.max("_val").alias("_bmax"))
                    .withColumn("_carry", F.max("_bmax").over(before))
                    .drop("_bmax"))
    pending = (tagged.filter(F.col("_local").isNull())
                     .join(blocks, [*keys, _BLK], "left")
                     .withColumn(out, F.col("_carry"))
                     .drop("_carry"))
    return done.unionByName(pending).drop(_BLK, "_val", "_local")


def neighbor_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    prev_out: str,
    next_out: str,
    block: int = DEFAULT_BLOCK,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add the primary order value of the previous and of the next row.

    Rows are ordered within ``keys`` by ``order`` (the first column numeric and
    primary).  Equivalent to ``lag``/``lead`` of ``order[0]`` over
    ``Window.partitionBy(keys).orderBy(order)``, without a per-group task.
    Each column in ``carry`` also gets its previous row's value, as
    ``<prev_out>_<column>``.  Only the first and last row of each block look at
    the neighbouring blocks.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    primary = order[0]
    w = Window.partitionBy(*keys, _BLK).orderBy(*order)
    tagged = (df.withColumn(_BLK, _block(primary, block))
                .withColumn("_lag_row", F.lag(primary).over(w))
                .withColumn("_lead_row", F.lead(primary).over(w))
                .withColumns({f"_lag_row_{c}": F.lag(c).over(w) for c in carry}))
    inner = F.col("_lag_row").isNotNull() & F.col("_lead_row").isNotNull()
    done = tagged.filter(inner).withColumns(
        {prev_out: F.col("_lag_row"), next_out: F.col("_lead_row"),
         **{f"{prev_out}_{c}": F.col(f"_lag_row_{c}") for c in carry}})
    wb = Window.partitionBy(*keys).orderBy(_BLK)
    last = F.struct(*[F.col(c) for c in order])
    blocks = (tagged.groupBy(*keys, _BLK)
                    .agg(F.min(primary).alias("_bmin"), F.max(primary).alias("_bmax"),
                         *[F.max_by(c, last).alias(f"_blast_{c}") for c in carry])
                    .withColumn("_lag_edge", F.lag("_bmax").over(wb))
                    .withColumn("_lead_edge", F.lead("_bmin").over(wb))
                    .withColumns({f"_lag_edge_{c}": F.lag(f"_blast_{c}").over(wb) for c in carry})
                    .drop("_bmin", "_bmax", *[f"_blast_{c}" for c in carry]))
    first_in_block = F.col("_lag_row").isNull()
    edges = (tagged.filter(~inner)
                   .join(blocks, [*keys, _BLK], "left")
                   .withColumn(prev_out, F.coalesce("_lag_row", "_lag_edge"))
                   .withColumn(next_out, F.coalesce("_lead_row", "_lead_edge"))
                   .withColumns({f"{prev_out}_{c}": F.when(first_in_block, F.col(f"_lag_edge_{c}"))
                                                     .otherwise(F.col(f"_lag_row_{c}")) for c in carry})
                   .drop("_lag_edge", "_lead_edge", *[f"_lag_edge_{c}" for c in carry]))
    return done.unionByName(edges).drop(_BLK, "_lag_row", "_lead_row", *[f"_lag_row_{c}" for c in carry])


def number_rows(df: DataFrame, order: Sequence[str | Column], out: str = "position") -> DataFrame:
    """Number all rows 1..n in the global order given by ``order``.

    Rows are dealt to tasks by ranges of ``order``, sorted there and stored once.  A row's
    number is its place in its partition plus the rows of the partitions before, so no task
    sees all rows and only one count per partition reaches the driver.  Rows equal in
    ``order`` follow each other as they were read and may lie in several partitions.
    """
    spark = df.sparkSession
    order = [*order, F.col("_read")]
    ranged = (df.withColumn("_read", F.monotonically_increasing_id())
                .repartitionByRange(*order).sortWithinPartitions(*order).drop("_read"))
    placed = materialize(ranged.withColumn("_row", F.monotonically_increasing_id()))
    part, place = F.shiftright("_row", 33), F.col("_row").bitwiseAND((1 << 33) - 1)
    sizes = sorted(placed.groupBy(part.alias("_part")).count().collect())
    before = list(zip([size["_part"] for size in sizes], accumulate([0] + [size["count"] for size in sizes])))
    offsets = spark.createDataFrame(before, "_part long, _before long")
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
                  .withColumn(out, F.col("_before") + place + 1).drop("_part", "_before", "_row"))
