"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int = 20_000,
                    id_col: str = "doc_id") -> DataFrame:
    """``docs`` that have a label of 0 or 1, with that label.

    At most ``max_rows`` labels are used, chosen by a hash of their id.  This bounds the
    table sent to every task, so the documents' texts are not shuffled.  Null ids never match.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, label_col)
    total = known.count()
    if total > max_rows:
        share = int((1 << 31) * 0.97 * max_rows / total)
        known = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 31)) < share).limit(max_rows)
    return docs.select(id_col, "text").join(F.broadcast(known), id_col)
