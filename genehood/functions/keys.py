"""Protein names ``<scaffold>_<n>``: the scaffold and the gene's ordinal on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY = r"^(.*)_([0-9]+)$"


def protein_scaffold(protein: Column) -> Column:
    """Everything before the protein name's last '_'."""
    return F.regexp_extract(protein, _KEY, 1)


def protein_ordinal(protein: Column) -> Column:
    """The digits after the last '_', as a long; fails the job on any other name."""
    ordinal = F.regexp_extract(protein, _KEY, 2).try_cast("long")
    return F.when(
        ordinal.isNull() & protein.isNotNull(),
        F.raise_error(F.concat(F.lit("protein name does not end in '_<number>': "), protein)),
    ).otherwise(ordinal)


def split_protein_key(df: DataFrame, protein: str = "protein") -> DataFrame:
    """Add ``scaffold`` and ``protein_id`` split from a protein name column."""
    col = F.col(protein)
    return df.withColumns({"scaffold": protein_scaffold(col), "protein_id": protein_ordinal(col)})
