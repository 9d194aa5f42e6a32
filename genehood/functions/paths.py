"""Genome identity from file paths.

A run names every file after its input genome: ``X_genomic.fna`` is called into
``X_genomic.faa`` and searched into ``X_genomic_cleaned_<library>.hmmtbl``.  The
genome is the file name without its last extension, compression aside (and, for hit tables,
without the ``_cleaned_<library>`` suffix), cut before the first ``_genomic``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Profile library whose name ends the hit files of a run.
LIBRARY = "locusq"

KINDS = ("input", "proteins", "hits")


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def genome_of_path(path: Column, kind: str = "proteins", library: str = LIBRARY) -> Column:
    """Genome a file belongs to; ``kind`` is 'input', 'proteins' or 'hits'.

    ``library`` names the profile library that hit files were searched with.
    """
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}, not {kind!r}")
    plain = F.regexp_replace(file_name(path), r"(\.[^.]+)\.(gz|bz2|zst)$", "$1")
    stem = F.regexp_replace(plain, r"\.[^.]*$", "")
    if kind == "hits":
        stem = F.regexp_replace(stem, f"_cleaned_{library}$", "")
    return F.substring_index(stem, "_genomic", 1)


def genome_of_path_by_kind(path: Column, kind: Column) -> Column:
    """As :func:`genome_of_path`, with the kind given per row."""
    return (F.when(kind == "hits", genome_of_path(path, "hits"))
            .otherwise(genome_of_path(path, "proteins")))
