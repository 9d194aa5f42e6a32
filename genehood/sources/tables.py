"""The input tables of a run, stored as Parquet in one folder.

Text inputs are kept as line tables ``(path, line_no, line)``: ``faa_lines``
(protein FASTA files), ``tbl_lines`` (raw hit tables) and ``hmm_lines``
(profile libraries).  ``gene_labels`` is the label table and
``genome_inputs`` the listing of input genome files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genehood.sources.tsv import file_path_column

PROTEIN_LINES = "faa_lines"
HIT_LINES = "tbl_lines"
LIBRARY_LINES = "hmm_lines"
GENE_LABELS = "gene_labels"
GENOME_INPUTS = "genome_inputs"

#: Files that a scan's filter names one by one.
NAMED_FILES = 5000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def file_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw text files (plain or compressed) as a line table.

    ``line_no`` increases through a file and skips values where another task reads on.
    It depends on how the files are split, so store the result before reading it twice.
    """
    return spark.read.text(paths).select(file_path_column().alias("path"),
                                         F.monotonically_increasing_id().alias("line_no"),
                                         F.col("value").alias("line"))


def listed_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``path`` of every file that reading ``paths`` would open, from the file listing alone."""
    files = spark.read.format("binaryFile").load(paths)
    return files.select(file_path_column().alias("path"))


def lines_of_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of a line table that belong to ``files`` (``path``).

    Up to ``NAMED_FILES`` paths become a filter of the scan, which skips all parts of the table
    that hold other files only.  More are matched by a join.
    """
    wanted = [row.path for row in files.select("path").limit(NAMED_FILES + 1).collect()]
    if len(wanted) <= NAMED_FILES:
        return lines.where(F.col("path").isin(wanted))
    return lines.join(files.select("path"), "path", "left_semi")


def union_tables(tables: Iterable[DataFrame], columns: Sequence[str]) -> DataFrame:
    """All rows of tables that have at least ``columns``, matched by name; repeated rows stay.

    Other columns are dropped.  A table that lacks one raises ``ValueError`` with its name.
    For many files of one kind, prefer one scan over all paths to a chain of unions.
    """
    tables = list(tables)
    for table in tables:
        lacking = [c for c in columns if c not in table.columns]
        if lacking:
            raise ValueError(f"no column {', '.join(lacking)} in a table with {', '.join(table.columns)}")
    return reduce(DataFrame.unionByName, [table.select(*columns) for table in tables])
