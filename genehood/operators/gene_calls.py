"""Gene-caller output: ORF coordinates and cleaned proteins from FASTA records.

A gene-caller header holds fields separated by ``" # "``: protein name, start,
end, strand, then attributes that are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genehood.functions.paths import genome_of_path

SEP = " # "


def _fields(header: Column) -> Column:
    return F.split(header, SEP, -1)


def _field(header: Column, i: int) -> Column:
    return F.get(_fields(header), i)


def _int_text(col: Column) -> Column:
    return col.rlike(r"^[+-]?[0-9]+$")


def orf_rows(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """ORF coordinates of every record: ``genome, protein, start_bp, end_bp, strand``.

    A header with fewer than four fields, or whose start, end or strand is not
    an integer, fails the job with an error naming the header.  Columns of
    ``records`` named in ``keep`` follow.
    """
    header = F.col("header")
    start, end, strand = (_field(header, i) for i in (1, 2, 3))
    bad = ~F.coalesce(
        (F.size(_fields(header)) >= 4)
        & _int_text(start) & _int_text(end) & _int_text(strand)
        & start.try_cast("long").isNotNull() & end.try_cast("long").isNotNull()
        & strand.try_cast("int").isNotNull(),
        F.lit(False))
    failed = F.raise_error(F.concat(F.lit("malformed gene-caller header: "), header))
    return records.filter(F.when(bad, failed.cast("boolean")).otherwise(True)).select(
        genome_of_path(F.col("path"), "proteins").alias("genome"),
        F.substring_index(header, SEP, 1).alias("protein"),
        start.try_cast("long").alias("start_bp"),
        end.try_cast("long").alias("end_bp"),
        strand.try_cast("int").alias("strand"),
        *keep,
    )


def called_genes(orfs: DataFrame) -> DataFrame:
    """ORF rows with ``scaffold`` and ``protein_id``, the gene's ordinal on it.

    Both come from the protein name; names that do not end in '_' and digits are left out.
    """
    key = r"^(.*)_([0-9]+)$"
    return (orfs.withColumn("scaffold", F.regexp_extract("protein", key, 1))
                .withColumn("protein_id", F.regexp_extract("protein", key, 2).try_cast("long"))
                .filter(F.col("protein_id").isNotNull()))


def clean_proteins(records: DataFrame, keep_order: bool = False) -> DataFrame:
    """Proteins named by the first header field: ``genome, protein, sequence``.

    With ``keep_order`` the file ``path`` and header ``record_no`` are kept, so
    the proteins can be written back in their original order.
    """
    cols = [
        genome_of_path(F.col("path"), "proteins").alias("genome"),
        F.substring_index(F.col("header"), SEP, 1).alias("protein"),
        F.col("sequence"),
    ]
    if keep_order:
        cols += [F.col("path"), F.col("record_no")]
    return records.select(*cols)


def malformed_orf_headers(records: DataFrame) -> DataFrame:
    """Records whose header cannot give an ORF row: ``path, header``.

    A header is malformed when it has fewer than four ``" # "`` fields, when
    start or end is not an integer, when strand is neither 1 nor -1, or when
    the protein name does not end in '_' and digits.
    """
    header = F.col("header")
    start, end, strand = (_field(header, i) for i in (1, 2, 3))
    name = F.get(_fields(header), 0)
    bad = (
        (F.size(_fields(header)) < 4)
        | ~F.coalesce(_int_text(start) & start.try_cast("long").isNotNull(), F.lit(False))
        | ~F.coalesce(_int_text(end) & end.try_cast("long").isNotNull(), F.lit(False))
        | ~F.coalesce(strand.isin("1", "-1"), F.lit(False))
        | ~F.coalesce(name.rlike(r"_[0-9]+$"), F.lit(False))
    )
    return records.filter(bad).select("path", "header").distinct()
