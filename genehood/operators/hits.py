"""Hit rows: projection, cutoffs and the joins to ORF coordinates and gene labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood import schemas
from genehood.functions.keys import split_protein_key
from genehood.sources.models import model_cutoffs

PROJECTED = ["genome", "protein", "scaffold", "protein_id", "query_name",
             "full_evalue", "full_score", "dom_evalue", "dom_score"]

LOCATED = ["genome", "protein", "scaffold", "protein_id", "start_bp", "end_bp", "strand",
           "query_name", "full_evalue", "full_score", "dom_evalue", "dom_score"]


def project_hits(hits: DataFrame) -> DataFrame:
    """Keep the columns the analysis uses and split the protein name.

    ``target_name`` becomes ``protein``; ``scaffold`` and ``protein_id`` come
    from its last '_'.  A protein name without a trailing number fails the job.
    """
    renamed = hits.select("genome", F.col("target_name").alias("protein"), "query_name",
                          "full_evalue", "full_score", "dom_evalue", "dom_score")
    return split_protein_key(renamed).select(*PROJECTED)


def trusted_hits(projected: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Hits scoring at least their model's trusted sequence cutoff, with ``tc_seq``.

    Models without a cutoff, or missing from the libraries, lose their hits.
    """
    cutoffs = model_cutoffs(catalogue).filter(F.col("tc_seq").isNotNull())
    return (projected.join(cutoffs, "query_name", "inner")
                     .filter(F.col("full_score") >= F.col("tc_seq"))
                     .select(*PROJECTED, "tc_seq"))


def locate_hits(projected: DataFrame, orfs: DataFrame) -> DataFrame:
    """Attach each hit to its gene's coordinates; hits without an ORF are dropped.

    The join key is (genome, protein): protein names recur across genomes.
    """
    coords = orfs.select("genome", "protein", "start_bp", "end_bp", "strand")
    return projected.join(coords, ["genome", "protein"], "inner").select(*LOCATED)


def label_hits(hits: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach gene name and colour from every label row of the hit's model.

    Unlabelled models are dropped; a label row listed twice repeats the hit.
    """
    lookup = labels.select("query_name", "gene_name", "color")
    return hits.join(lookup, "query_name", "inner")


def annotate_hits(projected: DataFrame, orfs: DataFrame, labels: DataFrame) -> DataFrame:
    """Hits with coordinates and labels, in the fixed column order.

    The label join runs first: it is a broadcast that drops unlabelled hits
    before the shuffle join with the (large) ORF table.
    """
    labelled = label_hits(projected, labels)
    coords = orfs.select("genome", "protein", "start_bp", "end_bp", "strand")
    return labelled.join(coords, ["genome", "protein"], "inner").select(*schemas.ANNOTATED_COLUMNS)
