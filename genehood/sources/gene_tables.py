"""A stored table of gene coordinates that repeated analyses join without moving it.

The table is bucketed by (genome, protein), the key of the join with hits: each analysis sends
only its hits to the buckets and never opens the protein files.  Protein names are spread
over the buckets, so one genome with a large share of all genes does not fill one of them.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import DataFrame, SparkSession

from genehood import schemas

#: Buckets of a table.  For 10 billion genes choose a few thousand.
BUCKETS = 64

KEY = ("genome", "protein")


def _place(folder: str, buckets: int) -> tuple[str, str]:
    """The files' folder, which states the number of buckets, and the table's name in a session."""
    path = f"{folder.rstrip('/')}/buckets-{buckets}"
    return path, f"genes_{md5(path.encode()).hexdigest()}"


def store_gene_table(orfs: DataFrame, folder: str, buckets: int = BUCKETS) -> None:
    """Store ``genome, protein, start_bp, end_bp, strand`` rows below ``folder``, in place of any earlier table."""
    path, name = _place(folder, buckets)
    (orfs.select(*schemas.ORFS.fieldNames()).repartition(buckets, *KEY)
         .write.mode("overwrite").option("path", path).format("parquet")
         .bucketBy(buckets, *KEY).sortBy(*KEY).saveAsTable(name))


def open_gene_table(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """The table stored below ``folder`` with this number of buckets, in this or an earlier session."""
    path, name = _place(folder, buckets)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.ORFS)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({', '.join(KEY)}) "
                  f"SORTED BY ({', '.join(KEY)}) INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(name)
