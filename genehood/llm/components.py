"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood.llm.files import remove_folder
from genehood.session import fresh_dir, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected links ``(a, b)``.

    ``component`` is one node of the component.  Each round maps a node to the first of
    its neighbourhood in a random order and contracts the graph, so the rounds grow with
    the logarithm of a component's size, and a hub's links are only ever aggregated.
    """
    spark = links.sparkSession
    folder, tables = fresh_dir(spark, "components"), 0

    def stored(df: DataFrame) -> DataFrame:
        # A table read from files has the size of its files.  A checkpoint keeps the planner's
        # estimate, and estimates multiplied over many rounds take longer than the work.
        nonlocal tables
        tables += 1
        df.write.parquet(f"{folder}/{tables}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{tables}")

    ordered = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    edges = stored(links.where("a <> b").select(*ordered("a", "b")).distinct())
    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    turn = 0
    while not edges.isEmpty():
        turn += 1
        order = lambda node: F.struct(F.xxhash64(F.lit(turn), node), node.alias("node"))
        heads = stored(
            edges.union(edges.select("b", "a")).groupBy(F.col("a").alias("node"))
            .agg(F.min(order(F.col("b"))).alias("other"))
            .select("node", F.least(F.col("other"), order(F.col("node")))["node"].alias("head")))
        if turn == 1:
            labels = heads.withColumnRenamed("head", "component")
        else:
            labels = stored(labels.join(heads.withColumnRenamed("node", "component"), "component", "left")
                            .select("node", F.coalesce("head", "component").alias("component")))
        a, b = (heads.select(F.col("node").alias(side), F.col("head").alias(f"head_{side}")) for side in "ab")
        edges = stored(edges.join(a, "a").join(b, "b").where("head_a <> head_b")
                       .select(*ordered("head_a", "head_b")).distinct())
    found = materialize(labels)
    remove_folder(folder)
    return found
