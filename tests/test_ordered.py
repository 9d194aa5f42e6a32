"""Global row numbers over several partitions."""

from pyspark.sql import functions as F

from genehood.operators.ordered import number_rows


def test_number_rows_in_global_order_with_ties(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 13).alias("a"), F.when(F.col("id") % 5 > 0, F.col("id") % 11).alias("b"))
    found = sorted(number_rows(rows.repartition(6), ["a", F.col("b").desc()]).collect(), key=lambda r: r.position)
    assert [r.position for r in found] == list(range(1, 1001))
    assert [(r.a, r.b) for r in found] == [(r.a, r.b) for r in rows.orderBy("a", F.col("b").desc()).collect()]


def test_number_rows_keeps_copies_and_spreads_them(spark):
    copies = spark.range(3000).select(F.lit("same").alias("a"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # tables this small would be merged again
    try:
        numbered = number_rows(copies, ["a"], "n")
        assert max(len(part) for part in numbered.rdd.glom().collect()) < 3000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert numbered.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first() == (1, 3000, 3000)


def test_number_rows_of_an_empty_table(spark):
    assert number_rows(spark.range(0), ["id"]).columns == ["id", "position"]
    assert number_rows(spark.range(0), ["id"]).count() == 0
