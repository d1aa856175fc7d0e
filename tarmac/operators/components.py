"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node it reaches) for every node with an edge.

    ``edges`` has the columns ``a`` and ``b`` of one type; direction, loops and
    repeats don't matter. Each round points neighbours at the least node around
    them, first for larger neighbours, then for smaller ones, until every node
    points straight at its component's least node. Minima come from partial
    aggregation and joins, so a node with very many neighbours is no bottleneck.
    Each round is written to the shared folder, which cuts the lineage.
    """
    spark = edges.sparkSession
    root = f"{checkpoint_dir(spark)}/components-{uuid.uuid4().hex}"
    pairs = edges.filter("a IS NOT NULL AND b IS NOT NULL").select("a", "b")
    step, before = 0, None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        # Larger neighbours of a node now point at the least node around it.
        larger = (both.join(least, "a").filter("b >= a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .filter("a != b").distinct())
        # Each node and its smaller neighbours point at the least of them.
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .unionByName(smallest.select("a", F.col("m").alias("b")))
                   .filter("a != b").distinct())
        path = f"{root}/{step}"
        smaller.write.parquet(path)
        pairs = spark.read.schema(smaller.schema).parquet(path)
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        step, before = step + 1, now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
