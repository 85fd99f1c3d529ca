"""Connected components of a link table, on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.sources.sinks import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component_id) for every node of the undirected links ``a``-``b``; the
    component id is the smallest node reached.

    Alternates two contractions until nothing changes: every node hands its
    larger neighbors, then its smaller ones, to the smallest node it knows.
    Stars of any size collapse in one pass and chains in a logarithmic number.
    Links with a null end and links of a node to itself are ignored.
    """
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        large = both.where("root > node").join(smallest, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        smallest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(smallest, "node").select(F.explode(F.array(
            F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("e"))
        edges = stored(small.select("e.*").where("node != root").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.unionByName(edges.select(F.col("root").alias("node"), "root").distinct()).withColumnRenamed("root", "component_id")
