"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakledger.session import drop_scratch, scratch_table


def roots(links: DataFrame) -> DataFrame:
    """node, root (the smallest node of its component) for all linked nodes but the roots.

    links: a, b of one orderable type. Alternates two steps that keep components whole: every
    node hands its smallest neighbour to its larger neighbours, then to its smaller ones. The
    number of links never grows, no node's neighbours are gathered, and the rounds needed
    grow with the logarithm of the component size. Each round is written to the checkpoint
    folder, since the next reads it more than once.
    """
    spark = links.sparkSession
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).distinct()
    links, path = scratch_table(links, "component-links")
    print_of = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast(
        "decimal(38,0)"))).first()
    before = print_of(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(least, "a").where("b > a") \
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("m").alias("b")).distinct()
        links, new_path = scratch_table(small, "component-links")
        drop_scratch(spark, path)
        path, after = new_path, print_of(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
