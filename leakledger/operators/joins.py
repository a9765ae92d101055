"""Spreading rows over tasks before Python work.

Rule, profile and seed tables are joined without hints: Spark broadcasts a side whose size
in bytes is below its threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over at least min_partitions tasks if they sit in fewer.

    Used before an expensive Python pass: a store held in one large file would
    otherwise be parsed by one core. With many input splits it is a no-op. Meant for
    inputs read straight from storage, whose split count is known from file metadata:
    over a shuffle, adaptive execution would have to run the shuffle to count its
    partitions, and the work before it would be done twice.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
