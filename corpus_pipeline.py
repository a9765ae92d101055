"""From raw documents to token ids: quality rules, exact and near deduplication, mixing and
encoding, each stage on what the one before it kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakledger.llm import curriculum, exact_dedup, lexicon, quality, simhash
from leakledger.llm.common import table
from leakledger.llm.jobs import SCHEDULES
from leakledger.llm.tokens import byte_bpe_path
from leakledger.session import materialize


#: Column that numbers the rows of a stage's input.
ROW = "_stored_row"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; the classifier learns from the labelled ones."""
    model = quality.fit(docs, table(spark, sf_dir, "labels"))
    # other names, so that no column of docs is taken for one of the measures
    own = docs.select(*(F.col(f"`{c}`").alias(c if c == "text" else f"own {c}")
                        for c in docs.columns))
    return quality.apply_rules(own, model).where("kept").select(
        *(F.col(c if c == "text" else f"`own {c}`").alias(c) for c in docs.columns))


def _one_of_each(docs: DataFrame, group: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row of docs from each group: the one with the smallest doc_id, a missing one last.

    group takes doc_id and text and returns doc_id and group. It is given the numbers of the
    stored rows as doc_id, which tell rows apart that share a doc_id or have none.
    """
    stored = materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows")
    groups = group(stored.select(F.col(ROW).alias("doc_id"), "text")) \
        .select(F.col("doc_id").alias(ROW), "group")
    ids = stored.select(ROW, F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"))
    kept = groups.join(ids, ROW).groupBy("group") \
        .agg(F.min(F.struct("missing", "id", ROW)).alias("first")).select(f"first.{ROW}")
    return stored.join(kept, ROW, "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _one_of_each(docs, lambda rows: exact_dedup.equal_texts(rows)
                        .select("doc_id", F.col("keep_id").alias("group")))


def drop_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id."""
    return _one_of_each(docs, lambda rows: simhash.near_duplicates(rows, shingle=3, max_bits=2)
                        .select("doc_id", F.col("component_id").alias("group")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as their source's target asks for."""
    return curriculum.in_training_order(docs, curriculum.mix(docs, SCHEDULES))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """training_position, doc_id, source and the byte-level BPE ids of each document, in the
    order of training: the one in which the rows before were stored.
    """
    path = byte_bpe_path()
    placed = curriculum.stored_order(docs, "doc_id", "source", "text")
    places = (placed.agg(F.max("training_position")).first()[0] or 0) + 1
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # positions have no gaps, so equal ranges of them are equal shares
    share = F.floor(F.col("training_position") / places * tasks).cast("int")
    return lexicon.encode(placed, lexicon.build(docs, path), path) \
        .select("training_position", "doc_id", "source", "ids") \
        .repartitionById(tasks, share).sortWithinPartitions("training_position")


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_equal),
    ("near dedup", drop_near),
    ("mixing sources", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of a folder; each stage's rows are stored before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
