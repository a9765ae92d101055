"""The text operators applied to whole stored tables, with production parameters.

Each job takes (spark, folder) and returns one row for each document, page or conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakledger.llm import (contamination, curriculum, exact_dedup, filter_audit, lexicon, page_text,
                            quality, resampling, simhash, token_shards, toxicity)
from leakledger.llm.common import table
from leakledger.llm.tokens import byte_bpe_path
from leakledger.session import materialize, scratch_dir

#: Id written after each document in token shards.
END_ID = 2

#: Weights of the sources, in turn. The first kind of source fades out over the training, the
#: second stays level, the third grows; the integrals are 5, 2 and 1.
SCHEDULES = [curriculum.Schedule(((0.0, 7.5), (1.0, 2.5))),
             curriculum.Schedule(((0.0, 2.0), (1.0, 2.0))),
             curriculum.Schedule(((0.0, 0.5), (1.0, 1.5)))]


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents that aren't held out.

    A fifth of the documents, by a checksum of their id, is held out for evaluation. Returns
    doc_id, held_out, score, predicted and toxic_sentences.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    documents = table(spark, folder, "documents")
    model = toxicity.fit(documents, table(spark, folder, "labels").where(~held_out))
    return toxicity.score(documents.select("doc_id", held_out.alias("held_out"), "text"), model) \
        .drop("text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    documents = table(spark, folder, "documents")
    model = quality.fit(documents, table(spark, folder, "labels"))
    return quality.apply_rules(documents.select("doc_id", "text"), model).drop("text")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored web page."""
    return page_text.main_text(table(spark, folder, "pages"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one to keep."""
    return exact_dedup.equal_texts(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of three-word shingles of every document, linked at two or fewer bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, max_bits=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often training takes each document, and at which positions, in the order of the first."""
    mixed = materialize(curriculum.mix(table(spark, folder, "documents"), SCHEDULES), "source-mix")
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id", "text_hash")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE of every document and the text decoded from it, as digests."""
    documents, path = table(spark, folder, "documents"), byte_bpe_path()
    return lexicon.round_trip(documents.select("doc_id", "text"),
                              lexicon.build(documents, path), path).drop("text")


def token_shard_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to token shards and list the documents read back."""
    path = scratch_dir(spark, "token-shards") + "/shards"
    token_shards.write_shards(table(spark, folder, "documents"), path, byte_bpe_path(), END_ID)
    return token_shards.read_documents(spark, path)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn towards the benchmark's words."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language's documents, in every order."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = contamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0), lambda n, x: n + x["end"] - x["start"]).cast("long")
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "spans")
