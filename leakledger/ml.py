"""Routing stored pages without crawl context: a page-kind classifier on body text.

Labels are the crawl's own page kinds (landing, listing, item). Features come from the
body alone: hashed counts of its words and markup names, plus its size and whether it
is empty or looks like JSON. A multinomial logistic regression is trained with Spark ML
on the responses visited first and measured on those visited later.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark import StorageLevel
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakledger.functions.text import utf8_text
from leakledger.operators.captures import is_successful
from leakledger.plans.common import load, row_fingerprint
from leakledger.session import scratch_dir
from leakledger.sources.raw_store import capture_files

log = logging.getLogger(__name__)

KINDS = ["landing", "listing", "item"]
# Share of labelled responses, oldest first, that the model is trained on by default.
TRAIN_SHARE = 0.8
# About the most responses that a model learns from.
MAX_TRAIN_ROWS = 200_000


def body_features(df: DataFrame, body_col: str = "body") -> DataFrame:
    """text plus numeric columns the model reads from a binary body column."""
    text = utf8_text(F.col(body_col))
    n = F.length(F.col(body_col))
    stripped = F.ltrim(text)
    return df.select(
        "*", text.alias("text"),
        F.log1p(n.cast("double")).alias("log_size"),
        (n == 0).cast("double").alias("is_empty"),
        (stripped.startswith("{") | stripped.startswith("[")).cast("double").alias("is_json"))


def kind_label(kind):
    """Index of a page kind in KINDS, as the model's label."""
    return (F.array_position(F.array(*[F.lit(k) for k in KINDS]), kind) - 1).cast("double")


def kind_pipeline(num_features: int = 1 << 12) -> Pipeline:
    """Tokens, hashed term weights, size flags, multinomial logistic regression.

    The optimiser stacks rows into dense blocks, so the hashed space is kept small; page
    kinds differ in a few markup words, which 4096 buckets separate well.
    """
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^A-Za-z0-9_-]+",
                       minTokenLength=1, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        VectorAssembler(inputCols=["tfidf", "log_size", "is_empty", "is_json"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=40,
                           regParam=0.001, family="multinomial"),
    ])


def labelled_responses(spark: SparkSession, folder: str) -> DataFrame:
    ok = load(spark, folder, "responses").where(is_successful(F.col("status")) & F.col("kind").isin(*KINDS))
    once = ok.select(row_fingerprint(ok).alias("row_hash"), "kind", "fetched_at", "body") \
        .dropDuplicates(["row_hash"]).drop("row_hash")
    return body_features(once).withColumn("label", kind_label(F.col("kind")))


def time_cutoff(data: DataFrame, share: float = TRAIN_SHARE):
    """The visit time before which about `share` of the rows lie (approximate quantile)."""
    seconds = data.agg(F.percentile_approx(F.unix_seconds("fetched_at"), share, 10_000)).first()[0]
    return F.timestamp_seconds(F.lit(seconds)) if seconds is not None else F.current_timestamp()


def sampled_share(spark: SparkSession, folder: str, most: int) -> float:
    """The share of the responses that about `most` rows are; 1 if there are no more than that."""
    rows = load(spark, folder, "responses").where(F.col("kind").isin(*KINDS)).count()
    return min(1.0, most / max(rows, 1))


def train_page_kind_model(spark: SparkSession, folder: str, cutoff: str | None = None,
                          model_path: str | None = None,
                          max_rows: int = MAX_TRAIN_ROWS) -> tuple[PipelineModel, float]:
    """Fit on responses visited before cutoff, measure accuracy on the rest, save the model.

    Without a cutoff, the oldest TRAIN_SHARE of the labelled responses are the training
    rows, so the model is always measured on pages visited after those it learned from.
    Of a table with more than about max_rows responses, the model learns from an even sample
    of that size, chosen by a hash of visit time and text. It is measured on all later pages.
    """
    data = labelled_responses(spark, folder)
    limit = F.to_timestamp(F.lit(cutoff)) if cutoff is not None else time_cutoff(data)
    before = F.col("fetched_at") < limit
    # The optimiser passes over the training rows many times: keep them materialised.
    share = sampled_share(spark, folder, max_rows)
    drawn = F.pmod(F.xxhash64("fetched_at", "text"), F.lit(1 << 30)) < int(share * (1 << 30))
    train = data.where(before & drawn).select("text", "log_size", "is_empty", "is_json", "label") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    model = kind_pipeline().fit(train)
    train.unpersist()
    held = model.transform(data.where(~before))
    scored = held.select((F.col("prediction") == F.col("label")).cast("double").alias("hit"))
    accuracy = scored.agg(F.avg("hit")).first()[0]
    accuracy = float(accuracy) if accuracy is not None else float("nan")
    log.warning("page kind classifier: held-out accuracy %.4f", accuracy)
    if model_path is not None:
        model.write().overwrite().save(model_path)
    return model, accuracy


def predict_page_kinds(model: PipelineModel, pages: DataFrame) -> DataFrame:
    """pages: sha256 and body. Returns sha256, kind and the model's confidence."""
    scored = model.transform(body_features(pages))
    probs = vector_to_array(F.col("probability"))
    return scored.select(
        "sha256",
        F.element_at(F.array(*[F.lit(x) for x in KINDS]),
                     F.col("prediction").cast("int") + 1).alias("kind"),
        F.array_max(probs).alias("confidence"))


def page_kind_classifier(spark: SparkSession, folder: str, cutoff: str | None = "2024-03-01",
                         model_path: str | None = None) -> DataFrame:
    """Predicted kind of every capture file of the raw store.

    Trains on the responses table, reports held-out accuracy in the log and stores the
    model (under the checkpoint folder unless model_path is given) for reuse.
    """
    path = model_path or scratch_dir(spark, "page-kind-model")
    model, _ = train_page_kind_model(spark, folder, cutoff, path)
    files = capture_files(load(spark, folder, "raw_files")).select(
        "sha256", F.col("content").alias("body"))
    return predict_page_kinds(model, files)
