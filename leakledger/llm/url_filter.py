"""URL filter: host and path rules, and a classifier for URLs that no rule decides."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters in an n-gram, and slots they are hashed to.
ORDERS, SLOTS = (3, 4, 5), 1 << 18

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty if it is null or has no ://."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(`url`, instr(`url`, '://') + 3)")) \
        .otherwise(F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def _ngrams(text: Column) -> Column:
    """All n-grams of a text, with one character more at each end."""
    text = F.concat(F.lit("^"), text, F.lit("$"))
    grams = [F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text) - n + 1)),
                         lambda i, n=n: F.substr(text, i, F.lit(n))) for n in ORDERS]
    return F.array_distinct(F.concat(*grams))


def _with_ngrams(urls: DataFrame) -> DataFrame:
    """Adds n-grams of host labels and of the path without its numbers."""
    labels = F.concat_ws(" ", F.split("host", r"\."))
    return urls.withColumn("ngrams", F.concat(
        F.transform(_ngrams(labels), lambda x: F.concat(F.lit("h"), x)),
        F.transform(_ngrams(F.regexp_replace("path", "[0-9]+", "0")),
                    lambda x: F.concat(F.lit("p"), x))))


def fit(labelled: DataFrame) -> PipelineModel:
    """Train on a small table: url, and label 1 for URLs to block, 0 for those to allow."""
    host, path = host_and_path(F.col("url"))
    rows = _with_ngrams(labelled.select("url", F.col("label").cast("double").alias("label"))
                        .where("label in (0, 1)").withColumns({"host": host, "path": path}))
    hashed = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=SLOTS)
    model = LogisticRegression(regParam=0.01, maxIter=50)
    return Pipeline(stages=[hashed, model]).fit(rows)


def judge(pages: DataFrame, rules: dict[str, str], model: PipelineModel,
          block_at: float = 0.5) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and score of each page's URL.

    rules maps host and path prefix, such as example.net/en/, to a verdict. A rule fits its
    host and all subdomains if the URL's path starts with the rule's; the longest that fits
    decides. Other URLs are blocked from a score of block_at on; score is the classifier's
    probability that a URL is one to block. A null URL has an empty host and path and is
    judged like others.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    rule = F.lit(None).cast("string")
    verdict = F.lit(None).cast("string")
    for key in sorted(rules, key=len):
        of_host, slash, of_path = key.partition("/")
        fits = (F.concat(F.lit("."), F.col("host")).endswith("." + of_host)
                & F.col("path").startswith(slash + of_path))
        rule = F.when(fits, F.lit(key)).otherwise(rule)
        verdict = F.when(fits, F.lit(rules[key])).otherwise(verdict)
    scored = model.transform(_with_ngrams(urls.withColumns({"rule": rule, "by_rule": verdict})))
    score = vector_to_array("probability")[1]
    return scored.select(
        "page_id", "host", "path", "rule",
        F.coalesce("by_rule", F.when(score >= block_at, "block").otherwise("allow"))
        .alias("verdict"), score.alias("score"))
