"""The page-kind classifier, measured on pages visited after its training pages."""

from pyspark.sql import functions as F

from leakledger import ml
from stored_tables import data_dir


def test_held_out_accuracy_and_predictions(spark):
    folder = data_dir("sf0.01")
    model, accuracy = ml.train_page_kind_model(spark, folder)
    assert accuracy >= 0.9
    data = ml.labelled_responses(spark, folder)
    limit = ml.time_cutoff(data)
    counts = data.agg(F.count(F.when(F.col("fetched_at") < limit, 1)).alias("train"),
                      F.count(F.lit(1)).alias("all")).first()
    assert 0.7 <= counts.train / counts.all <= 0.9
    pages = spark.createDataFrame(
        [("a" * 64, b'<div class="page-h1"><span>Acme</span></div>'), ("b" * 64, b"")],
        "sha256 string, body binary")
    out = ml.predict_page_kinds(model, pages).collect()
    assert {r.sha256 for r in out} == {"a" * 64, "b" * 64}
    assert all(r.kind in ml.KINDS and 0.0 <= r.confidence <= 1.0 for r in out)


def test_a_sample_of_bounded_size_is_enough(spark):
    folder = data_dir("sf0.01")
    assert ml.sampled_share(spark, folder, 10**9) == 1.0
    assert 0.0 < ml.sampled_share(spark, folder, 400) < 0.5
    assert ml.train_page_kind_model(spark, folder, max_rows=400)[1] >= 0.9


def test_stored_pages_are_detail_pages(spark):
    """The store keeps only detail pages, so nearly all of its files must be told as such."""
    found = ml.page_kind_classifier(spark, data_dir("sf0.01"))
    assert found.agg(F.avg((F.col("kind") == "item").cast("double"))).first()[0] >= 0.95
