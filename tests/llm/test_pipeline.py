"""The stages from documents to token ids, on odd rows and columns with clashing names."""
import corpus_pipeline
import pytest
from leakledger.llm import curriculum
from leakledger.llm.jobs import SCHEDULES
from pyspark.sql import functions as F

#: Names that the stages use for columns of their own.
CLASHING = ("kept", "n_words", "quality", "keep_id", "component_id", "fp", "position", "mixed_id",
            "positions", "bucket", "size", "ids", "part", "y")


@pytest.fixture(scope="module")
def odd_documents(spark, documents):
    """The made-up documents, a repeated row and one of nulls only, with columns of many names."""
    nulls = spark.createDataFrame([(None,) * 5], documents.schema)
    rows = documents.unionByName(documents.where("doc_id = 3")).unionByName(nulls)
    return rows.withColumns({c: F.lit(f"own {c}") for c in CLASHING})


def test_stages_take_odd_rows(spark, odd_documents, workdir):
    spark.createDataFrame([(0, 1, 0), (4, 0, 0), (None, None, None)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{workdir}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, odd_documents, workdir)
        rows = got.collect()
        assert rows, name
        if stage is not corpus_pipeline.encode:
            assert got.columns == odd_documents.columns, name
            assert all(r[c] == f"own {c}" for r in rows for c in CLASHING), name
        assert stage(spark, odd_documents.limit(0), workdir).count() == 0, name


def test_repeated_rows_are_mixed_once_each(spark, documents):
    twice = documents.unionByName(documents)
    mixed = curriculum.mix(twice, SCHEDULES)
    assert curriculum.in_training_order(twice, mixed).count() == \
        mixed.agg(F.sum(F.size("positions"))).first()[0]


def test_one_copy_stays(spark, documents, workdir):
    ids = lambda df: sorted(r["doc_id"] for r in df.select("doc_id").collect())
    assert ids(corpus_pipeline.drop_equal(spark, documents, workdir)) == [0, *range(2, 5), *range(6, 15)]
    near = ids(corpus_pipeline.drop_near(spark, documents, workdir))
    assert not {1, 2, 5, 6, 8, 15} & set(near) and {0, 4, 7} <= set(near)


def test_texts_without_ids_stay(spark, workdir):
    rows = [(None, "one text", "s"), (2, "one text", "s"), (None, "another", "s"), (None, "another", "s")]
    rows = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_equal(spark, rows, workdir)
    assert sorted(map(tuple, kept.collect()), key=str) == [(2, "one text", "s"), (None, "another", "s")]
    assert corpus_pipeline.mix_sources(spark, kept, workdir).where("doc_id is null").count() == 1


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_equal, corpus_pipeline.drop_near])
def test_repeated_rows_and_reused_ids_leave_one_row_a_text(spark, workdir, stage):
    rows = [(1, "a text of some words"), (1, "a text of some words"), (1, "quite another story"),
            (2, "quite another story"), (None, "no id here"), (None, "no id here")]
    got = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), workdir)
    assert sorted(map(tuple, got.collect()), key=str) == \
        [(1, "a text of some words"), (1, "quite another story"), (None, "no id here")]


def test_run_chains_the_stages(spark, small):
    got = corpus_pipeline.run(spark, small)
    documents = spark.read.parquet(f"{small}/documents.parquet")
    assert got.columns == ["training_position", "doc_id", "source", "ids"]
    places = [r[0] for r in got.select("training_position").orderBy("training_position").collect()]
    assert places == list(range(len(places)))
    kept = got.select("doc_id").distinct().count()
    assert 0 < kept < documents.count() and got.where("size(ids) = 0").count() == 0


def test_the_training_order_survives_files(spark, small, workdir):
    """Rows of a mix stored in many files of different sizes come back in their order."""
    docs = spark.read.parquet(f"{small}/documents.parquet")
    mixed = corpus_pipeline.mix_sources(spark, docs, small)
    want = [r["doc_id"] for r in mixed.collect()]
    assert len(want) > len(set(want)) > 50 and want != sorted(want)
    mixed.write.option("maxRecordsPerFile", 17).parquet(f"{workdir}/mixed")
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(f"{workdir}/mixed"), small)
    got = encoded.collect()
    assert [r["doc_id"] for r in got] == want
    assert [r["training_position"] for r in got] == list(range(len(want)))
