"""The trained operators by their accuracy on rows they have not learned from, and on rows
without text."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlekit.llm import jobs, language, quality, samples, toxicity

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.read.parquet(f"{FOLDER}/labels.parquet")


def test_quality_on_held_out_documents(spark, labels):
    scored = jobs.score_quality(spark, FOLDER).where("held_out").join(labels, "doc_id")
    right, n = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 500 and right > 0.98


def test_toxicity_on_held_out_documents(spark, labels):
    scored = jobs.score_toxicity(spark, FOLDER).where("held_out").join(labels, "doc_id")
    found = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert found[1] > 0.8 and found[0] < 0.01


def test_language_on_held_out_documents(spark):
    lang = spark.read.parquet(f"{FOLDER}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    found = jobs.identify_language(spark, FOLDER).where("held_out").join(lang, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98


def test_rows_without_text_get_defined_scores(spark, labels):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    odd = spark.createDataFrame(
        [(1, None, 0.1), (2, "", 0.1), (3, "... 12!", 0.1), (3, "... 12!", 0.1), (None, "Der, und", 0.1)],
        "doc_id bigint, text string, score double",
    )
    model = language.fit_language(docs, F.lit(True), most=500)
    assert sorted(r.lang_pred for r in language.identify_language(odd, model).collect())[1:] == ["und"] * 4
    trees = quality.fit_quality(docs, labels, F.lit(True), most=500)
    weights = toxicity.fit_toxicity(docs, labels, F.lit(True), most=500)
    for scored in (quality.score_quality(odd, trees), toxicity.score_toxicity(odd, weights, keep=True)):
        assert len(scored.where("score between 0 and 1").collect()) == 5
        assert scored.limit(0).count() == 0


def test_nothing_to_learn_from_gives_defined_scores(spark, labels):
    docs = spark.createDataFrame([(1, "Some words.", None), (2, None, "de")], "doc_id bigint, text string, lang string")
    for table in (docs, docs.limit(0)):
        n = table.count()
        trees = quality.fit_quality(table, labels.limit(0), F.lit(True))
        weights = toxicity.fit_toxicity(table, labels.limit(0), F.lit(True))
        model = language.fit_language(table, F.lit(True))
        assert [r.score for r in quality.score_quality(table, trees).collect()] == [0.5] * n
        assert [r.score for r in toxicity.score_toxicity(table, weights).collect()] == [0.5] * n
        found = language.identify_language(table, model).collect()
        assert [(r.lang_pred, r.score, r.sure) for r in found] == [("und", 0.0, False)] * n


def test_samples_bring_numbers_and_no_text_to_the_driver(spark, labels):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    sample = samples.labelled_features(docs, labels, "toxic", F.lit(True), 50, toxicity.distinct_terms, "array<int>")
    assert [str(t) for t in sample.schema.types] == ["list<element: int32>", "int32"] and len(sample) == 50
    again = samples.labelled_features(docs, labels, "toxic", F.lit(True), 20, toxicity.distinct_terms, "array<int>")
    assert again.to_pylist() == sample.to_pylist()[:20]


def test_features_of_long_texts_match_a_plain_count():
    long = "Ab, cd. " * 300_000
    first, second = toxicity.distinct_terms(pa.array([long, "Ab, cd. " * 3])).to_pylist()
    assert first == second
    shares = language.subword_shares(pa.array(["ab cd " * 400_000, "ab cd " * 3]))
    assert abs(shares[0] - shares[1]).max() < 1e-3
    stats = quality.document_statistics(pa.array([long]))[0]
    assert stats[0] == pytest.approx(np.log1p(len(long))) and stats[1] == pytest.approx(np.log1p(600_000))


def test_trees_match_a_walk_of_each_row_through_each_tree():
    draw = np.random.default_rng(1)
    x = draw.random((300, 5))
    y = ((x[:, 0] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    trees = quality.fit_trees(x, y, n_trees=20, depth=3)
    inner, leaves = 7, 8
    for row, score in zip(x[:50], trees.scores(x[:50]), strict=True):
        total = trees.base
        for tree in range(20):
            node = 0
            while node < inner:
                at = tree * inner + node
                node = 2 * node + 1 + (row[trees.feature[at]] > trees.threshold[at])
            total += trees.value[tree * leaves + node - inner]
        assert score == pytest.approx(1 / (1 + np.exp(-total)))
    assert ((trees.scores(x) > 0.5) == y).mean() > 0.95
