"""The pipeline stages on a few invented documents, one for each decision."""

import os

import corpus_pipeline

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_stages_drop_what_they_name_and_keep_the_rest(spark):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    test = spark.read.parquet(f"{FOLDER}/benchmark.parquet").first().text
    own = spark.createDataFrame([
        (1, "the same words twice", "en", None, 1), (2, "the same words twice", None, "s", 1),
        (3, "something else entirely, in one line", None, None, None), (4, f"start {test} end", "en", "s", 1),
        (5, None, None, None, None), (None, "without an id", "en", "s", 1),
    ], docs.schema)
    stages = dict(corpus_pipeline.STAGES)
    for name, kept in (
        ("exact duplicates", {2, 3, 4, 5, None}), ("near duplicates", {1, 3, 4, 5, None}),
        ("benchmark leaks", {1, 2, 3, 5, None}),
    ):
        out = stages[name](spark, own, FOLDER)
        assert out.columns == own.columns
        assert {r.doc_id for r in out.collect()} == kept


def test_all_stages_run_one_after_the_other(spark):
    pieces = corpus_pipeline.run(spark, FOLDER)
    assert 500 < pieces.select("doc_id").distinct().count() < 1000


def test_a_text_does_not_leave_with_a_copy_that_shares_its_id(spark):
    own = spark.createDataFrame(
        [(1, "one text"), (1, "a copied text"), (2, "a copied text"), (3, "one more text"), (0, "one more text")],
        "doc_id bigint, text string",
    )
    stages = dict(corpus_pipeline.STAGES)
    for name in ("exact duplicates", "near duplicates"):
        left = {r.text for r in stages[name](spark, own, FOLDER).collect()}
        assert left == {"one text", "a copied text", "one more text"}


def test_rows_without_an_id_are_judged_by_their_text(spark):
    test = spark.read.parquet(f"{FOLDER}/benchmark.parquet").first().text
    long = " ".join(f"word{i}" for i in range(400))
    own = spark.createDataFrame([
        (None, "one text"), (None, "one text"), (None, "a text with an id"), (7, "a text with an id"),
        (8, "twice the same row"), (8, "twice the same row"), (None, None), (None, ""),
        (None, long), (None, f"{long} more"), (None, f"start {test} end"), (9, f"{test} end"), (9, "shares an id"),
    ], "doc_id bigint, text string")
    texts = [(r.doc_id, r.text or "") for r in own.collect()]
    stages = dict(corpus_pipeline.STAGES)

    def left(name):
        return sorted(((r.doc_id, r.text or "") for r in stages[name](spark, own, FOLDER).collect()), key=repr)

    distinct = sorted(set(texts) - {(None, "a text with an id")}, key=repr)
    assert left("exact duplicates") == distinct
    near = left("near duplicates")
    assert len([text for _, text in near if text.startswith(long)]) == 1
    assert [row for row in near if test not in row[1] and long not in row[1]] == [
        row for row in distinct if test not in row[1] and long not in row[1]
    ]
    assert left("benchmark leaks") == sorted((row for row in texts if test not in row[1]), key=repr)
