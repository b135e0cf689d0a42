"""From raw documents to packed training sequences: five stages, each stored before the next.

Every stage takes (spark, docs, folder), where ``docs`` has the columns of the ``documents``
table and ``folder`` holds the other tables, and all but the last return documents again.
Decisions name a row by its id and its text, so rows without an id or with a shared one are
judged each by what they say. Of a group of copies one row stays, also if none has an id.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.config import checkpoint_root, run_folder
from candlekit.llm import decontamination, exact_dedup, packing, simhash, toxicity

TOXIC = 0.7


def _digest(text: Column) -> Column:
    """SHA-256 of a text; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _without_copies(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` less its copies, where ``groups`` has for each row its ``id``, the ``digest``
    of its text and whether it ``stays``. Of rows that agree in id and text one stays."""
    checkpoint_root(docs.sparkSession)
    copies = (
        groups.groupBy("id", "digest").agg(F.bool_or("stays").alias("stays"), F.count("*").alias("n"))
        .where("n > 1 or not stays").checkpoint()
    )
    same = docs["doc_id"].eqNullSafe(copies["id"]) & (_digest(docs["text"]) == copies["digest"])
    single = docs.join(copies, same, "left_anti")
    repeated = copies.where("stays")
    if repeated.isEmpty():
        return single
    one_each = (
        docs.join(repeated, same, "left_semi").withColumn("_digest", _digest(F.col("text")))
        .dropDuplicates(["doc_id", "_digest"]).drop("_digest")
    )
    return single.union(one_each)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that score as toxic, by a model of the labelled ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    weights = toxicity.fit_toxicity(docs, labels, F.lit(True))
    return toxicity.score_toxicity(docs, weights, keep=True).where(F.col("score") < TOXIC).drop("score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of identical texts, keep the document with the largest id."""
    groups = exact_dedup.exact_groups(docs, keep="largest")
    return _without_copies(docs, groups.select(
        F.col("doc_id").alias("id"), F.unhex("text_sha256").alias("digest"), F.col("kept").alias("stays")
    ))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by close fingerprints, keep the one with the smallest id."""
    row = F.struct(  # in this order, a row without an id is the smallest only among its like
        F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), _digest(F.col("text")).alias("digest")
    )
    groups = simhash.near_duplicates(docs.select(row.alias("row"), "text"), words=4, radius=4, key="row")
    return _without_copies(docs, groups.select(
        "row.id", "row.digest", F.col("row").eqNullSafe(F.col("component_id")).alias("stays")
    ))


def drop_test_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold items of the benchmark.

    Rows are named by a 64-bit hash of id and text. Over n rows with m leaks, about n * m / 2^64
    others share the hash of a leak: 0.0005 for 10^10 rows and 10^6 leaks.
    """
    row = F.xxhash64(docs["doc_id"], docs["text"])
    tests = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.leaks(docs.select(row.alias("row"), "text"), tests, key="row")
    leaked = found.select("row").distinct()
    return docs.join(leaked, row == leaked["row"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut what is left into training sequences of 1,024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_test_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written as Parquet under the
    session's checkpoint directory and read from there by the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = run_folder(spark, f"corpus-stage-{i + 1}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
