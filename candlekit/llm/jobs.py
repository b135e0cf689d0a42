"""The operators over a folder of Parquet tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit.llm import (
    decontamination, exact_dedup, fill_in_middle, html_text, language, licenses, packing, quality,
    simhash, substrings, toxicity, vector_search,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names, and where."""
    return licenses.license_report(_table(spark, folder, "documents")).drop("licenses")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 1,024-token sequences. The vocabulary is read from the
    folder in TOKENIZER_DIR."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(_table(spark, folder, "documents"), ranks)


def score_quality(spark: SparkSession, folder: str, least: float = 0.3) -> DataFrame:
    """Quality of every document, learned from labels of four fifths of them."""
    docs, held_out = _table(spark, folder, "documents"), _held_out(5, 0)
    trees = quality.fit_quality(docs, _table(spark, folder, "labels"), ~held_out)
    return quality.score_quality(docs, trees).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= least).cast("int").alias("predicted"),
    )


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs, held_out = _table(spark, folder, "documents"), _held_out(4, 2)
    model = language.fit_language(docs, ~held_out)
    return language.identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "sure"
    )


def score_toxicity(spark: SparkSession, folder: str, least: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from labels of two thirds of them."""
    docs, held_out = _table(spark, folder, "documents"), _held_out(3, 1)
    weights = toxicity.fit_toxicity(docs, _table(spark, folder, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= least).cast("int").alias("predicted"),
    )


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.extract_text(_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical documents; the largest id stays."""
    return exact_dedup.exact_groups(_table(spark, folder, "documents"), keep="largest")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose fingerprints of 4-word runs differ in at most 4 bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), words=4, radius=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without runs of 13 words that an earlier one has."""
    cut = substrings.repeated_spans(_table(spark, folder, "documents"), window=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least four fifths of a test item in runs of 5 words or more."""
    return decontamination.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_vectors(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """The five most similar vectors of each whose id is divisible by ``every``, among all."""
    vectors = _table(spark, folder, "embeddings")
    steps = vectors.select("vec_id", vector_search.whole_steps(F.col("embedding")).alias("steps"))
    return vector_search.most_similar(steps.where(F.col("vec_id") % every == 0), steps, k=5, vector="steps")


def middle_last(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was rearranged for filling in its middle, with digests of the new text
    and of the original restored from it."""
    turned = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    return turned.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.original_text("output", "form"), 256).alias("restored_sha256"),
    )
