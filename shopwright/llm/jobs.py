"""Runnable jobs over a folder of tables: each takes (spark, root) and returns one row per finding.

`root` holds documents.parquet and, for the search for leaks, benchmark.parquet; pages.parquet for web pages.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.llm import alignment, articles, collocations, leaks, licenses, lines, mixing, near, passages, quality, shards, suffixes, tokens

SHARD_BYTES = 32 << 20
RANKS = "byte_bpe_50k.tiktoken"
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: One large source is a crawl, all others are curated; the crawl gets less than its share.
DOMAIN_WEIGHTS = {"crawl": 0.25, "curated": 0.75, "crawl/en": 2.0, "curated/en": 2.0}


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def benchmark(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/benchmark.parquet")


def mixing_levels(docs: DataFrame) -> dict[str, Column]:
    domain = F.when(docs["source"] == "src0", "crawl").otherwise("curated")
    return {"domain": domain, "lang": docs["lang"], "source": docs["source"]}


def word_count(text: Column) -> Column:
    """The number of words, as a stand-in for tokens that needs no vocabulary."""
    return F.when(F.trim(text) == "", 0).otherwise(F.size(F.split(F.trim(text), r"\s+")))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that two documents share, small changes included."""
    return passages.shared_passages(documents(spark, root))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near.near_duplicates(documents(spark, root), width=4, percent=85)


def section_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens per line of source, language and text, from one encoding of each whole document.

    `vocabulary` is a rank file; by default it lies in the folder $TOKENIZER_DIR.
    """
    ranks = tokens.read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return tokens.count_tokens(documents(spark, root), ranks, ("source", "lang", "text"), "largest")


def weighted_mix(spark: SparkSession, root: str) -> DataFrame:
    """Which documents a training mix of the corpus's own size takes, and how often."""
    docs = documents(spark, root)
    mixed = mixing.mix(docs, mixing_levels(docs), DOMAIN_WEIGHTS, word_count(docs["text"]))
    return mixed.select("doc_id", "lang", "source", "copies")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Size, repetition and verdict of each document."""
    return quality.judge(documents(spark, root))


def shard_plan(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document."""
    return shards.assign_shards(documents(spark, root), SHARD_BYTES).select("doc_id", "shard", "n_bytes")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return leaks.find_leaks(documents(spark, root), benchmark(spark, root)).drop("row")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the line windows that an earlier document, or they themselves, held before."""
    return lines.remove_repeated_lines(documents(spark, root)).select("doc_id", "n_lines", "n_removed", "text")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is made of 200-byte strings that occur elsewhere, and a digest of the rest."""
    return suffixes.remove_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices and expressions of each document."""
    return licenses.find_licenses(documents(spark, root))


def article_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page and its length."""
    texts = articles.extract_text(spark.read.parquet(f"{root}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def token_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, and a digest of the groups they form.

    `folder` holds both vocabularies; by default it is $TOKENIZER_DIR.
    """
    files = []
    for name in (BYTE_LEVEL, PIECES):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    aligned = alignment.align(documents(spark, root), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words come together most above chance."""
    return collocations.collocations(documents(spark, root))
