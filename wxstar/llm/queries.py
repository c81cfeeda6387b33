"""One job per operator over a folder of tables.

Each takes (spark, folder), where ``folder`` holds documents.parquet and
benchmark.parquet, and runs its operator with production settings over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxstar.llm import bpe
from wxstar.llm.collocations import collocations
from wxstar.llm.fertility import quality_report, vocabulary
from wxstar.llm.leaks import leaks
from wxstar.llm.licenses import license_scan
from wxstar.llm.line_duplicates import without_repeated_lines
from wxstar.llm.mixing import mixed
from wxstar.llm.near_duplicates import near_duplicates
from wxstar.llm.personal_data import personal_data
from wxstar.llm.repeats import repeated_passages
from wxstar.llm.token_counts import token_counts


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def tokenizer_fertility(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and token measures of every document, and whether the quality rules keep it."""
    return quality_report(documents(spark, folder), vocabulary())


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return repeated_passages(documents(spark, folder))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many unigram tokens every document has."""
    return token_counts(documents(spark, folder), vocabulary())


def fuzzy_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that nearly equal an earlier line of the corpus."""
    return without_repeated_lines(documents(spark, folder)).select("doc_id", "text", "n_removed_lines")


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixed(documents(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan(documents(spark, folder))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates(documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the spans."""
    return leaks(documents(spark, folder), benchmark(spark, folder))


def personal_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by format and by learned context."""
    return personal_data(documents(spark, folder))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's BPE tokens, and the digest of the text they decode to."""
    tokenizer = bpe.tokenizer_file()
    tokens = bpe.decoded(bpe.encoded(documents(spark, folder), tokenizer), tokenizer)
    return tokens.select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return collocations(documents(spark, folder))
