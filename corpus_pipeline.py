"""From raw documents to a training mix, in stages that each read what the last one wrote.

Every stage takes (spark, docs, folder) and returns documents with all their columns; the
last one adds how many copies of a document the mix takes. ``folder`` holds the
benchmark that must not leak into the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxstar.llm.fertility import passing, vocabulary
from wxstar.llm.leaks import without_leaks
from wxstar.llm.line_duplicates import without_repeated_lines
from wxstar.llm.mixing import mixture
from wxstar.llm.near_duplicates import one_of_each_group
from wxstar.llm.queries import benchmark, documents
from wxstar.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the base rules or the fertility bands reject."""
    return passing(docs, vocabulary())


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes lines out of texts that nearly equal an earlier line of the corpus."""
    return without_repeated_lines(docs).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one document of every group of near copies."""
    return one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return without_leaks(docs, benchmark(spark, folder))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents of every source up to its target."""
    return mixture(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate dedup", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix made from documents.parquet in ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
