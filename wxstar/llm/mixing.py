"""Mixing sources to target weights with Efraimidis-Spirakis sampling, in DataFrame operations only.

Every source gets a share of a word budget by weight, but never more than twice its
own words; what it cannot use is shared out again. A document's key is an exponential
variate divided by its quality weight, so the documents with the smallest keys are a
weighted sample without replacement. A source first gives complete passes over all its
documents; the rest of its target is filled in key order up to the target.

The running sums are taken inside buckets of the key, with the sums of earlier buckets
added, so a source that holds most of the rows is spread over thousands of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxstar.session import materialize

SOURCE_WEIGHTS = (3, 1, 2)  # in order of the sources' names, repeating; null comes last
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
SEED = 17
_BUCKETS = 1024  # for each e-fold of the key, so none holds more than 1 in 2,700 of equal weights
_WORD = "[^\\x20\\x09-\\x0D]+"


def quality_weight(text: Column) -> Column:
    """Between 0.1 and 1: falls with the share of markup symbols in the text."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - F.try_divide(4 * symbols, F.length(text))), F.lit(0.1))


def mixed(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): size, source_size, target, taken.

    size counts words; taken is 0, 1 or 2 times the size. A null text has size 0. A null source
    is a source of its own, and a null doc_id draws like any other. Equal rows have equal
    keys, so which of them is taken does not show. The same input gives the same mix.
    """
    text = F.col("text").cast("string")
    uniform = (F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / (1 << 52)
    sized = docs.select(
        F.col("doc_id").cast("bigint"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint").alias("size"),
        (-F.log(uniform) / quality_weight(text)).alias("key"),
    )
    sized = materialize(sized, "sized").withColumn(
        "bucket", F.floor(_BUCKETS * F.log("key")).cast("int")
    )
    parts = materialize(sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "buckets")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    starts = parts.withColumn("before", before).join(
        source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")))
        .withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")),
    ).select("name", F.col("bucket").alias("part"), "before", "source_size", "target")
    at = F.col("source").eqNullSafe(F.col("name")) & (F.col("bucket") == F.col("part"))
    in_order = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    epochs = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    middle = F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2
    rest = F.col("target") - epochs * F.col("source_size")
    taken = F.col("size") * (epochs + F.when(middle <= rest, 1).otherwise(0))
    return sized.join(starts, at).select(
        "doc_id", "size", "source_size", "target", taken.cast("bigint").alias("taken")
    )


def source_targets(sources: DataFrame) -> DataFrame:
    """(source, source_size) with the words each source should give: ``target``.

    Sources are capped in order of size per weight; the first one that stays below its cap at
    the level its remaining budget allows sets the level for all later ones.
    """
    # One row per source: both windows order that short table only.
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    weighted = sources.withColumn("weight", F.get(weights, rank % len(SOURCE_WEIGHTS)))
    cap = MAX_EPOCHS * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    sofar, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    spent = F.coalesce(F.sum(cap).over(sofar), F.lit(0))
    left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(sofar), F.lit(0))
    level = (BUDGET_SHARE * F.sum("source_size").over(every) - spent) / left
    leveled = weighted.select("*", level.alias("level"), F.row_number().over(order).alias("at"))
    below = F.when(F.col("level") * F.col("weight") <= cap, F.struct("at", "level"))
    reached = F.min(below).over(every)["level"]
    target = F.least(cap.cast("double"), F.coalesce(reached * F.col("weight"), cap.cast("double")))
    return leveled.select("source", "source_size", target.alias("target"))


def mixture(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The documents that the mix takes, with all their columns and ``copies`` (1 or 2).

    Rows that share a doc_id are taken alike; a null doc_id cannot be named in a mix and is left out.
    """
    taken = mixed(docs, seed).where("taken > 0")
    copies = taken.groupBy("doc_id").agg(F.max(F.expr("taken div size")).cast("int").alias("copies"))
    return docs.join(copies, "doc_id").select(*docs.columns, "copies")
