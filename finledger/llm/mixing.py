"""Mixing sources to target weights by weighted random order.

Each source gets a word budget.  Whole passes over a source come first; the rest of its budget is
filled by weighted sampling without replacement in the way of Efraimidis and Spirakis: every
document draws an exponential key divided by its quality weight, and documents are taken in key
order until the budget is used up.  The last document is taken in part.

Everything is DataFrame functions.  The running sum over a source is split: documents fall into
buckets by key, bucket totals are summed first, and only documents of one bucket are ordered
together, so a source with a third of all rows is spread like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What words are made of: everything but the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: A source's documents are spread by their keys over as many buckets as hold about this many each if
#: all documents were its own.
BUCKET_ROWS = 5000


def text_quality(size: Column) -> Column:
    """Half weight for texts under 50 words or with a mean word length that prose does not have."""
    mean_word = F.length("text") / F.greatest(size, F.lit(1))
    return F.when((size >= 50) & mean_word.between(3, 12), F.lit(1.0)).otherwise(F.lit(0.5))


def source_budgets(totals: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``totals`` (mix_source, source_size) with ``target``: ``share`` of all words dealt out by weight.

    Weights repeat over the sources in code-point order, null last.  A source gets at most ``most``
    times its size; what it cannot take goes to the others by weight.  The limit is found by one pass
    over the sources in order of the level at which each is full; there is one row for each source.
    """
    in_order = Window.orderBy(F.col("mix_source").asc_nulls_last())
    by_level = Window.orderBy("full_at", "mix_source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    full = most * F.col("source_size")
    ranked = (
        totals.withColumn("weight", weight)
        .withColumn("full_at", full / F.col("weight"))
        .withColumn("budget", share * F.sum("source_size").over(Window.partitionBy()))
        .withColumn("full_before", F.sum(full).over(by_level.rowsBetween(Window.unboundedPreceding, 0)) - full)
        .withColumn("weight_left", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("budget") - F.col("full_before")) / F.col("weight_left"))
    )
    # The sources up to the first that can take its part of what is left are full; the others share it.
    fits = F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "mix_source", "level"))
    common = F.min(fits).over(Window.partitionBy())["level"]
    target = F.least(F.col("full_at"), F.coalesce(common, F.col("full_at"))) * F.col("weight")
    return ranked.select("mix_source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    quality: Column | None = None,
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``taken`` (words, repeats counted).

    ``taken`` of a document is a multiple of its size, but for one document of each source that fills
    the budget with its first words.  ``quality`` is a positive weight per row; by default it is
    ``text_quality``.  The draw depends on doc_id and text only, so reruns agree.

    Null and empty texts have size 0 and are never taken; a null source is a source of its own;
    repeated rows count as separate documents; an empty table stays empty.  Input columns with the
    names of new ones, or beginning with ``mix_``, are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "taken", *[c for c in docs.columns if c.lower().startswith("mix_")])
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = docs.withColumn("size", size)
    buckets = docs.count() // BUCKET_ROWS + 1
    uniform = (F.abs(F.xxhash64("doc_id", "text") % (1 << 52)) + 1) / F.lit(float((1 << 52) + 1))
    weight = quality if quality is not None else text_quality(F.col("size"))
    keyed = (
        sized.withColumn("mix_key", -F.log(uniform) / weight)
        .withColumn("mix_bucket", F.floor((1 - F.exp(-F.col("mix_key"))) * buckets).cast("bigint"))
        .withColumn("mix_source", F.col("source"))
        .withColumn("mix_group", F.concat_ws("=", F.lit("source"), F.col("source")))  # joins null with null
    )
    bucket_sizes = keyed.groupBy("mix_group", "mix_source", "mix_bucket").agg(F.sum("size").alias("bucket_size"))
    totals = bucket_sizes.groupBy("mix_source").agg(F.sum("bucket_size").alias("source_size"))
    budgets = source_budgets(totals, weights, share, most).withColumn("mix_group", F.concat_ws("=", F.lit("source"), F.col("mix_source")))
    earlier = Window.partitionBy("mix_group").orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = bucket_sizes.withColumn("mix_before", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0))).join(
        budgets.drop("mix_source"), "mix_group"
    )
    in_bucket = Window.partitionBy("mix_group", "mix_bucket").orderBy("mix_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("mix_before") + F.coalesce(F.sum("size").over(in_bucket), F.lit(0))
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("bigint")
    return (
        keyed.drop("mix_source")
        .join(starts.select("mix_group", "mix_bucket", "mix_before", "source_size", "target"), ["mix_group", "mix_bucket"])
        .withColumn("taken", (passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - before))).cast("bigint"))
        .drop("mix_group", "mix_bucket", "mix_key", "mix_before")
    )


def draw_mix(mixed: DataFrame) -> DataFrame:
    """The documents of a mix: each repeated as often as it was taken, the last part cut to its words."""
    whole = F.floor(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    part = F.col("taken") - whole * F.col("size")
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    copies = F.concat(F.array_repeat(F.lit(0).cast("bigint"), whole), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<bigint>")))
    return (
        mixed.withColumn("mix_words", F.explode(copies))
        .withColumn(
            "text",
            F.when(F.col("mix_words") == 0, F.col("text")).otherwise(F.array_join(F.slice(words, 1, F.greatest("mix_words", F.lit(1)).cast("int")), "")),
        )
        .drop("mix_words", "size", "source_size", "target", "taken")
    )
