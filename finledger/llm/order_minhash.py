"""Order MinHash fingerprints: document likeness that follows edit distance.

A text's word k-mers are numbered by occurrence, so a repeated k-mer counts each time.  Hashes put
them into ``BINS`` groups; from each group the two smallest are selected, kept in text order and
hashed together.  Moving passages around changes their order and with it the fingerprint, which a
plain MinHash would not notice.

Everything is DataFrame functions on arrays within a row: two sorts of integers and linear passes.
A value packs a hash into the upper 40 bits and a word position into the lower 24.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finledger.llm.mixing import WORD
from finledger.workspace import materialize

KMER_WORDS = 3
BINS = 64
POSITION_BITS = 24
BIN_SHIFT = 58


def packed(value: Column, position: Column) -> Column:
    return F.shiftleft(F.shiftright(value, POSITION_BITS), POSITION_BITS).bitwiseOR(position.cast("bigint"))


def hash_part(value: Column) -> Column:
    return F.shiftright(value, POSITION_BITS)


def place(value: Column) -> Column:
    return value.bitwiseAND(F.lit((1 << POSITION_BITS) - 1))


def run_starts(column: str, shift: int) -> Column:
    """Indices at which the sorted array's values, without their lower bits, change."""
    at = lambda i: F.shiftright(F.get(F.col(column), i), shift)
    return F.when(F.size(column) > 0, F.filter(F.sequence(F.lit(0), F.size(column) - 1), lambda i: (i == 0) | (at(i) != at(i - 1)))).otherwise(
        F.array().cast("array<int>")
    )


def add_order_minhash(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with ``name``: an array with one number (group and 16-bit hash) per group in use.

    Texts of fewer words than a k-mer count as one k-mer; null and empty texts have an empty array.
    Columns beginning with ``omh_`` are used on the way and replaced.
    """
    last = F.greatest(F.size("omh_words") - KMER_WORDS, F.lit(0))
    kmer = lambda i: F.xxhash64(*[F.get(F.col("omh_words"), i + k) for k in range(KMER_WORDS)])
    kmers = F.when(F.size("omh_words") > 0, F.transform(F.sequence(F.lit(0), last), lambda i: packed(kmer(i), i))).otherwise(F.array().cast("array<bigint>"))
    until_next = F.transform("omh_starts", lambda x, j: F.coalesce(F.get(F.col("omh_starts"), j + 1), F.size("omh_kmers")) - x)
    occurrences = F.flatten(F.transform(until_next, lambda n: F.sequence(F.lit(1), n)))
    numbered = F.zip_with("omh_kmers", occurrences, lambda x, n: packed(F.xxhash64(hash_part(x), n), place(x)))

    def group_code(i: Column) -> Column:
        one, two = F.get(F.col("omh_numbered"), i), F.get(F.col("omh_numbered"), i + 1)
        two = F.when(F.shiftright(one, BIN_SHIFT) == F.shiftright(two, BIN_SHIFT), two)
        ordered = F.when(place(one) <= place(two), F.xxhash64(hash_part(one), hash_part(two))).otherwise(F.xxhash64(hash_part(two), hash_part(one)))
        group = (F.shiftright(one, BIN_SHIFT) + BINS // 2) * 65536
        return (group + F.shiftrightunsigned(ordered, 48)).cast("int")

    return (
        docs.withColumn("omh_words", F.transform(F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)))
        .withColumn("omh_kmers", F.sort_array(kmers))
        .withColumn("omh_starts", run_starts("omh_kmers", POSITION_BITS))
        .withColumn("omh_numbered", F.sort_array(numbered))
        .withColumn(name, F.transform(run_starts("omh_numbered", BIN_SHIFT), group_code))
        .drop("omh_words", "omh_kmers", "omh_starts", "omh_numbered")
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of the groups in use in either fingerprint whose numbers agree; 1 for two empty ones."""
    groups = lambda x: F.transform(x, lambda v: F.shiftright(v, 16))
    used = F.size(F.array_union(groups(a), groups(b)))
    return F.when(used == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / used)


def as_text(value: Column) -> Column:
    return F.array_join(F.transform(value, lambda v: F.lower(F.lpad(F.hex(v), 6, "0"))), "")


def following(keys: DataFrame) -> DataFrame:
    """``keys`` (id, text_hash, ...) with the ``next_id`` and ``next_hash`` in descending order, the last
    followed by the first.

    The keys are sorted into ranges; inside a range the next row follows at once, and the last row of
    a range takes the head of the next one, of which there is one row per partition.
    """
    ranged = keys.repartitionByRange(F.desc("id"), F.desc("text_hash")).withColumn("part", F.spark_partition_id())
    ranged = materialize(ranged, "key_ranges")  # the ranges are sampled, so they must be drawn only once
    key = F.struct("id", "text_hash")
    heads = ranged.groupBy("part").agg(F.max(key).alias("head"))
    by_part = Window.orderBy("part")
    heads = heads.select("part", F.coalesce(F.lead("head").over(by_part), F.max("head").over(Window.partitionBy())).alias("next_head"))
    inside = Window.partitionBy("part").orderBy(F.desc("id"), F.desc("text_hash"))
    return (
        ranged.withColumn("next", F.lead(key).over(inside))
        .join(heads, "part")
        .withColumn("next", F.coalesce("next", "next_head"))
        .select(*keys.columns, F.col("next.id").alias("next_id"), F.col("next.text_hash").alias("next_hash"))
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of an edited version of each, and how alike they are.

    The edited text has the last half of its characters replaced by as many from the start of the
    next document, in descending order of doc_id.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited (to the own edited text) and near_next (to the next
    document).  Null texts count as empty and null doc_ids as the smallest; rows that agree in doc_id
    and text are one document and come back as often as they came; an empty table stays empty.
    """
    lowest = -(1 << 63)
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(lowest)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.withColumn("text_hash", F.xxhash64("text"))
    order = following(keyed.groupBy("id", "text_hash").agg(F.max(F.length("text")).alias("n_chars"), F.count("*").alias("copies")))
    prints = add_order_minhash(keyed, "text", "print").groupBy("id", "text_hash").agg(F.first("text").alias("text"), F.first("print").alias("print"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    givers = order.select(F.col("id").alias("to_id"), F.col("text_hash").alias("to_hash"), half.alias("half"), F.col("next_id").alias("id"), F.col("next_hash").alias("text_hash"))
    given = prints.join(givers, ["id", "text_hash"]).select(
        F.col("to_id").alias("id"), F.col("to_hash").alias("text_hash"), F.col("text").substr(F.lit(1), F.col("half")).alias("given"), F.col("print").alias("next_print")
    )
    edited = (
        prints.join(order.select("id", "text_hash", "n_chars", "copies"), ["id", "text_hash"])
        .join(given, ["id", "text_hash"])
        .withColumn("edited", F.concat(F.col("text").substr(F.lit(1), F.col("n_chars") - half), "given"))
    )
    return add_order_minhash(edited, "edited", "edited_print").select(
        F.nullif("id", F.lit(lowest)).alias("doc_id"),
        F.col("n_chars").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")
