"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has a bit set where more than half of the hashes of a text's word shingles have it.
Fingerprints within ``radius`` bits are linked.  To find them without comparing all pairs, every
fingerprint is masked in 2^(radius+1) - 1 ways.  The masks are built so that whichever ``radius``
bits differ, one mask blanks them all: every linked pair meets in some bucket, none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finledger.llm.components import connected_components
from finledger.llm.text_map import add_text_columns
from finledger.workspace import materialize

BITS = 64
SEED = 42
#: Fingerprints in one bucket beyond which it is divided by masks over the bits that still vary.
CROWDED = 1024


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the word shingles, A-Z in lower case; as a signed 64-bit integer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = ends[min(shingle_words, len(words)) - 1 :] - 1
    first = np.concatenate([[0], ends])[: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(last))
    counts = np.zeros(BITS, np.int64)
    for block in np.array_split(hashes, len(hashes) // 65536 + 1):
        bits = np.unpackbits(block.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over the given bit positions (signed 64-bit), of which one misses any ``radius`` of them.

    Each position gets a non-zero vector of radius + 1 bits and each mask a non-zero vector v; a mask
    holds the positions whose vector has odd overlap with v.  Some v overlaps evenly with any
    ``radius`` vectors, as these cannot span the whole space.
    """
    vectors = (1 << radius + 1) - 1
    masks = [sum(1 << b for i, b in enumerate(bits) if (1 + i % vectors & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [m - (1 << BITS) if m >> BITS - 1 else m for m in masks]


def spread(rows: DataFrame, masks: Column, *within: str) -> DataFrame:
    """One row for each fingerprint and mask, with the number of the bucket that they give."""
    tables = rows.select("*", F.posexplode(masks).alias("mask_at", "mask"))
    key = F.xxhash64(*within, "mask_at", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return tables.select("fingerprint", "mask_at", key.alias("bucket"))


def links_within(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect exactly what is connected within a bucket, at most one for each member."""
    left = members.view(np.uint64)
    while len(left):
        stack, left = [left[0]], left[1:]
        while stack and len(left):
            at = stack.pop()
            near = np.bitwise_count(left ^ at) <= radius
            if near.any():
                stack.extend(left[near])
                yield from ((int(at.view(np.int64)), int(x)) for x in left[near].view(np.int64))
                left = left[~near]


def bucket_links(buckets: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the fingerprints of each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for row in batch.column(0) for x in links_within(np.unique(row.values.to_numpy()), radius)]
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    members = buckets.groupBy("bucket").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    return members.select("members").mapInArrow(run, "a bigint, b bigint").distinct()


def link_fingerprints(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that join up all distinct fingerprints within ``radius`` bits of each other.

    A bucket holds fingerprints that agree on about half of the bits.  Crowded buckets are divided
    by a second family of masks over the bits left open, with the same guarantee, after which about a
    quarter of the bits can vary and a bucket is small whatever the table's size.
    """
    masks = covering_masks(list(range(BITS)), radius)
    finer = [covering_masks([b for b in range(BITS) if not m >> b & 1], radius) for m in masks]
    first = spread(fingerprints.select("fingerprint").distinct(), F.lit(masks))
    sizes = first.groupBy("bucket").count().where("count > 1")
    shared = materialize(first.join(sizes, "bucket"), "shared_buckets")
    crowded = shared.where(F.col("count") > CROWDED).withColumnsRenamed({"bucket": "coarse", "mask_at": "coarse_at"})
    divided = spread(crowded, F.element_at(F.array(*map(F.lit, finer)), F.col("coarse_at") + 1), "coarse")
    buckets = shared.where(F.col("count") <= CROWDED).select("bucket", "fingerprint").unionByName(divided.select("bucket", "fingerprint"))
    return bucket_links(buckets, radius)


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    def make() -> Callable[[str | None], tuple[int]]:
        return lambda text: (fingerprint(text, shingle_words),)

    return add_text_columns(docs, "text", "fingerprint bigint", make)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component, component_id): one row for each row of ``docs``.

    ``component`` names the group by one of its fingerprints, ``component_id`` by a document: it is
    the smallest doc_id that can be reached over links, the document's own included.  Texts without words have fingerprint 0 and are linked like any other; null doc_ids
    are linked but never name a component that has another; repeated rows share a component; an
    empty table stays empty.  ``text_hash`` tells apart rows that share a doc_id.
    """
    hashed = add_fingerprints(docs.select("doc_id", "text"), shingle_words)
    marked = materialize(hashed.select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"), "fingerprints")
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    groups = connected_components(link_fingerprints(marked, radius))
    labelled = firsts.join(groups, F.col("node") == F.col("fingerprint"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return marked.join(labelled.join(smallest, "component").select("fingerprint", "component", "component_id"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component", "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates: that of smallest doc_id.

    A document without an id goes before others of its group, and documents that all lack one are told
    apart by their texts.  Null texts are alike, as are empty ones; an empty table stays empty.
    """
    found = near_duplicates(docs, shingle_words, radius)
    kept = found.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept")).select(
        F.col("kept.doc_id").alias("kept_doc"), F.col("kept.text_hash").alias("kept_hash")
    )
    same = F.col("doc_id").eqNullSafe(F.col("kept_doc")) & (F.xxhash64("text") == F.col("kept_hash"))
    return docs.join(kept, same).dropDuplicates(["kept_doc", "kept_hash"]).drop("kept_doc", "kept_hash")
