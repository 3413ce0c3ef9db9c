"""Removing passages that an earlier document already has, exact to the byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document with a smaller
doc_id.  Equal strings are brought together without sorting the suffixes of the whole corpus:

1. Every string of ``LENGTH`` bytes is named by its anchor, the 16-byte sequence of smallest hash in
   it.  Consecutive strings with one anchor form a piece.  Hashes of anchors and pieces, packed into
   small arrays, show which pieces repeat as a whole and which only share their anchor with another.
   A string reaches at least ``CONTEXT`` bytes beyond its anchor on one side, so pieces that differ on
   both sides of it have no string in common.  Most short phrases recur only by chance and end here.
2. The others, mostly the edges of repeated passages, are compared byte by byte: their
   Burrows-Wheeler transforms are merged, and intervals of equal prefixes show the repeats.

Pieces of one kind found twice within a batch are settled there, so a passage that very many
documents share does not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finledger.llm.bwt_merge import shared_prefixes
from finledger.llm.text_map import SLICE_ROWS
from finledger.workspace import materialize

LENGTH = 50
ANCHOR = 16
#: Bytes on one side of the anchor that two equal strings have in common at least.
CONTEXT = (LENGTH - ANCHOR) // 2
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x5851F42D4C957F2D
LOWEST = -(1 << 63)
#: Pieces are compared in so many groups for each shuffle partition, one group after the other: merging
#: takes many times the memory of its texts.
GROUPS_IN_PARTITION = 8

#: ``before`` and ``after`` are hashes of the anchor with its context on that side, 0 if the piece ends sooner.
PIECE = np.dtype(
    [("anchor", "<u4"), ("piece", "<u8"), ("before", "<u2"), ("after", "<u2"), ("row", "<u2"), ("start", "<u4"), ("count", "<u1"), ("settled", "<u1")]
)
SPAN = np.dtype([("start", "<u4"), ("count", "<u1")])
#: A piece on its way back to its document.
FOUND = np.dtype([("id", "<i8"), ("text_hash", "<i8"), ("start", "<u4"), ("count", "<u1"), ("anchor", "<u4")])
KEY = ["id", "text_hash"]


def powers(n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(n, BASE, np.uint64))])


def find_pieces(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of a text (UTF-8 bytes), and for each a number to deal it out by.

    The number comes from bits of the anchor's hash that are not in the piece, so within one of many
    parts anchors are told apart as well as in a small table.
    """
    if len(data) < LENGTH:
        return np.empty(0, PIECE), np.empty(0, np.int64)
    hashes = data.astype(np.uint64) + np.uint64(1)
    for half in (1, 2, 4, 8):
        hashes = hashes[:-half] * (MIX * np.uint64(2 * half + 1)) + (hashes[half:] ^ (hashes[half:] >> np.uint64(31)))
    hashes ^= hashes >> np.uint64(29)
    hashes *= MIX
    low = np.uint64(0xFFFFFFFF)
    least = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)  # ties go to the leftmost
    span = 1
    while span < LENGTH - ANCHOR + 1:
        step = min(span, LENGTH - ANCHOR + 1 - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    counts = np.diff(starts, append=len(least))
    # Hash of a piece's bytes from running sums; lengths and the anchor's place are mixed in.
    scale = powers(len(data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * scale[: len(data)])])
    unscale = inverse_scale(len(data))

    def content_hash(begins: np.ndarray, ends: np.ndarray, shape: np.ndarray | int = 0) -> np.ndarray:
        content = (sums[ends] - sums[begins]) * scale[len(data) - begins] * unscale + np.uint64(shape)
        content ^= content >> np.uint64(32)
        return content * MIX

    ends = starts + counts + LENGTH - 1
    at = (least[starts] & low).astype(np.int64)
    out = np.zeros(len(starts), PIECE)
    anchors = hashes[at] ^ hashes[at] >> np.uint64(32)
    out["anchor"] = anchors & low
    out["piece"] = content_hash(starts, ends, ((at - starts) * 64 + counts).astype(np.uint64))
    for side, begin, end in (("before", at - CONTEXT, at + ANCHOR), ("after", at, at + ANCHOR + CONTEXT)):
        inside = np.flatnonzero((begin >= starts) & (end <= ends))
        out[side][inside] = np.maximum(content_hash(begin[inside], end[inside]) >> np.uint64(48), np.uint64(1))
    out["start"], out["count"] = starts, counts
    return out, (anchors >> np.uint64(33)).astype(np.int64)


def inverse_scale(n: int) -> np.uint64:
    """The factor that takes BASE**n out of a product modulo 2**64."""
    return np.uint64(pow(BASE, -n, 1 << 64))


def group_heads(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def in_several_documents(values: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each of the sorted ``values`` comes with more than one id."""
    if not len(values):
        return np.empty(0, bool)
    heads = group_heads(values)
    differ = np.minimum.reduceat(ids, heads) != np.maximum.reduceat(ids, heads)
    return np.repeat(differ, np.diff(heads, append=len(values)))


def packed_rows(heads: np.ndarray, values: np.ndarray) -> pa.Array:
    """``values`` as bytes, cut at ``heads``."""
    offsets = np.append(heads, len(values)) * values.dtype.itemsize
    return pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(values.tobytes())])


def homeward(found: np.ndarray, homes: int) -> tuple[pa.Array, pa.Array]:
    """``FOUND`` pieces packed by the home of their document, one of ``homes`` groups of documents."""
    home = (found["id"] ^ found["text_hash"]) % homes
    order = np.argsort(home, kind="stable")
    heads = group_heads(home[order]) if len(order) else order
    return pa.array(home[order[heads]], pa.int32()), packed_rows(heads, found[order])


def spans_by_document(group: pa.Table) -> pa.Table:
    """One row for each document of a home, with its spans and their anchors."""
    found = np.frombuffer(b"".join(group["found"].to_pylist()), FOUND)
    found = found[np.lexsort((found["text_hash"], found["id"]))]
    heads = group_heads(found["id"], found["text_hash"])
    spans = np.zeros(len(found), SPAN)
    spans["start"], spans["count"] = found["start"], found["count"]
    keys = [pa.array(found[k][heads], pa.int64()) for k in ("id", "text_hash")]
    return pa.table([*keys, packed_rows(heads, spans), packed_rows(heads, found["anchor"])], [*KEY, "spans", "anchors"])


def at_home(found: DataFrame) -> DataFrame:
    return found.select("home", "found").groupBy("home").applyInArrow(spans_by_document, "id bigint, text_hash bigint, spans binary, anchors binary")


def all_pieces(keyed: DataFrame, parts: int) -> DataFrame:
    """Packed pieces of batches of documents, dealt into ``parts`` by their anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(at, SLICE_ROWS)
                ids = batch.column(0).to_numpy()
                found = [find_pieces(np.frombuffer(text.encode(), np.uint8)) for text in batch.column(2).to_pylist()]
                for row, (pieces, _) in enumerate(found):
                    pieces["row"] = row
                every, dealt = (np.concatenate(x) for x in zip(*found))
                # A piece that a smaller doc_id of this batch has is settled at once.
                order = np.lexsort((ids[every["row"]], every["piece"]))
                every, dealt = every[order], dealt[order]
                heads = group_heads(every["piece"]) if len(every) else np.empty(0, np.int64)
                first = np.repeat(ids[every["row"][heads]], np.diff(heads, append=len(every)))
                every["settled"] = ids[every["row"]] > first
                part = np.where(every["settled"], every["start"] + every["row"], dealt) % parts
                order = np.argsort(part, kind="stable")
                every, part = every[order], part[order]
                heads = group_heads(part) if len(every) else np.empty(0, np.int64)
                ends = np.append(heads[1:], len(every))
                # Each part gets the keys of the documents that its pieces come from, and no others.
                keys, documents, packed = np.stack([ids, batch.column(1).to_numpy()]).astype("<i8"), [], []
                for a, b in zip(heads, ends):
                    rows, every["row"][a:b] = np.unique(every["row"][a:b], return_inverse=True)
                    documents.append(keys[:, rows].tobytes())
                    packed.append(every[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(part[heads], pa.int32()),
                        pa.array(documents, pa.binary()),
                        pa.array(packed, pa.binary()),
                    ],
                    ["part", "documents", "pieces"],
                )

    return keyed.select(*KEY, "text").mapInArrow(run, "part int, documents binary, pieces binary")


def settle_pieces(group: pa.Table, homes: int) -> pa.Table:
    """Of the pieces of one part: those an earlier document has whole, and those to be compared."""
    pieces = [np.frombuffer(x, PIECE) for x in group["pieces"].to_pylist()]
    documents = [np.frombuffer(x, "<i8").reshape(2, -1) for x in group["documents"].to_pylist()]
    every = np.concatenate(pieces)
    ids, hashes = np.concatenate([d[:, p["row"]] for d, p in zip(documents, pieces)], axis=1)
    covered = every["settled"].astype(bool)
    open_ = np.flatnonzero(~covered)
    open_ = open_[np.lexsort((ids[open_], every["piece"][open_], every["anchor"][open_]))]
    compare = np.zeros(len(every), bool)
    if len(open_):
        heads = group_heads(every["anchor"][open_], every["piece"][open_])
        covered[open_] = ids[open_] > np.repeat(ids[open_[heads]], np.diff(heads, append=len(open_)))
        # Pieces of several documents may share an anchor and what is on one side of it: their strings
        # must be looked at.
        left = open_[~covered[open_]]
        left = left[in_several_documents(every["anchor"][left], ids[left])]
        for side in ("before", "after"):
            reaching = left[every[side][left] > 0]
            context = every["anchor"][reaching].astype(np.uint64) << np.uint64(16) | every[side][reaching]
            order = np.argsort(context)
            reaching = reaching[order]
            compare[reaching[in_several_documents(context[order], ids[reaching])]] = True
    columns = []
    for chosen in map(np.flatnonzero, (covered, compare)):
        found = np.empty(len(chosen), FOUND)
        found["id"], found["text_hash"] = ids[chosen], hashes[chosen]
        for field in ("start", "count", "anchor"):
            found[field] = every[field][chosen]
        columns.append(homeward(found, homes))
    kinds = pa.array(np.repeat([True, False], [len(c[0]) for c in columns]))
    return pa.table([kinds, *map(pa.concat_arrays, zip(*columns))], ["covered", "home", "found"])


def compared_texts(keyed: DataFrame, open_pieces: DataFrame) -> DataFrame:
    """The bytes of the pieces that need comparing, one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                id_, hash_, text, spans, anchors = (c[row].as_py() for c in batch.columns)
                data = text.encode()
                spans, anchors = np.frombuffer(spans, SPAN), np.frombuffer(anchors, "<u4")
                texts = [data[a : a + n + LENGTH - 1] for a, n in spans.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(spans), x), pa.int64()) for x in (id_, hash_)]
                    + [pa.array(anchors.astype(np.int64)), pa.array(spans["start"].astype(np.int64)), pa.array(texts, pa.binary())],
                    [*KEY, "anchor", "start", "bytes"],
                )

    return keyed.join(at_home(open_pieces), KEY).select(*KEY, "text", "spans", "anchors").mapInArrow(
        run, "id bigint, text_hash bigint, anchor bigint, start bigint, bytes binary"
    )


def compare_pieces(group: pa.Table, homes: int) -> pa.Table:
    """Strings of the given pieces that a smaller doc_id also has, found in their merged transform."""
    distinct = group["bytes"].combine_chunks().dictionary_encode()  # repetitive texts bring many equal pieces
    texts, which = distinct.dictionary.to_pylist(), distinct.indices.to_numpy()
    ids, hashes, starts = (group[c].to_numpy() for c in (*KEY, "start"))
    # Equal pieces share their strings; the least doc_id of each piece decides for all of them.
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.cumsum(sizes + 1) - sizes - 1
    at, classes = shared_prefixes(texts, LENGTH)
    piece = np.searchsorted(offsets, at, "right") - 1
    least = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(least, which, ids)
    heads = group_heads(classes) if len(at) else at
    first = np.repeat(np.minimum.reduceat(least[piece], heads) if len(at) else at, np.diff(heads, append=len(at)))
    # Strings by piece, then for every row those of its piece; a string of no class is the piece's own.
    counts = sizes - LENGTH + 1
    begins = np.cumsum(counts) - counts
    earliest = np.repeat(least, counts)
    string = begins[piece] + at - offsets[piece]
    earliest[string] = np.minimum(earliest[string], first)
    owner = np.repeat(np.arange(len(which)), counts[which])
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts[which]) - counts[which], counts[which])
    repeated = np.flatnonzero(ids[owner] > earliest[begins[which[owner]] + within])
    found = np.zeros(len(repeated), FOUND)
    found["id"], found["text_hash"] = ids[owner[repeated]], hashes[owner[repeated]]
    found["start"], found["count"] = starts[owner[repeated]] + within[repeated], 1
    return pa.table(homeward(found, homes), ["home", "found"])


def without_spans(text: str, spans: bytes | None) -> tuple[int, int, int, bytes]:
    """(bytes, removed bytes, removed runs, bytes that stay)."""
    data = np.frombuffer(text.encode(), np.uint8)
    edges = np.zeros(len(data) + 1, np.int64)
    found = np.frombuffer(spans or b"", SPAN)
    np.add.at(edges, found["start"], 1)
    np.add.at(edges, found["start"].astype(np.int64) + found["count"] + LENGTH - 1, -1)
    gone = np.cumsum(edges[:-1]) > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return len(data), int(gone.sum()), runs, data[~gone].tobytes()


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): one row for each row of ``docs``.

    ``kept`` holds the UTF-8 bytes that stay, ``n_spans`` counts the maximal removed runs.  Matches
    never cross documents and are judged on the texts as they came.  Null texts count as empty and a
    null doc_id as the smallest; rows with the same doc_id never take from each other; an empty table
    stays empty.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LOWEST)).alias("id"), F.coalesce("text", F.lit("")).alias("text")).select(
        "id", F.xxhash64("text").alias("text_hash"), "text"
    )
    settled = materialize(
        all_pieces(keyed, parts).groupBy("part").applyInArrow(lambda group: settle_pieces(group, parts), "covered boolean, home int, found binary"),
        "settled_pieces",
    )
    texts = compared_texts(keyed, settled.where(~F.col("covered")))
    compared = texts.groupBy((F.col("anchor") % (parts * GROUPS_IN_PARTITION)).alias("part")).applyInArrow(lambda group: compare_pieces(group, parts), "home int, found binary")
    gone = at_home(settled.where("covered").drop("covered").unionByName(compared)).drop("anchors")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                rows = [without_spans(t, s) for t, s in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                values = [pa.array(list(v), t) for v, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *values], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    cleaned = keyed.join(gone, KEY, "left").select("id", "text", "spans").mapInArrow(run, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return cleaned.withColumn("id", F.nullif("id", F.lit(LOWEST))).withColumnRenamed("id", "doc_id")
