"""Ranked lexical search: the documents that match each text of a query set best.

A document scores for every term that it shares with an item: rare terms weigh more, repeated ones
add less and less, and long documents count for less.  All scores are whole numbers.

The items' terms are numbered, and scores come from dense matrix products: a tile of item weights
(items by terms) times a tile of document impacts (terms by documents).  The products run in float64
and are exact, because no partial sum of a tile reaches 2^53.  Each tile then leaves only the
documents that can still be among an item's best, ties included.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Byte table: ASCII letters to lower case, other ASCII except digits to blanks, the rest unchanged.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: Long texts are cut into terms in parts of about so many bytes, which bounds the memory they take.
PART_BYTES = 1 << 20

#: Items answered by one pass over the documents: as many as have this many terms together.  Their
#: terms are sent to every task, some 50 bytes each.
PASS_TERMS = 1 << 19
#: Sizes of the tiles.  A weight is below 2^16 and an impact below 2^20 (see below), so a tile's sums
#: stay below 2^(16 + 20 + 12) = 2^48.
TILE_ITEMS, TILE_TERMS, TILE_DOCUMENTS = 512, 4096, 512

#: A term's impact is SCALE * tf div (SATURATION * tf + 8 * m); m is 100 for a document of average
#: length, of which LENGTH_SHARE follows the length.
SCALE, SATURATION = 1_000_000_000, 1000
LENGTH_SHARE = 90


class TermNumbers(dict):
    """Numbers of the known terms; -1 for any other."""

    def __missing__(self, term: bytes) -> int:
        return -1


def term_numbers(text: bytes | None, known: TermNumbers) -> np.ndarray:
    """The number of every term of the text, in order and with repeats."""
    text, start, parts = (text or b"").translate(FOLD), 0, [np.empty(0, np.int32)]
    while start < len(text):
        end = text.find(b" ", start + PART_BYTES) + 1 or len(text)
        terms = text[start:end].split()
        parts.append(np.fromiter(map(known.__getitem__, terms), np.int32, len(terms)))
        start = end
    return np.concatenate(parts)


def count_terms(texts: pa.Array, known: TermNumbers) -> tuple[np.ndarray, ...]:
    """Number of terms of each text; then term, text and frequency for each known term of each text."""
    found = [term_numbers(text.as_py(), known) for text in texts]
    lengths = np.array([len(x) for x in found], np.int64)
    terms = np.concatenate(found).astype(np.int64)
    pairs = (terms * len(found) + np.repeat(np.arange(len(found)), lengths))[terms >= 0]
    pairs, frequency = np.unique(pairs, return_counts=True)
    return lengths, *np.divmod(pairs, len(found)), frequency


def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TILE_DOCUMENTS):
            yield batch.slice(start, TILE_DOCUMENTS)


def passes(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The items with their distinct terms, fetched in parts of about PASS_TERMS terms."""
    part, size = [], 0
    for item_id, text in items.select("item_id", F.col("text").cast("binary")).distinct().toLocalIterator():
        terms = sorted(set(bytes(text or b"").translate(FOLD).split()))
        part.append((item_id, terms))
        size += len(terms)
        if size >= PASS_TERMS:
            yield part
            part, size = [], 0
    if part:
        yield part


def collection_statistics(texts: DataFrame, known) -> tuple[int, int, dict[int, int]]:
    """Documents with any term, terms in all of them, and how many documents hold each known term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = terms = 0
        holding = np.zeros(len(known.value), np.int64)
        for tile in tiles(batches):
            lengths, term, _, _ = count_terms(tile.column(0), known.value)
            documents += int((lengths > 0).sum())
            terms += int(lengths.sum())
            holding += np.bincount(term, minlength=len(holding))
        held = np.flatnonzero(holding)
        rows = [np.concatenate([[-2, -1], held]), np.concatenate([[documents, terms], holding[held]])]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in rows], ["term", "n"])

    counted = texts.mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
    sums = dict(map(tuple, counted.collect()))  # a row for each known term at most
    return sums.pop(-2, 0), sums.pop(-1, 0), sums


def item_tiles(item_terms: list[np.ndarray]) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
    """Groups of items (first, end), each with the vocabulary tiles of just the terms that it uses:
    the terms, and row and column of every weight."""
    for first in range(0, len(item_terms), TILE_ITEMS):
        group = item_terms[first : first + TILE_ITEMS]
        rows = np.repeat(np.arange(len(group)), [len(x) for x in group])
        vocabulary, columns = np.unique(np.concatenate(group), return_inverse=True)
        cut = []
        for start in range(0, len(vocabulary), TILE_TERMS):
            inside = (columns >= start) & (columns < start + TILE_TERMS)
            cut.append((vocabulary[start : start + TILE_TERMS], rows[inside], columns[inside] - start))
        yield first, first + len(group), cut


class Best:
    """The k best documents of each item so far; equal scores rank by id, rows without an id last."""

    def __init__(self, items: int, k: int) -> None:
        self.k = k
        self.rows = [np.empty(0, t) for t in (np.int64, np.int64, bool, np.int64)]  # item, score, no id, id
        self.least = np.ones((items, 1), np.int64)

    def add(self, scores: np.ndarray, nameless: np.ndarray, ids: np.ndarray) -> None:
        """Take in a tile of scores (items by documents)."""
        item, doc = np.nonzero(scores >= self.least)  # ties stay until ids decide
        new = (item, scores[item, doc], nameless[doc], ids[doc])
        item, score, no_id, doc_id = (np.concatenate(x) for x in zip(self.rows, new))
        order = np.lexsort((doc_id, no_id, -score, item))
        starts = np.searchsorted(item[order], np.arange(len(scores) + 1))
        kept = order[np.arange(len(order)) - starts[item[order]] < self.k]
        self.rows = [x[kept] for x in (item, score, no_id, doc_id)]
        full = np.flatnonzero(np.diff(starts) >= self.k)
        self.least[full, 0] = score[order[starts[full] + self.k - 1]]


def best_documents(docs: DataFrame, items: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """(item, item_id, doc_id, score): each partition's k best documents for every item."""
    sc = docs.sparkSession.sparkContext
    numbers = TermNumbers((term, n) for n, term in enumerate(sorted({t for _, terms in items for t in terms})))
    known = sc.broadcast(numbers)
    n_docs, n_terms, holding = collection_statistics(docs.select("text"), known)
    weights = np.zeros(len(numbers))
    for term, df in holding.items():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    shared = sc.broadcast((weights, [np.array([numbers[t] for t in terms], np.int64) for _, terms in items], [i for i, _ in items]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, item_terms, item_ids = shared.value
        groups = [(first, Best(end - first, k), cut) for first, end, cut in item_tiles(item_terms)]
        for tile in tiles(batches):
            lengths, term, doc, frequency = count_terms(tile.column(0), known.value)
            measures = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * n_docs // max(n_terms, 1) for n in lengths.tolist()], np.int64)
            impact = SCALE * frequency // (SATURATION * frequency + 8 * measures[doc])
            ids = tile.column(1)
            nameless, ids = np.array(ids.is_null()), np.array(ids.fill_null(0))
            for _, best, cut in groups:
                scores = np.zeros((len(best.least), tile.num_rows), np.int64)
                for vocabulary, row, column in cut:
                    place = np.full(len(weights), -1)
                    place[vocabulary] = np.arange(len(vocabulary))
                    used = place[term] >= 0
                    impacts = np.zeros((len(vocabulary), tile.num_rows))
                    impacts[place[term[used]], doc[used]] = impact[used]
                    item_weights = np.zeros((len(scores), len(vocabulary)))
                    item_weights[row, column] = weights[vocabulary[column]]
                    scores += (item_weights @ impacts).astype(np.int64)
                best.add(scores, nameless, ids)
        for first, best, _ in groups:
            item, score, no_id, doc_id = best.rows
            ids = pa.array([item_ids[first + i] for i in item], pa.int64())
            columns = [pa.array(first + item), ids, pa.array(doc_id, mask=no_id), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["item", "item_id", "doc_id", "score"])

    return docs.select("text", "doc_id").mapInArrow(search, "item bigint, item_id bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents for every item, scores above 0 only.

    ``docs`` needs doc_id and text, ``items`` item_id and text (ids are bigint); other columns are
    ignored.  The documents are read twice for each pass of items, and only k rows per item and task
    are shuffled.  Null and empty texts match nothing and do not count as documents; a repeated
    document ranks once for every time it occurs; rows of ``items`` that are equal in both columns
    are answered once.  Documents without an id rank after others of the same score.
    """
    docs = docs.select(F.col("text").cast("binary").alias("text"), F.col("doc_id").cast("bigint").alias("doc_id"))
    found = [best_documents(docs, part, k).withColumn("part", F.lit(n)) for n, part in enumerate(passes(items))]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    by_score = Window.partitionBy("part", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(by_score))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
