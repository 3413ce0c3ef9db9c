"""Runs of words that repeat periodically inside a text, and texts with such runs collapsed.

Generated pages and broken exports often say the same few words over and over.  A run is a longest
stretch of words in which words one period apart are equal, for at least three periods and 24 words.

Whether two places continue alike, and how far, is asked through a difference cover: of every 13
consecutive positions only four are sampled, chosen so that any two positions reach samples after
the same few steps.  Only sampled suffixes are sorted.  A question compares the words up to the
samples, then reads the minimum of neighbouring common prefixes from a sparse table.  For a period p
such questions are asked on a grid spaced in proportion to p, so their number grows as n log n.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

LEAST_WORDS = 24
LEAST_PERIODS = 3

#: Of every CYCLE positions those at COVER are sampled; every difference modulo CYCLE occurs among them.
CYCLE = 13
COVER = (0, 1, 3, 9)
IN_COVER = np.isin(np.arange(CYCLE), COVER)
#: Steps from two positions (by their remainders) to the next pair of samples.
STEPS = np.array([[next(d for d in range(CYCLE) if IN_COVER[(i + d) % CYCLE] and IN_COVER[(j + d) % CYCLE]) for j in range(CYCLE)] for i in range(CYCLE)])

#: Words of several texts that are searched together, and grid points looked at in one go.
BATCH_WORDS = 1 << 17
GRID_POINTS = 1 << 21

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


class CommonExtensions:
    """Answers, for a sequence of word numbers, how many words two positions have in common from there on."""

    def __init__(self, words: np.ndarray) -> None:
        self.size = n = len(words)
        self.words = np.concatenate([words, np.full(CYCLE, np.iinfo(words.dtype).min, words.dtype)])
        classes = [np.arange(c, n, CYCLE) for c in COVER]
        self.base = np.zeros(CYCLE, np.int64)
        self.base[list(COVER)] = np.cumsum([0, *map(len, classes[:-1])])
        samples = np.concatenate(classes)
        # Sort by the next CYCLE words, then by twice as many in each round, until all differ.
        order = np.lexsort([self.words[samples + k] for k in reversed(range(CYCLE))])
        differs = np.zeros(len(samples), bool)
        for k in range(CYCLE):
            column = self.words[samples[order] + k]
            differs[1:] |= column[1:] != column[:-1]
        rank = np.empty(len(samples), np.int64)
        rank[order] = np.cumsum(differs)
        ranks, ahead = [rank], 1
        while len(order) and rank[order[-1]] < len(order) - 1:
            inside = np.flatnonzero(samples + ahead * CYCLE < n)
            key = rank * (len(samples) + 1)
            key[inside] += rank[inside + ahead] + 1
            order = np.argsort(key, kind="stable")
            rank = np.empty_like(key)
            rank[order] = np.cumsum(np.concatenate([[False], np.diff(key[order]) != 0]))
            ranks.append(rank)
            ahead *= 2
        self.rank = rank
        self.minima = [self.neighbours_in_common(samples, order, ranks)]
        while 2 << len(self.minima) - 1 <= len(order):
            last, width = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-width], last[width:]))

    def neighbours_in_common(self, samples: np.ndarray, order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Words that each sampled suffix shares with the one sorted before it (0 for the first)."""
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(order), np.int64)
        for level in reversed(range(len(ranks))):
            inside = np.flatnonzero((np.maximum(samples[order[:-1]], samples[order[1:]]) + shared[1:]) < self.size)
            equal = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
            shared[equal + 1] += CYCLE << level
            a[equal] += 1 << level
            b[equal] += 1 << level
        left, right = samples[order[:-1]] + shared[1:], samples[order[1:]] + shared[1:]
        shared[1:] += self.compare(left, right, np.full(len(left), CYCLE))
        return shared

    def compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from i and j on, compared one by one up to ``most`` (CYCLE at most)."""
        equal = np.zeros(len(i), np.int64)
        open_ = np.flatnonzero((most > 0) & (np.maximum(i, j) < self.size))
        for k in range(CYCLE):
            open_ = open_[self.words[i[open_] + k] == self.words[j[open_] + k]]
            equal[open_] += 1
            open_ = open_[(most[open_] > k + 1) & (np.maximum(i[open_], j[open_]) + k + 1 < self.size)]
            if not len(open_):
                break
        return equal

    def extent(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Words in common from positions i and j on (i and j differ everywhere)."""
        steps = STEPS[i % CYCLE, j % CYCLE]
        found = self.compare(i, j, steps)
        on = np.flatnonzero((found == steps) & (np.maximum(i, j) + steps < self.size))
        a, b = ((x[on] + steps[on]) for x in (i, j))
        a, b = (self.rank[self.base[x % CYCLE] + x // CYCLE] for x in (a, b))
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[on[at]] += np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        return found


def grids(n: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(position, period) of all questions for n words, in parts of bounded size.

    A run matches itself one period on for at least ``need`` words, so half as wide a grid has a
    point from which half of them are still to come.
    """
    period = 1
    while period <= longest:
        periods, points = [], 0
        while period <= longest and (points < GRID_POINTS or not periods):
            periods.append(period)
            points += n // half_need(period) + 1
            period += 1
        periods = np.array(periods)
        spacing = half_need(periods)
        sizes = np.maximum(0, -(-(n - periods) // spacing))
        of = np.repeat(np.arange(len(periods)), sizes)
        step = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        yield step * spacing[of], periods[of]


def half_need(period):
    return np.maximum((LEAST_PERIODS - 1) * period, LEAST_WORDS - period) // 2


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs with a period of at most ``longest``, as rows (start, length, period) in order.

    ``words`` are numbers; equal words have equal ones.  Several texts may follow each other if a
    number that occurs nowhere else ends each.
    """
    n, found, extensions = len(words), [], None
    for at, period in grids(n, longest):
        alike = np.flatnonzero(words[at] == words[at + period])
        at, period = at[alike], period[alike]
        for k in range(1, LEAST_WORDS // LEAST_PERIODS):  # a run goes on for so many at least; most stop before
            alike = np.flatnonzero(words[np.minimum(at + k, n - 1)] == words[np.minimum(at + period + k, n - 1)])
            at, period = at[alike], period[alike]
        if not len(at):
            continue
        extensions = extensions or CommonExtensions(words)
        end = at + extensions.extent(at, at + period)
        far = end - at >= half_need(period)
        # One question of each stretch is enough to find where it begins.
        ends, first = np.unique(np.stack([period[far], end[far]]), axis=1, return_index=True)
        period, end, low, high = ends[0], ends[1], np.zeros(len(first), np.int64), at[far][first]
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            whole = middle + extensions.extent(middle, middle + period[open_]) >= end[open_]
            high[open_[whole]] = middle[whole]
            low[open_[~whole]] = middle[~whole] + 1
        length = end + period - low
        enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([low, length, period], axis=1)[enough])
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    # A stretch also repeats at multiples of its period; the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.concatenate([[False], (np.diff(runs[:, :2], axis=0) == 0).all(axis=1)])[: len(runs)]
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as its words; all texts are searched together."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    sizes = np.array([len(words) for words in texts])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    every = np.empty(starts[-1], np.int64)
    for k, words in enumerate(texts):
        every[starts[k] : starts[k] + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        every[starts[k] + len(words)] = -1 - k
    runs = find_runs(every, int(sizes.max(initial=0)) // LEAST_PERIODS)
    cuts = np.searchsorted(runs[:, 0], starts)
    return [runs[a:b] - [start, 0, 0] for a, b, start in zip(cuts[:-1], cuts[1:], starts[:-1])]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, with only the first period of every run left."""
    if len(runs):
        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` (start, length and period in words, by start) and ``collapsed``.

    ``collapsed`` holds the text's words joined by blanks, keeping the first period of each run.
    Words are separated by ASCII white space.  Null, empty and blank texts have no runs and an empty
    collapsed text.  Every row comes back, repeated ones with equal results; columns of these two
    names are replaced.  A text is searched whole, in one task, with memory in proportion to it.
    """
    kept = docs.drop("runs", "collapsed")
    schema = T.StructType([*kept.schema, T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    text_at = [c.lower() for c in kept.columns].index("text")
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))

    def search(texts: list[list[bytes]]) -> tuple[pa.Array, pa.Array]:
        runs = runs_of_texts(texts)
        listed = [[dict(zip(RUN.names, run)) for run in of_text.tolist()] for of_text in runs]
        return pa.array(listed, run_type), pa.array([collapse(*x) for x in zip(texts, runs)], pa.binary()).cast(pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, start, words, size = batch.column(text_at).cast(pa.large_binary()), 0, [], 0
            for k in range(batch.num_rows):
                words.append((texts[k].as_py() or b"").split())
                size += len(words[-1])
                if size >= BATCH_WORDS or k == batch.num_rows - 1:
                    part = batch.slice(start, k + 1 - start)
                    yield pa.RecordBatch.from_arrays([*part.columns, *search(words)], schema.names)
                    start, words, size = k + 1, [], 0

    return kept.mapInArrow(run, schema)
