"""The most similar profiles of every one among many, without comparing all pairs.

Profiles are sparse vectors.  A few of them, drawn by a hash, serve as centres of cells.  Each profile
lies in the cell of its nearest centre and is compared with the cells of its ``PROBES`` nearest ones, so
the work grows with the number of profiles.  Up to ``PROBES * CELL`` profiles that covers all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Profiles in a cell on average, and cells searched for each profile.
CELL, PROBES = 1000, 8
#: Profiles of a crowded cell are compared in blocks of about this many.
BLOCK = 4000


def matrix(keys: list, values: list, places: dict[int, int]) -> np.ndarray:
    """Unit vectors as rows; ``places`` says which column each key has, others are left out."""
    rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    columns = np.array([places.get(k, -1) for ks in keys for k in ks], np.int64)
    flat = np.array([v for vs in values for v in vs], np.float64)
    out = np.zeros((len(keys), len(places)))
    known = columns >= 0
    out[rows[known], columns[known]] = flat[known]
    return out


def unit_vectors(totals: DataFrame, name: str, key: str, value: str) -> DataFrame:
    """(name, keys, values): each profile scaled to length 1; profiles of only zeros are left out.

    ``totals`` has one row for each name and key.
    """
    length = F.sqrt(F.aggregate("values", F.lit(0.0), lambda a, x: a + x * x))
    pairs = F.sort_array(F.collect_list(F.struct(F.xxhash64(key).alias("k"), F.col(value).cast("double").alias("v"))))
    profiles = totals.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("name")).agg(pairs.alias("p")).select("name", F.col("p.k").alias("keys"), F.col("p.v").alias("values"))
    scaled = profiles.withColumn("length", length).where("length > 0")
    return scaled.select("name", "keys", F.transform("values", lambda v: v / F.col("length")).alias("values"))


def in_cells(profiles: DataFrame, cell: int, probes: int) -> DataFrame:
    """Every profile once for each cell that it searches (column ``cell``); ``home`` marks the one it lies in."""
    centres = profiles.orderBy(F.xxhash64("name"), "name").limit(max(1, -(-profiles.count() // cell))).collect()
    places = {k: i for i, k in enumerate(sorted({k for c in centres for k in c["keys"]}))}
    shared = profiles.sparkSession.sparkContext.broadcast((places, matrix([c["keys"] for c in centres], [c["values"] for c in centres], places)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, centres = shared.value
        searched = min(probes, len(centres))
        for batch in batches:
            if batch.num_rows:
                likeness = matrix(batch.column(1).to_pylist(), batch.column(2).to_pylist(), places) @ centres.T
                cells = np.argsort(-likeness, axis=1, kind="stable")[:, :searched]
                rows = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), searched)))
                home = np.tile(np.arange(searched) == 0, batch.num_rows)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cells.ravel()), pa.array(home)], ["name", "keys", "values", "cell", "home"])

    return profiles.mapInArrow(assign, "name string, keys array<bigint>, values array<double>, cell bigint, home boolean")


def most_similar(profiles: DataFrame, k: int = 5, cell: int = CELL, probes: int = PROBES) -> DataFrame:
    """(name, peer, position, similarity): the ``k`` most similar other profiles by cosine.

    ``profiles`` come from ``unit_vectors`` and should be written or cached, as they are used three
    times.  Every similarity is exact; beyond ``probes * cell`` profiles a few peers may be missed.
    Equal similarities rank by name.
    """
    cells = in_cells(profiles, cell, probes)
    blocks = lambda n: F.greatest(F.lit(1), F.ceil(n / BLOCK))
    sizes = cells.groupBy("cell").agg(blocks(F.count_if("home")).alias("members"), blocks(F.count("*")).alias("searches"))
    own = lambda n: F.pmod(F.xxhash64("name"), F.col(n))
    every = lambda n: F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)
    sized = cells.join(F.broadcast(sizes), "cell")  # one row for each centre
    # Each block of searching profiles meets each block of the cell's own.
    searching = sized.select("cell", F.explode(every("members")).alias("m"), own("searches").alias("s"), "name", "keys", "values", F.lit(False).alias("member"))
    members = sized.where("home").select("cell", own("members").alias("m"), F.explode(every("searches")).alias("s"), "name", "keys", "values", F.lit(True).alias("member"))

    def compare(group: pa.Table) -> pa.Table:
        member = np.array(group["member"])
        keys, values, names = (group[c].to_pylist() for c in ("keys", "values", "name"))
        places = {key: i for i, key in enumerate(sorted({key for ks in keys for key in ks}))}
        vectors, names = matrix(keys, values, places), np.array(names, object)
        order = np.flatnonzero(member)[np.argsort(names[member], kind="stable")]
        one, other = [names[~member], names[order]]
        likeness = vectors[~member] @ vectors[order].T
        likeness[one[:, None] == other] = -np.inf
        best = np.argsort(-likeness, axis=1, kind="stable")[:, :k]
        found = np.take_along_axis(likeness, best, axis=1)
        kept = np.isfinite(found)
        return pa.table({"name": pa.array(np.repeat(one, best.shape[1])[kept.ravel()], pa.string()), "peer": pa.array(other[best][kept], pa.string()), "similarity": found[kept]})

    found = searching.unionByName(members).groupBy("cell", "m", "s").applyInArrow(compare, "name string, peer string, similarity double")
    ranked = found.withColumn("position", F.row_number().over(Window.partitionBy("name").orderBy(F.desc("similarity"), "peer")))
    return ranked.where(F.col("position") <= k).select("name", "peer", "position", "similarity")
