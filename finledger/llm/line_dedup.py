"""Removing lines that an earlier document already has, word for word or nearly so.

Lines are alike when the sets of their character shingles have a Jaccard similarity of at least
``SIMILARITY``.  MinHash signatures in bands bring likely pairs together (a pair at the limit meets
with a probability of 99.9 %), the exact similarity decides, and of each connected component of
alike lines the first one stays.

All lines that share a band are compared, in small buckets pair by pair.  Lines of crowded buckets,
such as those filled in from one template, are first compared with two others of their bucket.  Those
not yet connected are then compared where they share one of their rarest shingles: two alike lines
always do.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finledger.llm.components import connected_components
from finledger.llm.text_map import SLICE_ROWS
from finledger.workspace import materialize

SIMILARITY = 0.8
SHINGLE = 7
BANDS, ROWS = 13, 4
SPACE = " \t\n\x0b\x0c\r"
SPARK_HASH_SEED = 42
#: Buckets of more lines than this are not compared pair by pair.
CROWDED = 8
#: Lines with a rare shingle in common are compared in blocks of about this many.
BLOCK = 1000
#: Lines of a block that are compared with the others in one go.
COMPARED_ROWS = 64
#: Shingles hashed in one go for signatures: few enough to stay in a core's cache.
HASHED_SHINGLES = 1 << 15
#: Bits of a line's sketch.
SKETCH_BITS = 1024
#: Shingles are counted by this many leading bits of their hash; the counts only order them.
COUNTED_BITS = 20

LINK = np.dtype([("key", "<u4"), ("line", "<i8")])
FACTORS = np.random.default_rng(7).integers(1, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
KEY = ["id", "text_hash"]
BLOCK_KEY = ["lines", "n", "one", "two"]


def shingle_hashes(lines: list[str], factor: np.unsignedinteger) -> tuple[np.ndarray, np.ndarray]:
    """Polynomial hashes of the shingles of all lines, one line after the other, and their number in each."""
    points = np.frombuffer("\n".join([x.ljust(SHINGLE, "\0") for x in lines]).encode("utf-32-le", "replace"), np.uint32)
    sizes = np.fromiter((max(len(x), SHINGLE) for x in lines), np.int64, len(lines))
    hashes = np.zeros(len(points) - SHINGLE + 1, factor.dtype)
    for k in range(SHINGLE):
        hashes = hashes * factor + points[k : k + len(hashes)]
    inside = np.ones(len(hashes), bool)  # not over the end of a line
    ends = np.cumsum(sizes + 1)[:-1]
    for k in range(SHINGLE):
        inside[ends - 1 - k] = False
    return hashes[inside], sizes - SHINGLE + 1


def band_keys(lines: list[str]) -> np.ndarray:
    """Keys of the bands of each line's MinHash signature: lines by bands."""
    hashes, counts = shingle_hashes(lines, np.uint32(0x01000193))
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x85EBCA6B)
    ends = np.cumsum(counts)
    least = np.empty((BANDS * ROWS, len(lines)), np.uint32)
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1], HASHED_SHINGLES), "right")).tolist()
    for a, b in zip(cuts, [*cuts[1:], len(lines)]):
        begin = ends[a] - counts[a]
        some, starts = hashes[begin : ends[b - 1]], ends[a:b] - counts[a:b] - begin
        mixed, high = np.empty_like(some), np.empty_like(some)
        for row, factor in enumerate(FACTORS):
            np.multiply(some, factor, out=mixed)
            np.right_shift(mixed, np.uint32(16), out=high)
            np.bitwise_xor(mixed, high, out=mixed)
            least[row, a:b] = np.minimum.reduceat(mixed, starts)
    keys = np.empty((len(lines), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(lines), band + 1, np.uint64)
        for row in least[band * ROWS : (band + 1) * ROWS]:
            key = (key ^ row) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        keys[:, band] = key
    return keys


def banded_lines(docs: DataFrame, parts: int) -> DataFrame:
    """Packed (band key, line) entries of batches of texts, dealt into ``parts`` by key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                texts = batch.column(0).slice(at, SLICE_ROWS).to_pylist()
                lines = list(dict.fromkeys(x for t in texts if t for x in t.split("\n") if x.strip(SPACE)))
                if not lines:
                    continue
                keys = band_keys(lines)
                links = np.zeros(keys.size, LINK)
                names = np.fromiter((xxhash.xxh64_intdigest(x.encode(), SPARK_HASH_SEED) for x in lines), np.uint64, len(lines))
                links["key"], links["line"] = (keys >> np.uint64(32)).ravel(), np.repeat(names.view(np.int64), BANDS)
                part = (keys & np.uint64(0x7FFFFFFF)).ravel().astype(np.int64) % parts
                order = np.argsort(part, kind="stable")
                links, part = links[order], part[order]
                cuts = np.searchsorted(part, np.arange(parts + 1))
                packed = [links[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), pa.array(packed, pa.binary())], ["part", "links"])

    return docs.select("text").mapInArrow(run, "part int, links binary").where(F.octet_length("links") > 0)


def candidate_pairs(group: pa.Table) -> pa.Table:
    """All pairs of lines in the same small bucket; in a crowded one each with the first and a neighbour.

    Lines of crowded buckets are also paired with themselves, which marks them.
    """
    links = np.frombuffer(b"".join(group["links"].to_pylist()), LINK)
    links = links[np.argsort(links["key"].astype(np.uint64) << np.uint64(32) | links["line"].view(np.uint64) >> np.uint64(32))]
    links = links[np.concatenate([[True], links[1:] != links[:-1]])]
    sizes = np.unique(links["key"], return_counts=True)[1]
    crowded = np.repeat(sizes > CROWDED, sizes)
    many, links = links[crowded], links[~crowded]
    sizes = sizes[sizes > CROWDED]
    first = np.repeat(many["line"][np.cumsum(sizes) - sizes], sizes)
    # The order depends on the key, so lines that share several bands have different neighbours in each.
    mixed = many["line"].astype(np.uint64) * (many["key"].astype(np.uint64) * np.uint64(2) + np.uint64(1))
    mixed = many[np.lexsort((mixed, many["key"]))]
    same = mixed["key"][1:] == mixed["key"][:-1]
    a, b = mixed["line"][1:][same], mixed["line"][:-1][same]
    pairs = [np.stack(x, axis=1) for x in ((many["line"], many["line"]), (many["line"], first), (np.maximum(a, b), np.minimum(a, b)))]
    for k in range(1, CROWDED):
        same = links["key"][k:] == links["key"][:-k]
        pairs.append(np.stack([links["line"][k:][same], links["line"][:-k][same]], axis=1))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def long_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = shingle_hashes(lines, np.uint64(0x9E3779B97F4A7C15))
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(0xD6E8FEB86659FD93), counts


def shingle_sets(lines: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each line as sorted hashes of 48 bits, for up to 65536 lines at a time."""
    hashes, counts = long_hashes(lines)
    bits = np.uint64(48)
    packed = np.sort(np.repeat(np.arange(len(lines), dtype=np.uint64), counts) << bits | hashes >> (np.uint64(64) - bits))
    packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])]
    cuts = np.searchsorted(packed, np.arange(1, len(lines), dtype=np.uint64) << bits)
    return np.split(packed & ((np.uint64(1) << bits) - np.uint64(1)), cuts)


def shingle_counts(lines: DataFrame) -> np.ndarray:
    """How often shingles occur in ``lines`` (line, written), by the leading bits of their hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in batches:
            if batch.num_rows:
                hashes = long_hashes(batch.column(0).to_pylist())[0] >> np.uint64(64 - COUNTED_BITS)
                counts += np.bincount(hashes.astype(np.int64), minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["at", "n"])

    found = lines.select("written").mapInArrow(run, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    counts[found["at"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest_shingles(lines: DataFrame, counts: np.ndarray) -> DataFrame:
    """(shingle, line, component, shorter): the rarest shingles of each line, enough to meet every alike line.

    Two alike lines share one of these.  For the shorter line of a pair it is among the fewer ones
    marked ``shorter``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes, sizes = long_hashes(batch.column(1).to_pylist())
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((hashes, counts[(hashes >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)], owner))
            hashes, owner = hashes[order], owner[order]
            new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])
            hashes, owner = hashes[new], owner[new]
            sizes = np.bincount(owner, minlength=len(sizes))
            place = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
            # An alike line has at least this share of the line's shingles, and more if it is not shorter.
            rare = place <= ((1 - SIMILARITY) * sizes + 1e-6)[owner]
            shorter = place <= ((1 - SIMILARITY) / (1 + SIMILARITY) * sizes + 1e-6)[owner]
            names, components = batch.column(0).to_numpy()[owner], batch.column(2).to_numpy()[owner]
            columns = [pa.array(x[rare]) for x in (hashes.view(np.int64), names, components, shorter)]
            yield pa.RecordBatch.from_arrays(columns, ["shingle", "line", "component", "shorter"])

    return lines.select("line", "written", "component").mapInArrow(run, "shingle bigint, line bigint, component bigint, shorter boolean")


def with_sketches(lines: DataFrame) -> DataFrame:
    """``lines`` (line, written, component) with the number of shingles and a sketch: bits made of them.

    Two lines differ in at least as many shingles as bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1).to_pylist()) if batch.num_rows else []
            bits = [np.packbits(np.bincount((x & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes() for x in sets]
            columns = [*batch.columns, pa.array([len(x) for x in sets], pa.int64()), pa.array(bits, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["line", "written", "component", "size", "bits"])

    columns = "line bigint, written string, component bigint, size bigint, bits binary"
    return lines.select("line", "written", "component").mapInArrow(run, columns)


def near_in_blocks(blocks: pa.Table) -> np.ndarray:
    """Which lines may, by their sketches, be alike to one of another component in the same block.

    The rows of a block (lines, n, one, two) follow each other.
    """
    keys = np.stack([blocks[c].to_numpy() for c in BLOCK_KEY])
    group, shorter, sizes = (blocks[c].to_numpy() for c in ("component", "shorter", "size"))
    bits = np.frombuffer(b"".join(blocks["bits"].to_pylist()), np.uint64).reshape(len(sizes), -1)
    block = np.cumsum(np.concatenate([[False], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
    near, i, step = np.zeros(len(sizes), bool), np.arange(len(sizes)), 1
    while len(i := i[: np.searchsorted(i, len(sizes) - step)]):
        i = i[block[i] == block[i + step]]
        k = i + step
        flagged = shorter[i] & (sizes[i] <= sizes[k]) | shorter[k] & (sizes[k] <= sizes[i])
        close = np.minimum(sizes[i], sizes[k]) >= SIMILARITY * np.maximum(sizes[i], sizes[k]) - 1e-6
        a = i[flagged & close & (group[i] != group[k])]
        differ = np.bitwise_count(bits[a] ^ bits[a + step]).sum(axis=1, dtype=np.int64)
        a = a[differ <= (1 - SIMILARITY) / (1 + SIMILARITY) * (sizes[a] + sizes[a + step]) + 1e-6]
        near[a] = near[a + step] = True
        step += 1
    return near


def near_lines(met: DataFrame) -> DataFrame:
    """The rows of ``met``, sorted by block, that ``near_in_blocks`` finds, without their sketches."""
    columns = [*BLOCK_KEY, "line", "shorter"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                last = [batch.column(c)[-1] for c in BLOCK_KEY] if batch.num_rows else None
                if last is None or last == [held[0].column(c)[0] for c in BLOCK_KEY]:
                    continue  # one block so far
            if not held:
                break
            table, whole = pa.Table.from_batches(held), None
            if batch is not None:  # the last block may go on in the next batch
                same = np.logical_and.reduce([table[c].to_numpy() == x.as_py() for c, x in zip(BLOCK_KEY, last)])
                whole = int(np.argmax(same))
                held = table.slice(whole).to_batches()
            table = table.slice(0, whole)
            if table.num_rows:
                yield from table.select(columns).filter(pa.array(near_in_blocks(table))).to_batches()

    return met.mapInArrow(run, "lines bigint, n bigint, one bigint, two bigint, line bigint, shorter boolean")


def links_in_block(block: list[tuple[int, int, bool, str, int, bytes]]) -> Iterator[tuple[int, int]]:
    """Pairs that connect the alike lines of different components.

    The block holds (line, component, shorter, written, size, bits) of each line.
    """
    block = sorted(block, key=lambda x: x[4])
    names, place = [x[0] for x in block], np.arange(len(block))
    shorter, sizes = np.array([x[2] for x in block]), np.array([x[4] for x in block])
    bits = np.frombuffer(b"".join([x[5] for x in block]), np.uint64).reshape(len(block), -1)
    group = np.array([x[1] for x in block])
    for start in range(0, len(block), COMPARED_ROWS):
        rows, end = slice(start, start + COMPARED_ROWS), start + COMPARED_ROWS
        near = shorter[:end] & (group[:end] != group[rows, None]) & (place[:end] < place[rows, None])
        i, k = np.nonzero(near & (sizes[:end] >= SIMILARITY * sizes[rows, None] - 1e-6))
        i += start
        differ = np.bitwise_count(bits[i] ^ bits[k]).sum(axis=1, dtype=np.int64)
        near = differ <= (1 - SIMILARITY) / (1 + SIMILARITY) * (sizes[i] + sizes[k]) + 1e-6
        if not near.any():
            continue
        compared = np.unique([i[near], k[near]]).tolist()
        sets = dict(zip(compared, shingle_sets([block[x][3] for x in compared])))
        for one, other in zip(i[near].tolist(), k[near].tolist()):
            if group[one] != group[other] and similar(sets[one], sets[other]):
                group[group == group[other]] = group[one]
                yield names[other], names[one]


def crowded_links(lines: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect the alike lines of different components in ``lines``, which have sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        links = (x for _, block in groupby(rows, lambda row: row[:4]) for x in links_in_block([row[4:] for row in block]))
        while some := list(islice(links, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*some)], ["a", "b"])

    rare = materialize(rarest_shingles(lines, shingle_counts(lines)), "rare_shingles")
    shared = rare.groupBy("shingle").agg(
        F.count("*").alias("n"),
        F.bit_xor("line").alias("lines"),
        (F.max("shorter") & (F.min("component") < F.max("component"))).alias("open"),
    )
    # Shingles that the same lines have, such as those around one difference, need one comparison.
    met = rare.join(shared.where("open"), "shingle").groupBy("lines", "n", "line").agg(F.max("shorter").alias("shorter"))
    # Every two blocks of a group meet once.
    met = met.withColumn("blocks", F.ceil(F.col("n") / BLOCK)).withColumn("own", F.expr("pmod(line, blocks)"))
    other = F.explode(F.expr("if(blocks = 1, array(0L), array_remove(sequence(0L, blocks - 1), own))"))
    met = met.withColumn("other", other).join(lines.select("line", "component", "size", "bits"), "line")
    met = met.select("lines", "n", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "line", "component", "shorter", "size", "bits")
    # Sketches rule out nearly all lines, so few texts travel.
    near = materialize(near_lines(met.repartition(*BLOCK_KEY).sortWithinPartitions(*BLOCK_KEY)), "near_lines")
    near = near.join(lines, "line").select(*BLOCK_KEY, "line", "component", "shorter", "written", "size", "bits")
    return near.repartition(*BLOCK_KEY).sortWithinPartitions(*BLOCK_KEY).mapInArrow(run, "a bigint, b bigint")


def line_places(docs: DataFrame) -> DataFrame:
    """(line, id, text_hash, number) of every line with a visible character."""
    lines = docs.select(*KEY, F.posexplode(F.split("text", "\n", -1)).alias("number", "written"))
    return lines.where(F.trim("written", F.lit(SPACE)) != "").select(F.xxhash64("written").alias("line"), *KEY, "number")


def written_lines(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(line, written) for the lines at the given places, one for each line."""
    wanted = places.groupBy(KEY).agg(F.collect_list("number").alias("numbers"))
    lines = F.filter(F.split("text", "\n", -1), lambda _, i: F.array_contains("numbers", i))
    written = docs.join(wanted, KEY).select(F.explode(lines).alias("written")).distinct()
    return written.select(F.xxhash64("written").alias("line"), "written")


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sets of shingles, given as sorted hashes, reach the similarity."""
    if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
        return False
    both = np.sort(np.concatenate([x, y]))
    common = np.count_nonzero(both[1:] == both[:-1])
    return common >= SIMILARITY * (len(both) - common)


def alike(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                one, two = part.column(2).to_pylist(), part.column(3).to_pylist()
                texts = list(dict.fromkeys(one + two))
                sets = dict(zip(texts, shingle_sets(texts)))
                keep = [similar(sets[x], sets[y]) for x, y in zip(one, two)]
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "one", "two").mapInArrow(run, "a bigint, b bigint")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(id, text_hash, numbers): the lines to be removed from each document that has any."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = materialize(line_places(docs), "line_places")
    pairs = materialize(banded_lines(docs, parts).groupBy("part").applyInArrow(candidate_pairs, "a bigint, b bigint").distinct(), "line_pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    first_place = F.min(F.struct(*KEY, "number"))
    at = places.join(needed, "line").groupBy("line").agg(first_place.alias("at")).select("at.*")
    written = materialize(written_lines(docs, at), "compared_lines")
    texts = pairs.where("a <> b").join(written.withColumnsRenamed({"line": "a", "written": "one"}), "a").join(
        written.withColumnsRenamed({"line": "b", "written": "two"}), "b"
    )
    groups = connected_components(alike(texts))
    crowded = written.join(pairs.where("a = b").select(F.col("a").alias("line")), "line")
    crowded = crowded.join(groups.withColumnRenamed("node", "line"), "line", "left").withColumn("component", F.coalesce("component", "line"))
    more = crowded_links(materialize(with_sketches(crowded), "crowded_lines"))
    groups = connected_components(groups.toDF("a", "b").unionByName(more))
    named = places.join(groups, F.col("node") == F.col("line"), "left").withColumn("component", F.coalesce("component", "line"))
    first = named.groupBy("component").agg(first_place.alias("first"), F.count("*").alias("n")).where("n > 1")
    here = F.struct(*KEY, "number")
    return named.join(first, "component").where(here != F.col("first")).groupBy(KEY).agg(F.collect_set("number").alias("numbers"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, with ``n_lines`` and ``n_lines_removed``.

    Earlier means a smaller doc_id (null counts as the smallest) or further up in the same document.
    Lines of white space stay.  Null texts stay null; rows that agree in doc_id and text count as one
    document and are all treated like it; an empty table stays empty.  Input columns with the names
    of new ones are replaced, other columns pass through.
    """
    docs = docs.drop("id", "text_hash", "lines", "numbers", "n_lines", "n_lines_removed")
    keyed = docs.withColumn("id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63)))).withColumn("text_hash", F.xxhash64("text"))
    gone = repeated_lines(keyed.select(*KEY, "text"))
    numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(numbers, "numbers"), lambda i: F.get(F.col("lines"), i))
    visible = F.size(F.filter("lines", lambda line: F.trim(line, F.lit(SPACE)) != ""))
    return (
        keyed.join(gone, KEY, "left")
        .withColumn("lines", F.split("text", "\n", -1))
        .withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(visible))
        .withColumn("n_lines_removed", F.coalesce(F.size("numbers"), F.lit(0)))
        .withColumn("text", F.when(F.col("numbers").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .drop(*KEY, "numbers", "lines")
    )
