"""Duplicate removal against brute-force versions on small made-up corpora."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash

from finledger.llm import bwt_merge, line_dedup, repeated_passages, simhash
from finledger.llm.components import connected_components
from tests.llm.corpora import SPACE, copied_texts, table


def shingles(line):
    return {line[i : i + 7] for i in range(max(1, len(line) - 6))}


def groups_of(n, linked):
    """Smallest member of each node's component, comparing all pairs."""
    root = list(range(n))
    for _ in range(n):
        new = [min([root[i], *(root[j] for j in range(n) if linked(i, j))]) for i in range(n)]
        if new == root:
            return root
        root = new
    return root


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    found = connected_components(spark.createDataFrame(chain + star, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in found} == dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 160), 100)


def plain_simhash(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    texts = [*copied_texts(), "", "two words"]
    prints = [plain_simhash(t) for t in texts]
    expected = groups_of(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    assert [found[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints
    assert [found[i]["component_id"] for i in range(len(texts))] == expected
    kept = simhash.keep_one_of_each(table(spark, texts)).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(expected))


def test_documents_without_an_id_are_told_apart(spark):
    texts = [(None, "An apple fell from the old tree by the river."), (None, "Nobody heard the train leave that evening."), (4, "Rain again, all week long, says the baker.")]
    rows = [*texts, texts[0], (9, texts[2][1]), (None, None), (None, "")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {tuple(r) for r in kept} - {(None, None), (None, "")} == set(texts) and len(kept) == 4


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 2)
    prints = [0, 1, 3, 7, 15 << 3, 1 << 63, 1 << 62 | 1 << 40 | 1 << 20, (1 << 50) - 1, (1 << 50) - 4]
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "fingerprint bigint")).collect()
    index = {p: i for i, (p,) in enumerate(signed)}
    linked = {frozenset((index[r["a"]], index[r["b"]])) for r in links}
    expected = groups_of(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    assert groups_of(len(prints), lambda i, j: frozenset((i, j)) in linked) == expected


def test_any_three_bits_are_missed_by_a_mask():
    masks = simhash.covering_masks(list(range(64)), 3)
    for a in range(64):
        for b in range(a, 64):
            for c in range(b, 64):
                assert any(not m & (1 << a | 1 << b | 1 << c) for m in masks)


def test_repeated_lines(spark):
    texts = copied_texts()
    places = [(i, k, x) for i, t in enumerate(texts) for k, x in enumerate(t.split("\n")) if x.strip(SPACE)]
    lines = sorted({x for *_, x in places})
    sets = [shingles(x) for x in lines]
    component = groups_of(len(lines), lambda i, j: len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))
    first = {}
    for i, k, x in places:
        first.setdefault(component[lines.index(x)], (i, k))
    expected = ["\n".join(x for k, x in enumerate(t.split("\n")) if not x.strip(SPACE) or (i, k) in first.values()) for i, t in enumerate(texts)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_alike_lines_of_one_template(spark, monkeypatch):
    """Lines just too different from each other, some with a near copy, fall into the same crowded buckets."""
    monkeypatch.setattr(line_dedup, "BLOCK", 100)
    pick = random.Random(3)
    template = "".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=111))
    lines = [f"{template[:50]}{''.join(map(chr, pick.choices(range(0x4E00, 0x9000), k=9)))}{template[50:]}" for _ in range(250)]
    for line in lines[:100]:
        k = pick.randrange(70, 100)
        lines.append(f"{line[:k]}#{line[k + 1 : k + 4]}#{line[k + 5 :]}")
    sets = [shingles(x) for x in lines]
    component = groups_of(len(lines), lambda i, j: len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))
    assert len(set(component)) == 250
    found = line_dedup.remove_repeated_lines(table(spark, lines)).where("n_lines_removed = 0").collect()
    assert sorted(r["doc_id"] for r in found) == sorted(set(component))


def test_blocks_that_span_batches_keep_their_near_lines(spark):
    pick = random.Random(5)
    lines, met = ["".join(pick.choices("abcdefgh ", k=60)) for _ in range(30)], []
    lines += [x[:59] + "#" for x in lines[:10]]
    rows = [(i, x, i) for i, x in enumerate(lines)]
    for r in line_dedup.with_sketches(spark.createDataFrame(rows, "line long, written string, component long")).collect():
        met += [(7, 40, 0, 0, r.line, r.component, True, r.size, r.bits), (8, 30, 0, 0, r.line, r.component, True, r.size, r.bits)]
    columns = "lines long, n long, one long, two long, line long, component long, shorter boolean, size long, bits binary"
    blocks = spark.createDataFrame(met, columns).coalesce(1).sortWithinPartitions("lines", "line")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = sorted((r.lines, r.line) for r in line_dedup.near_lines(blocks).collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == [(b, i) for b in (7, 8) for i in (*range(10), *range(30, 40))]


def test_repeated_passages(spark):
    texts = copied_texts(seed=6)
    seen, found = {}, {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        data = text.encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {b for k, s in enumerate(strings) if seen.get(s, i) < i for b in range(k, k + 50)}
        for s in strings:
            seen.setdefault(s, i)
        assert bytes(found[i]["kept"]) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert (found[i]["n_removed"], found[i]["n_spans"]) == (len(gone), sum(b - 1 not in gone for b in gone))


def test_only_pieces_alike_around_their_anchor_are_compared():
    rng = random.Random(8)

    def noise(n):  # made up for the test
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))

    def noticed(texts):
        """Documents with pieces that are repeated as a whole or left to be compared."""
        found = [repeated_passages.find_pieces(np.frombuffer(t.encode(), np.uint8))[0] for t in texts]
        keys = [np.array([[i], [0]], "<i8").tobytes() for i in range(len(texts))]
        group = pa.table({"documents": keys, "pieces": [p.tobytes() for p in found]})
        rows = repeated_passages.settle_pieces(group, 1)["found"].to_pylist()
        return {int(i) for b in rows for i in np.frombuffer(b, repeated_passages.FOUND)["id"]}

    phrase = noise(30)
    assert noticed([noise(200) + phrase + noise(200) for _ in range(50)]) == set()
    for _ in range(50):  # one string in common, wherever its anchor lies
        string = noise(50)
        assert 1 in noticed([noise(90) + string + noise(90) for _ in range(2)])


def test_merged_transforms_tell_equal_prefixes():
    strings = [b"banana", b"bandana", b"an", b"", b"ananas", b"banana"]
    for depth in (1, 3, 6):
        expected, at = defaultdict(set), 0
        for s in strings:
            for k in range(len(s) - depth + 1):
                expected[s[k : k + depth]].add(at + k)
            at += len(s) + 1
        for shard_bytes in (1, 8, 1000):
            found = defaultdict(set)
            for position, number in zip(*bwt_merge.shared_prefixes(strings, depth, shard_bytes)):
                found[number].add(position)
            assert sorted(map(sorted, found.values())) == sorted(sorted(x) for x in expected.values() if len(x) > 1)
