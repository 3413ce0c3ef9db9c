"""Merging Burrows-Wheeler transforms of string collections, in NumPy.

Each shard of strings has its transform: the byte before every suffix, in suffix order.  Shards are
merged by refining how their suffixes interleave.  If the interleaving is right for prefixes of
length k, dealing the suffixes out by the byte before them, in stable order, makes it right for
length k + 1.  No suffix is compared again.  Where neighbours stop agreeing is carried along, so
after d rounds the runs of equal d-byte prefixes are known.

A prefix that stands alone stays alone when it grows, and so does the longer one that begins a byte
earlier.  Such suffixes leave the interleaving, as do those that reach the start of their string.
"""

from __future__ import annotations

import numpy as np

#: Ends every string; this byte never occurs in UTF-8.
END = 0xFF


def ranks_of(keys: np.ndarray) -> np.ndarray:
    """The rank of each key; equal keys have equal ranks, which begin at 1."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.uint64)
    ranks[order] = np.cumsum(np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]]), dtype=np.uint64)
    return ranks


def shard_transform(strings: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(suffix positions in order, byte before each, place in the order of the suffix one byte longer).

    Every string is followed by ``END``, which also stands before each.  Suffixes are ranked by their
    first 8 bytes, then 16, 32 and so on up to ``depth`` at least; suffixes that are equal so far stand
    in the order of their strings.
    """
    text = np.frombuffer(bytes([END]).join([*strings, b""]), np.uint8)
    ends = np.flatnonzero(text == END)
    left = np.repeat(ends, np.diff(ends, prepend=-1)) + 1 - np.arange(len(text))  # bytes to the end, END included
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    word = np.zeros(len(text), np.uint64)
    for k in range(8):
        word = word << np.uint64(8) | np.where(left > k, padded[k : k + len(text)], 0).astype(np.uint64)
    ranks, known = ranks_of(word), 8
    while known < min(left.max(), depth):
        rest = np.zeros(len(text), np.uint64)
        rest[:-known] = np.where(left[:-known] > known, ranks[known:], 0)
        ranks = ranks_of(ranks << np.uint64(32) | rest)
        known *= 2
    order = np.argsort(ranks, kind="stable")
    place = np.empty(len(text), np.int64)
    place[order] = np.arange(len(text))
    return order, text[order - 1], place[order - 1]


def merge_transforms(before: np.ndarray, longer: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes, class of each): those whose first ``depth`` bytes another suffix has too.

    ``before`` and ``longer`` hold the shards' transforms one after the other; suffixes are numbered
    by their place there.  Classes are numbered in the order of the prefixes.
    """
    # Both facts about a suffix in one word, so that each round looks them up once.
    word = np.uint32 if len(before) < 1 << 24 else np.uint64
    steps = longer.astype(word) << word(8) | before.astype(word)
    merged = np.arange(len(before), dtype=word)
    classes = np.zeros(len(before), np.int32)
    for _ in range(depth):
        step = steps[merged]
        symbols = step.astype(np.uint8)  # the low byte
        stay = np.flatnonzero(symbols != END)
        deal = stay[np.argsort(symbols[stay], kind="stable")]
        symbols, earlier, merged = symbols[deal], classes[deal], step[deal] >> word(8)
        begins = np.ones(len(deal) + 1, bool)
        begins[1:-1] = (symbols[1:] != symbols[:-1]) | (earlier[1:] != earlier[:-1])
        shared = ~(begins[1:] & begins[:-1])
        merged, classes = merged[shared], np.cumsum(begins[:-1], dtype=np.int32)[shared]
    return merged, classes


def shared_prefixes(strings: list[bytes], depth: int, shard_bytes: int = 1 << 19) -> tuple[np.ndarray, np.ndarray]:
    """(positions, classes): where in the joined strings, each followed by one end byte, ``depth``
    bytes begin that also begin elsewhere, and the class of equal ones that they are in."""
    shards, held = [[]], 0
    for s in strings:
        if held > shard_bytes:
            shards.append([])
            held = 0
        shards[-1].append(s)
        held += len(s) + 1
    positions, before, longer, offset = [], [], [], 0
    for order, symbols, places in (shard_transform(shard, depth) for shard in shards if shard):
        positions.append(order + offset)
        before.append(symbols)
        longer.append(places + offset)
        offset += len(order)
    if not offset:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    merged, classes = merge_transforms(np.concatenate(before), np.concatenate(longer), depth)
    return np.concatenate(positions)[merged], classes
