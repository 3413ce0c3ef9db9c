"""Byte-level BPE encoding and decoding of whole texts with a public vocabulary.

Splitting a text before merging is done without regular expressions.  Every code point is given a
symbol (letter, number, white space by its place in a run, apostrophe of a contraction, other).  A
symbol is a function on the states of a small automaton, and functions compose associatively, so
the state at every position comes out of a parallel scan over composed functions.  State and symbol
say where a piece begins.  Each piece is merged pair by pair in rank order, with a cache of pieces.

Token ids and the byte offset at which each token ends are kept packed as little-endian unsigned
32-bit integers, the layout that training jobs map into memory.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from finledger.llm.text_map import add_text_columns

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Symbols beyond the first three classes: white space inside a run, a blank before a word, other
#: white space before a word, an apostrophe that one or two contraction letters follow, and letters
#: so near to such an apostrophe that they may belong to it.
INNER, BLANK, BREAK, CONTRACT_1, CONTRACT_2, TAIL = range(3, 9)
#: States: a new piece is due; inside letters, numbers, other characters or white space; after a
#: blank that belongs to the next piece; one or two contraction letters to come.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, AFTER_BLANK, ONE_LEFT, TWO_LEFT = range(8)

PIECE_CACHE = 1 << 18
#: Longer pieces are merged anew each time: they rarely come back and would fill the cache.
LONG_PIECE = 96


def step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether the character begins a piece."""
    if symbol == TAIL:
        if state == TWO_LEFT:
            return ONE_LEFT, False
        if state == ONE_LEFT:
            return FRESH, False
        symbol = LETTER
    if symbol in (CONTRACT_1, CONTRACT_2):
        if state in (IN_OTHER, AFTER_BLANK):
            return IN_OTHER, False
        return (ONE_LEFT if symbol == CONTRACT_1 else TWO_LEFT), True
    if symbol == INNER:
        return IN_SPACE, state != IN_SPACE
    if symbol == BLANK:
        return AFTER_BLANK, True
    if symbol == BREAK:
        return FRESH, True
    inside = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER}[symbol]
    return inside, state not in (inside, AFTER_BLANK)


def composition_table() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that symbols compose to: the table of compositions (later after earlier), the
    state that a constant function gives (-1 for others), and each symbol's function."""
    symbols = [tuple(step(s, x)[0] for s in range(8)) for x in range(9)]
    functions = list(dict.fromkeys(symbols))
    for f in functions:  # grows while new compositions appear
        for g in symbols:
            if (h := tuple(g[s] for s in f)) not in functions:
                functions.append(h)
    number = {f: i for i, f in enumerate(functions)}
    table = np.array([[number[tuple(g[s] for s in f)] for f in functions] for g in functions], np.uint8)
    constant = np.array([f[0] if len(set(f)) == 1 else -1 for f in functions], np.int8)
    return table, constant, np.array([number[f] for f in symbols], np.uint8)


COMPOSED, CONSTANT, FUNCTION = composition_table()
BEGINS = np.array([[step(s, x)[1] for x in range(9)] for s in range(8)])


def codepoint_classes() -> bytes:
    """The class of every code point, as the tiktoken library's own Unicode tables have it."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.zeros(0x110000, np.uint8)
    single_bytes = {bytes([i]): i for i in range(256)}
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        matcher = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        members = bytes(matcher.encode_ordinary(every)).decode()
        classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = kind
    return classes.tobytes()


def piece_starts(text: str, classes: np.ndarray) -> np.ndarray:
    """Positions (code points) at which the pieces of a non-empty text begin."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    symbols = classes[points]
    last = len(points) - 1
    spaces = np.flatnonzero(symbols == SPACE)
    ends_run = (spaces < last) & (symbols[np.minimum(spaces + 1, last)] != SPACE)
    symbols[spaces] = np.where(ends_run, np.where(points[spaces] == 32, BLANK, BREAK), INNER)
    if "'" in text:
        for at in np.flatnonzero(points == 39).tolist():
            after = text[at + 1 : at + 3]
            if after[:1] and after[0] in "stmd":
                symbols[at], tail = CONTRACT_1, 1
            elif after in ("re", "ve", "ll"):
                symbols[at], tail = CONTRACT_2, 2
            else:
                continue
            symbols[at + 1 : at + 1 + tail] = TAIL
    # Scan: a constant function fixes the state; the others reach back twice as far in each round.
    functions = FUNCTION[symbols]
    reach = 1
    while len(open_ := np.flatnonzero(CONSTANT[functions] < 0)):
        before = open_ - reach
        earlier = np.where(before >= 0, functions[before], FUNCTION[BREAK])  # a text begins fresh
        functions[open_] = COMPOSED[functions[open_], earlier]
        reach *= 2
    states = np.empty(len(points), np.int8)
    states[0] = FRESH
    states[1:] = CONSTANT[functions[:-1]]
    return np.flatnonzero(BEGINS[states, symbols])


def encoder(rank_lines: bytes, classes: bytes) -> Callable[[str | None], tuple[bytes, bytes]]:
    """The function from a text to its packed token ids and token end offsets."""
    table = np.frombuffer(classes, np.uint8)
    ranks = parse_ranks(rank_lines)
    sizes = np.zeros(max(ranks.values()) + 1, np.uint32)
    sizes[list(ranks.values())] = [len(x) for x in ranks]

    # The pattern takes what it is given as one piece, so only the pair merging is left to do.
    merge = tiktoken.Encoding("pieces", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    merged = lru_cache(PIECE_CACHE)(merge)

    def encode(text: str | None) -> tuple[bytes, bytes]:
        if not text:
            return b"", b""
        starts = [*piece_starts(text, table).tolist(), len(text)]
        ids = chain.from_iterable(
            merged(text[a:b]) if b - a <= LONG_PIECE else merge(text[a:b]) for a, b in pairwise(starts)
        )
        packed = np.fromiter(ids, np.dtype("<u4"))
        return packed.tobytes(), np.cumsum(sizes[packed], dtype="<u4").tobytes()

    return encode


def parse_ranks(rank_lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}


def read_ranks(rank_file: str) -> bytes:
    with open(rank_file, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``token_ends`` (both packed) of the whole text.

    The vocabulary file (about a megabyte, its size does not depend on the documents) is read once
    where the job is started and shipped with a broadcast.  ``token_ends`` holds the UTF-8 byte
    offset at which each token ends, so any run of tokens can be traced to its place in the text.
    Null and empty texts have no tokens; columns of those names are replaced; repeated rows get
    equal results; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast((read_ranks(rank_file), codepoint_classes()))
    return add_text_columns(docs, "text", "token_ids binary, token_ends binary", lambda: encoder(*shared.value))


def decode_texts(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its packed ``token_ids`` stand for (null: none)."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def decoder() -> Callable[[bytes | None], tuple[bytes]]:
        tokens = {i: token for token, i in parse_ranks(shared.value).items()}
        return lambda ids: (b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())),)

    return add_text_columns(encoded, "token_ids", "decoded binary", decoder)
