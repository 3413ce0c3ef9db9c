"""Finding credentials in texts, also under nested layers of encoding.

A text is scanned as it stands, then a worklist unwraps what is encoded in it: URL escapes, Unicode
escapes and character references, base64, and compressed data inside base64.  Each decoded layer is
scanned and may hold further layers, until nothing new appears.  Layers already seen at a place are
not decoded again, so data that decodes to itself ends.  Every finding is mapped back to the code
points of the original text.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from finledger.llm.text_map import add_text_columns

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
MIN_ASSIGNED = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
CODE_ESCAPES = re.compile(
    r"\\u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,6})\}|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})|&#[xX]([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});|\\([nr])"
)
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: The same over several lines, as encoders wrap it.
WRAPPED_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++)+={0,2}")
BASE64_DIGIT = re.compile(r"[A-Za-z0-9+/_-]")
PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\x00")
#: Compressed layers are unpacked and scanned in blocks of so many bytes, each with the end of the one
#: before it, so archives of any size take little memory.
BLOCK, OVERLAP = 4 << 20, 4096

FINDINGS = "findings array<struct<kind:string,start:int,end:int,layer:int>>"


class Layer(NamedTuple):
    """A text and, for each of its characters, where it begins and ends in the original text."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    depth: int


def find_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the plain patterns, leftmost and non-overlapping for each kind."""
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        yield from (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED)
    yield from (("access", *m.span()) for m in ACCESS.finditer(text))
    yield from (("hex", *m.span()) for m in HEX.finditer(text))


def lines_with(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    """Bounds of the lines that hold a match."""
    end = -1
    for m in pattern.finditer(text):
        if m.start() > end:
            start = text.rfind("\n", 0, m.start()) + 1
            end = text.find("\n", m.end())
            end = len(text) if end < 0 else end
            yield start, end


def url_characters(run: str) -> list[tuple[str, int, int]]:
    """The characters that a run of %XX escapes stands for, each with its place in the run."""
    out, at = [], 0
    for c in bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace"):
        size = 3 * (1 if c == "�" else len(c.encode()))
        out.append((c, at, min(at + size, len(run))))
        at = min(at + size, len(run) - 3)
    return out


def escaped_character(m: re.Match) -> list[tuple[str, int, int]]:
    if m[7]:  # a line break, as JSON writes it
        return [("\n" if m[7] == "n" else "\r", 0, 2)]
    code = int(m[6]) if m[6] else int(next(g for g in m.groups() if g), 16)
    known = code < 0x110000 and not 0xD800 <= code < 0xE000
    return [(chr(code) if known else "�", 0, len(m[0]))]


def unescape(layer: Layer, pattern: re.Pattern, characters) -> Iterator[Layer]:
    """The lines of a layer that hold escapes, with these replaced by what they stand for."""
    for start, end in lines_with(pattern, layer.text):
        texts, starts, ends, at = [], [], [], start
        for m in pattern.finditer(layer.text, start, end):
            chars = characters(m)
            texts += [layer.text[at : m.start()], *(c for c, _, _ in chars)]
            starts += [layer.starts[at : m.start()], layer.starts[[m.start() + a for _, a, _ in chars]]]
            ends += [layer.ends[at : m.start()], layer.ends[[m.start() + b - 1 for _, _, b in chars]]]
            at = m.end()
        texts.append(layer.text[at:end])
        yield Layer(
            "".join(texts),
            np.concatenate([*starts, layer.starts[at:end]]),
            np.concatenate([*ends, layer.ends[at:end]]),
            layer.depth + 1,
        )


def decompressor(data: bytes):
    """The decompressor for data that begins like a gzip, zlib, bzip2 or xz stream, else None."""
    if data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) > 2 and (data[0] << 8 | data[1]) % 31 == 0):
        return zlib.decompressobj(wbits=47)
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    if data[:6] == b"\xfd7zXZ\x00":
        return lzma.LZMADecompressor()
    return None


def unpacked(stream, blocks: Iterable[bytes]) -> Iterator[bytes]:
    """What a stream holds, in blocks of at most ``BLOCK`` bytes, as far as it can be read."""
    try:
        for data in blocks:
            while not stream.eof:
                out = stream.decompress(data, BLOCK)
                if out:
                    yield out
                data = getattr(stream, "unconsumed_tail", b"")  # the others keep their input
                if not data and (len(out) < BLOCK or getattr(stream, "needs_input", False)):
                    break
            if stream.eof:
                return
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        return


def innermost(data: bytes) -> Iterator[bytes]:
    """The contents of compressed data in blocks, however often it was compressed.

    Archives that come back to what they were unpacked from hold nothing.
    """
    blocks, seen = iter([data]), set()
    while first := next(blocks, b""):
        if (digest := hashlib.sha256(first).digest()) in seen:
            return
        seen.add(digest)
        stream = decompressor(first)
        if stream is None:
            yield first
            yield from blocks
            return
        blocks = unpacked(stream, chain([first], blocks))


def decoded_text(data: bytes) -> tuple[str, bool]:
    """``data`` as UTF-16 or else UTF-8 text, and whether it is UTF-16.

    Bytes that stand for no character become surrogates, so the rest can be scanned.
    """
    half = len(data) // 2
    little, big = data[1::2].count(0), data[::2].count(0)
    if data[:2] in (b"\xff\xfe", b"\xfe\xff") or max(little, big) > 0.4 * half > 0 and min(little, big) < 0.1 * half:
        order = "be" if data[:2] == b"\xfe\xff" or (data[:2] != b"\xff\xfe" and big > little) else "le"
        return data[: 2 * half].decode(f"utf-16-{order}", "surrogatepass"), True
    return data.decode("utf-8", "surrogateescape"), False


def byte_sizes(text: str, utf16: bool) -> np.ndarray:
    """How many bytes of the data each character of the decoded text stands for."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if utf16:
        return np.where(points > 0xFFFF, 4, 2)
    sizes = 1 + (points > 0x7F) + (points > 0x7FF).astype(np.int64) + (points > 0xFFFF)
    return np.where((points >= 0xD800) & (points < 0xE000), 1, sizes)


def base64_layers(layer: Layer) -> Iterator[Layer]:
    """What base64 stands for, also wrapped over lines or after other characters of its alphabet."""
    for m in (*BASE64.finditer(layer.text), *WRAPPED_BASE64.finditer(layer.text)):
        places = np.array([x.start() for x in BASE64_DIGIT.finditer(layer.text, m.start(), m.end())])
        run = "".join(BASE64_DIGIT.findall(m[0])).translate({ord("-"): "+", ord("_"): "/"})
        for skipped in range(4):
            digits, at = run[skipped:], places[skipped:]
            digits = digits[: len(digits) - (len(digits) % 4 == 1)]
            data = base64.b64decode(digits + "=" * (-len(digits) % 4))
            for stream in PACKED.finditer(data):
                start, end, before = layer.starts[at[stream.start() * 4 // 3]], layer.ends[m.end() - 1], b""
                for block in innermost(data[stream.start() :]):  # its characters come from the stream as a whole
                    text, _ = decoded_text(before + block)
                    yield Layer(text, np.broadcast_to(start, len(text)), np.broadcast_to(end, len(text)), layer.depth + 1)
                    before = block[-OVERLAP:]
            text, utf16 = decoded_text(data)
            if text:
                size = byte_sizes(text, utf16)
                last = np.cumsum(size)
                starts = layer.starts[at[(last - size) * 4 // 3]]
                ends = layer.ends[at[np.minimum(-(-last * 4 // 3), len(at)) - 1]]
                yield Layer(text, starts, ends, layer.depth + 1)


def decoded_layers(layer: Layer) -> Iterator[Layer]:
    if "%" in layer.text:
        yield from unescape(layer, URL_ESCAPES, lambda m: url_characters(m[0]))
    if "\\" in layer.text or "&#" in layer.text:
        yield from unescape(layer, CODE_ESCAPES, escaped_character)
    yield from base64_layers(layer)


def scan_text(text: str | None) -> list[dict]:
    """All findings of a text in order of start, then kind; layer 0 is the text as it stands."""
    text = text or ""
    found = {x: 0 for x in find_secrets(text)}
    seen: dict[tuple[bytes, int, int], int] = {}  # the least depth of each layer
    places = np.arange(len(text))
    work = [decoded_layers(Layer(text, places, places + 1, 0))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = (hashlib.sha256(layer.text.encode("utf-8", "surrogatepass")).digest(), int(layer.starts[0]), int(layer.ends[-1]))
        if seen.get(key, layer.depth + 1) <= layer.depth:
            continue
        seen[key] = layer.depth
        work.append(decoded_layers(layer))
        for kind, start, end in find_secrets(layer.text):
            place = (kind, int(layer.starts[start]), int(layer.ends[end - 1]))
            found[place] = min(layer.depth, found.get(place, layer.depth))
    return [
        {"kind": kind, "start": start, "end": end, "layer": layer}
        for (kind, start, end), layer in sorted(found.items(), key=lambda x: (x[0][1], KINDS.index(x[0][0]), x[0][2]))
    ]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``findings``: kind, start and end (code points, end exclusive) and layer depth.

    Kinds: ``assign`` (a password, secret, token or key being assigned), ``access`` (access key ids)
    and ``hex`` (long hexadecimal strings).  Null and empty texts have no findings; a column named
    ``findings`` is replaced; repeated rows get equal results; an empty table stays empty.
    """
    return add_text_columns(docs, "text", FINDINGS, lambda: lambda text: (scan_text(text),))
