"""Conversations as token sequences for training, with a mask of the tokens to learn from.

A turn is written ``<turn>role<text>text</turn>``.  The three markers are reserved ids beyond the
vocabulary; roles and texts are encoded separately, each by itself, so no token spans a border and
no text can produce a marker's id.  Sequences are also read as plain text, so marker strings that
occur inside a role or text are escaped by backslashes, in a way that can be undone exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finledger.llm.byte_bpe import codepoint_classes, encoder, parse_ranks, read_ranks

TURN, TEXT, END = MARKERS = ("<turn>", "<text>", "</turn>")
LEARNT_ROLE = "assistant"

#: A sequence is closed at the end of the turn with which it reaches this many tokens.
SEQUENCE_TOKENS = 1 << 20

SEQUENCES = "conv_id bigint, part bigint, n_turns bigint, token_ids binary, loss_mask binary"

# Backslashes before a marker string or the end of a text, and the marker string (empty at the end).
UNSAFE = re.compile(r"(?<!\\)(\\*)(<turn>|<text>|</turn>|\Z)")


def escape(text: str) -> str:
    """``text`` with every marker string behind an odd number of backslashes, and an even one at its end."""
    return UNSAFE.sub(lambda m: m[1] * 2 + ("\\" if m[2] else "") + m[2], text)


def unescape(text: str) -> str:
    return UNSAFE.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def reserved_ids(ranks: dict[bytes, int]) -> list[int]:
    """The ids of the three markers: the first ones that the vocabulary leaves free at its end."""
    first = max(ranks.values()) + 1
    return list(range(first, first + len(MARKERS)))


def turn_order() -> list:
    """Turns in order; those without a number last, equal numbers by role and then by a hash of the text."""
    return [F.asc_nulls_last("turn"), F.asc_nulls_last("role"), F.asc("text_hash")]


def format_conversations(turns: DataFrame, rank_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token sequences of all conversations, from ``turns`` (conv_id, turn, role, text).

    One row holds consecutive turns of one conversation: ``token_ids`` (packed little-endian
    unsigned 32-bit), ``loss_mask`` (a byte for each token, 1 on the texts of the assistant) and
    ``n_turns``.  Most conversations are one row.  Very long ones, and those that lie on the border
    of two tasks, continue in further rows; ``part`` orders these.  So no conversation has to fit
    into one task.

    Null roles and texts count as empty; a null conv_id is a conversation of its own; repeated rows
    are turns of their own; further columns are ignored; an empty table stays empty.
    """
    columns = [F.col(c).cast("bigint") for c in ("conv_id", "turn")] + [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    placed = turns.select(*columns).withColumn("text_hash", F.xxhash64("text"))
    order = [F.asc_nulls_first("conv_id"), *turn_order()]
    dealt = placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("task", F.spark_partition_id())
    shared = turns.sparkSession.sparkContext.broadcast((read_ranks(rank_file), codepoint_classes()))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(*shared.value)
        turn_id, text_id, end_id = (np.array([i], "<u4") for i in reserved_ids(parse_ranks(shared.value[0])))
        part, open_ = 0, []
        tokens = 0

        def sequence(conv_id: int | None, task: int) -> pa.RecordBatch:
            segments = [s for segments, _ in open_ for s in segments]
            ids = np.concatenate(segments)
            # The mask goes up where an assistant's text begins and down where it ends.
            steps = np.zeros(len(ids) + 1, np.int8)
            borders = np.cumsum([0, *map(len, segments)])
            learnt = np.flatnonzero([learn for _, learn in open_]) * 5 + 3  # five segments a turn, the text fourth
            np.add.at(steps, borders[learnt], 1)
            np.add.at(steps, borders[learnt + 1], -1)
            mask = np.cumsum(steps[:-1], dtype=np.int8)
            row = ([conv_id], [(task << 32) + part], [len(open_)], [ids.tobytes()], [mask.tobytes()])
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            names = ("conv_id", "part", "n_turns", "token_ids", "loss_mask")
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names)

        last = None
        for batch in batches:
            for conv_id, role, text, task in zip(*(c.to_pylist() for c in batch.columns)):
                if open_ and (last != (conv_id, task) or tokens >= sequence_tokens):
                    yield sequence(*last)
                    part, open_, tokens = part + 1, [], 0
                segments = [turn_id, np.frombuffer(encode(escape(role))[0], "<u4"), text_id, np.frombuffer(encode(escape(text))[0], "<u4"), end_id]
                open_.append((segments, role == LEARNT_ROLE))
                tokens += sum(map(len, segments))
                last = (conv_id, task)
        if open_:
            yield sequence(*last)

    return dealt.select("conv_id", "role", "text", "task").mapInArrow(assemble, SEQUENCES)


def reader(rank_lines: bytes) -> Callable[[bytes, bytes], tuple[list[tuple[str, str]], str, int]]:
    """The function from packed token ids and their mask to the turns (role, text), the text under
    the mask, and the length of the sequence written out as text."""
    ranks = parse_ranks(rank_lines)
    tokens = {i: token for token, i in ranks.items()}
    turn_id, text_id, end_id = reserved_ids(ranks)
    written = tokens | {i: marker.encode() for i, marker in zip((turn_id, text_id, end_id), MARKERS)}

    def text_of(ids: np.ndarray) -> str:
        return b"".join(map(tokens.__getitem__, ids.tolist())).decode()

    def read(token_ids: bytes, loss_mask: bytes) -> tuple[list[tuple[str, str]], str, int]:
        ids, mask = np.frombuffer(token_ids, "<u4"), np.frombuffer(loss_mask, np.int8)
        marks = (np.flatnonzero(ids == i).tolist() for i in (turn_id, text_id, end_id))
        turns = [(unescape(text_of(ids[a + 1 : b])), unescape(text_of(ids[b + 1 : c]))) for a, b, c in zip(*marks, strict=True)]
        edges = np.flatnonzero(np.diff(mask, prepend=0, append=0)).reshape(-1, 2)
        learnt = "".join(unescape(text_of(ids[a:b])) for a, b in edges.tolist())
        return turns, learnt, len(b"".join(map(written.__getitem__, ids.tolist())).decode())

    return read


def conversation_digests(sequences: DataFrame, rank_file: str) -> DataFrame:
    """What the sequences of each conversation say when read back, to check them against their source.

    ``turns_sha256`` digests role, line feed, text and line feed of every turn, ``loss_sha256`` all
    text under the mask; ``loss_chars`` and ``formatted_chars`` count code points.  The parts of a
    conversation are hashed one after the other, so one task never holds more than one part.
    """
    shared = sequences.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, rows, last = reader(shared.value), [], ()
        n_turns = loss_chars = chars = 0
        whole, learnt = hashlib.sha256(), hashlib.sha256()

        def closed() -> dict:
            return dict(zip(arrow_schema.names, (*last, n_turns, whole.hexdigest(), loss_chars, learnt.hexdigest(), chars)))

        for batch in batches:
            for row in range(batch.num_rows):
                conv_id, token_ids, loss_mask = (column[row].as_py() for column in batch.columns)
                if last != (conv_id,):
                    if last:
                        rows.append(closed())
                    last, n_turns, loss_chars, chars = (conv_id,), 0, 0, 0
                    whole, learnt = hashlib.sha256(), hashlib.sha256()
                turns, under_mask, length = read(token_ids, loss_mask)
                whole.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                learnt.update(under_mask.encode())
                n_turns, loss_chars, chars = n_turns + len(turns), loss_chars + len(under_mask), chars + length
            if rows:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows = []
        if last:
            yield pa.RecordBatch.from_pylist([closed()], arrow_schema)

    arrow_schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in schema.split(", ")])
    ordered = sequences.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.select("conv_id", "token_ids", "loss_mask").mapInArrow(digest, schema)
