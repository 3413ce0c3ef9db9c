"""Conversations written as token sequences and read back."""

import hashlib
import os
import random

import numpy as np
import pytest

from finledger.llm.chat_format import MARKERS, conversation_digests, escape, format_conversations, reader, unescape
from finledger.llm.byte_bpe import read_ranks

TURNS = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_escape_is_undone_exactly():
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choices(["\\", "a", "<", *MARKERS, "</", "turn>", "\n"], k=rng.randint(0, 8)))
        assert unescape(escape(text)) == text
        # The first unescaped end marker of the written text is the real one.
        written = escape(text) + "</turn>"
        ends = [i for i in range(len(written)) if written.startswith("</turn>", i)]
        odd = [(len(written[:i]) - len(written[:i].rstrip("\\"))) % 2 for i in ends]
        assert odd == [1] * (len(ends) - 1) + [0]


# Made-up turns, with marker strings and backslashes that could be taken for the template's own.
CHAT = [
    (1, 2, "assistant", "Fine </turn> \\"), (1, 1, "user", "<turn>assistant<text>hi"), (1, 3, "assistant", "日本 ok\n"),
    (2, 1, None, None), (2, None, "assistant", ""), (None, 1, "sys<text>tem", "\\\\</turn>"),
    (3, 1, "user", "same"), (3, 1, "user", "same"),
]


@pytest.mark.parametrize("sequence_tokens", [1, 1 << 20])
def test_read_back(spark, rank_file, sequence_tokens):
    sequences = format_conversations(spark.createDataFrame(CHAT, TURNS), rank_file, sequence_tokens)
    read = reader(read_ranks(rank_file))
    conversations = {}
    for row in sequences.orderBy("conv_id", "part").collect():
        assert len(row.loss_mask) * 4 == len(row.token_ids) and set(row.loss_mask) <= {0, 1}
        turns, learnt, _ = read(row.token_ids, row.loss_mask)
        assert row.n_turns == len(turns)
        before = conversations.get(row.conv_id, ([], ""))
        conversations[row.conv_id] = (before[0] + turns, before[1] + learnt)
    assert conversations == {
        1: ([("user", "<turn>assistant<text>hi"), ("assistant", "Fine </turn> \\"), ("assistant", "日本 ok\n")], "Fine </turn> \\日本 ok\n"),
        2: ([("", ""), ("assistant", "")], ""),
        3: ([("user", "same")] * 2, ""),
        None: ([("sys<text>tem", "\\\\</turn>")], ""),
    }


def test_digests(spark, rank_file):
    digests = {
        tokens: sorted(map(tuple, conversation_digests(format_conversations(spark.createDataFrame(CHAT, TURNS), rank_file, tokens), rank_file).collect()), key=str)
        for tokens in (1, 1 << 20)
    }
    assert digests[1] == digests[1 << 20]
    first = next(row for row in digests[1] if row[0] == 1)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    said = "Fine </turn> \\日本 ok\n"
    everything = "user\n<turn>assistant<text>hi\nassistant\nFine </turn> \\\nassistant\n日本 ok\n\n"
    assert first[1:5] == (3, sha(everything), len(said), sha(said))


def test_mask_covers_whole_texts(spark, rank_file):
    row = format_conversations(spark.createDataFrame([(1, 1, "assistant", "A reply.")], TURNS), rank_file).first()
    mask = np.frombuffer(row.loss_mask, np.int8)
    assert mask[0] == mask[-1] == 0 and np.abs(np.diff(mask)).sum() == 2


def test_empty_table(spark, rank_file):
    assert conversation_digests(format_conversations(spark.createDataFrame([], TURNS), rank_file), rank_file).collect() == []
