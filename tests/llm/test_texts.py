"""Scans, rules, tokens, languages, mixing and fingerprints on small made-up texts."""

import base64
import bz2
import gzip
import hashlib
import json
import os
import random
import urllib.parse

import numpy as np
import pytest
import tiktoken

from finledger.llm import byte_bpe, language_id, mixing, order_minhash, personal_data, quality_rules, secrets
from tests.llm.corpora import copied_texts, table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SECRET = "password=hunter2222"  # made up for the test
quoted = urllib.parse.quote
encoded = lambda data: base64.b64encode(data).decode()


@pytest.mark.parametrize(
    "hidden, layer",
    [
        (SECRET, 0), (quoted(SECRET), 1), (quoted(quoted(SECRET)), 2), (encoded(SECRET.encode()), 1),
        ("".join(f"\\u{ord(c):04x}" for c in SECRET), 1), (encoded(gzip.compress(SECRET.encode())), 1),
        (quoted(encoded(encoded(SECRET.encode()).encode())), 2),
    ],
)
def test_secret_under_layers(hidden, layer):
    text = f"é before {hidden} after"
    (found,) = secrets.scan_text(text)
    assert (found["kind"], found["layer"]) == ("assign", layer)
    assert 9 <= found["start"] < found["end"] <= 9 + len(hidden)


# Made-up credentials, encoded for these tests.
SETTINGS = "".join(f"option{i} = {i * i * 7919 % 10007}\n" for i in range(40)) + "password = madeup4tests\n"


@pytest.mark.parametrize(
    "text",
    [
        base64.encodebytes(gzip.compress(SETTINGS.encode(), mtime=0)).decode(),
        "see example.com/reset/" + base64.b64encode(b"password = madeup4tests").decode(),
        "see example.com/reset/" + base64.b64encode(gzip.compress(SETTINGS.encode(), mtime=0)).decode(),
    ],
)
def test_secret_in_wrapped_or_prefixed_base64(text):
    assert "assign" in {f["kind"] for f in secrets.scan_text(text)}


def test_secret_across_a_line_break_of_base64():
    text = base64.encodebytes(b"x" * 40 + b" password = madeup4tests and more").decode()
    start, end = 41 * 4 // 3, -(-64 * 4 // 3) + 1
    assert ("assign", start, end) in {(f["kind"], f["start"], f["end"]) for f in secrets.scan_text(text)}


@pytest.mark.parametrize("odd", ["\ufeff", "\xa0", "\0", "\x1b[0m", "\u200b"])
def test_secret_beside_unprintable_characters(odd):
    for data in (f"{odd} password = madeup4tests".encode(), b"\xff password = madeup4tests", "password = madeup4tests".encode("utf-16")):
        assert "assign" in {f["kind"] for f in secrets.scan_text(base64.b64encode(data).decode())}


@pytest.mark.parametrize("compress", [gzip.compress, lambda data: bz2.compress(data, 1)])
def test_secret_at_the_end_of_a_huge_layer(compress):
    data = compress(compress(b"nothing to see here\n" * 5_000_000 + b"password = madeup4tests"))
    assert [f["kind"] for f in secrets.scan_text(f"archive: {encoded(data)}")] == ["assign"]


def test_secret_across_two_blocks(monkeypatch):
    monkeypatch.setattr(secrets, "BLOCK", 100)
    for before in range(60, 100):
        packed = gzip.compress(b"-" * before + b" password = madeup4tests " + b"-" * 200)
        assert "assign" in {f["kind"] for f in secrets.scan_text(encoded(packed))}


def test_archives_that_hold_each_other_end(monkeypatch):
    """Two made-up archives, each of which unpacks to the other."""

    class Swap:
        eof = False

        def decompress(self, data, most):
            self.eof = True
            return b"BZh2" if data == b"BZh1" else b"BZh1"

    monkeypatch.setattr(secrets, "decompressor", lambda data: Swap())
    assert list(secrets.innermost(b"BZh1")) == []


def test_secret_in_base64_inside_json():
    wrapped = json.dumps({"key": base64.encodebytes(b"x" * 50 + b" password = madeup4tests and more").decode()})
    assert "\\n" in wrapped and "assign" in {f["kind"] for f in secrets.scan_text(wrapped)}


def test_plain_secrets_by_the_letter():
    text = 'Api_Key = "abc12" TOKEN:abcdef AKIA' + "Z" * 16 + " " + "0f" * 12 + " " + "0f" * 11  # made up for the test
    assert [(f["kind"], text[f["start"] : f["end"]]) for f in secrets.scan_text(text)] == [
        ("assign", "TOKEN:abcdef"), ("access", "AKIA" + "Z" * 16), ("hex", "0f" * 12),
    ]


def test_personal_data_beyond_the_patterns():
    rng = random.Random(2)  # addresses and numbers below are made up for the test
    number = lambda: f"+1 ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"
    training = [f"Word and more {number()} then words" for _ in range(40)] + [f"Write to ann.{i}@mail.example.com today" for i in range(40)]
    training += [f"In {rng.randint(1000, 2000)} there were {rng.randint(10, 999)} of them" for _ in range(40)]
    weights = personal_data.fit(training)
    found = lambda text: [(e["kind"], text[e["start"] : e["end"]], e["by_rule"]) for e in personal_data.find_entities(text, weights)]
    assert found("call +1 (917) 555-7713 now") == [("phone", "+1 (917) 555-7713", True)]
    assert found("my phone (917) 555-7713 now") == [("phone", "(917) 555-7713", False)]
    assert found("bob.x (at) mail.example.com") == [("email", "bob.x (at) mail.example.com", False)]
    assert found("In 1987 there were 12 of them, 300 left.") == []


def test_tokens_as_the_library_has_them(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_bpe.parse_ranks(byte_bpe.read_ranks(path)), special_tokens={})
    rng = random.Random(3)
    parts = ["'", "s", "re", "ve", "ll", "d", " ", "  ", "\n", "\t", " ", "é", "漢", "1", "٣", "!", "x", "\x1c", "😀", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(2000)] + ["ab" * 5000, " " * 999]
    rows = byte_bpe.decode_texts(byte_bpe.encode_texts(table(spark, texts), path), path).collect()
    for r in rows:
        ids, ends = (np.frombuffer(r[c], "<u4").tolist() for c in ("token_ids", "token_ends"))
        assert ids == library.encode_ordinary(r["text"])
        assert bytes(r["decoded"]) == r["text"].encode() and (ends[-1] if ends else 0) == len(r["decoded"])


def test_held_out_languages(spark):
    words = {"en": "the and with house tree", "de": "der und mit haus baum", "fr": "le et avec maison arbre", "es": "el y con casa árbol"}
    rng = random.Random(4)
    rows = [(" ".join(rng.choices(words[x].split(), k=12)), x) for x in words for _ in range(60)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.train(docs.limit(10_000).where("length(text) % 2 = 0"))
    judged = language_id.identify_languages(docs.where("length(text) % 2 = 1"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in judged) >= 0.95 * len(judged)
    assert model.predict("42!") == ("und", 0.0)


def test_features_travel_packed_and_whole():
    texts = ["Une phrase inventée pour le test. " * 20, "A sentence made up for the test.", "x"]
    packed = [data for text in texts for data in language_id.packed_features(text)]
    assert max(map(len, packed)) < language_id.FEATURES  # a quarter of the plain numbers
    expected = [np.append(language_id.features(t).astype("<f4"), np.float32(1)) for t in texts]
    assert np.array_equal(language_id.training_matrix(packed), np.stack(expected))


def test_every_labelled_language_is_learnt(spark):
    """Made-up languages, more than there is room for in the sample; one text is repeated very often."""
    letters = [chr(0x4E00 + 7 * i) for i in range(40)]
    rows = [(f"{c}{c} {c}{d} {d}{c}", f"x{i:03}") for i, c in enumerate(letters) for d in letters[:3]]
    docs = spark.createDataFrame(rows + rows[:1] * 500, "text string, lang string")
    model = language_id.train(docs, sample_texts=50, least_texts=2)
    assert sorted(x for family in model.languages.values() for x in family) == sorted({lang for _, lang in rows})


def test_mix_meets_its_targets(spark):
    docs = table(spark, copied_texts(n=120))
    rows = mixing.mix_sources(docs).collect()
    sizes = {r["source"]: r["source_size"] for r in rows}
    budget, weights = 1.5 * sum(sizes.values()), dict(zip(sorted(sizes), (3, 1, 2)))
    target, free = {}, dict(weights)
    while True:  # deal out by weight, fix what is full, deal out again
        left = budget - sum(target.values())
        full = [s for s in free if left * weights[s] / sum(free.values()) > 2 * sizes[s]]
        if not full:
            target |= {s: left * weights[s] / sum(free.values()) for s in free}
            break
        target |= {s: 2 * sizes[s] for s in full}
        free = {s: w for s, w in free.items() if s not in full}
    for s in sizes:
        mine = [r for r in rows if r["source"] == s]
        assert mine[0]["target"] == pytest.approx(target[s])
        assert abs(sum(r["taken"] for r in mine) - target[s]) <= 1
        assert all(r["size"] == len(r["text"].split()) and r["taken"] <= 2 * r["size"] for r in mine)
    drawn = mixing.draw_mix(mixing.mix_sources(docs)).collect()
    assert sum(len(r["text"].split()) for r in drawn) == sum(r["taken"] for r in rows)


def test_fingerprints_of_edited_texts(spark):
    texts = copied_texts()
    found = {r["doc_id"]: r for r in order_minhash.compare_with_edits(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[i - 1][:half]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i]["fingerprint"] == found[texts.index(text)]["fingerprint"]
    assert sum(r["near_edited"] for r in found.values()) > 3 * sum(r["near_next"] for r in found.values())


def test_order_of_passages_changes_the_fingerprint(spark):
    words = [f"w{i}" for i in range(400)]
    docs = spark.createDataFrame([(" ".join(words), " ".join(words[200:] + words[:200]), " ".join(words[:395]))], "a string, b string, c string")
    for c in "abc":
        docs = order_minhash.add_order_minhash(docs, c, f"{c}_print")
    row = docs.select(order_minhash.likeness(docs.a_print, docs.b_print).alias("moved"), order_minhash.likeness(docs.a_print, docs.c_print).alias("cut")).first()
    assert row["moved"] < 0.75 < row["cut"]


def test_quality_statistics_and_line_rules():
    prose = "The tree stood by the old house for years. "
    text = f"Home | About | News | Contact\n{prose}\n{prose}\nWe use cookies on this site.\n"
    cleaned, lines, removed, lost, n_words, chars, symbols, again, repeated = quality_rules.clean_text(text)
    assert (lines, removed, n_words, symbols, again) == (4, 2, len(text.split()), 3, 1)
    assert cleaned == f"{prose}\n{prose}\n" and chars == len("".join(text.split()))
    words = text.split()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    assert repeated == len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})
    assert quality_rules.clean_text(None)[1:] == (0, 0, 0.0, 0, 0, 0, 0, 0)


@pytest.mark.parametrize(
    "prose",
    [  # ordinary sentences in Hindi, Bengali, Tamil, Thai, Urdu and Burmese
        "हमारे गाँव के पास एक पुरानी नदी बहती है जहाँ बच्चे हर शाम खेलने जाते हैं।",
        "আমাদের গ্রামের পাশে একটি পুরানো নদী আছে যেখানে শিশুরা প্রতিদিন বিকেলে খেলতে যায়।",
        "எங்கள் கிராமத்தின் அருகில் ஒரு பழைய ஆறு ஓடுகிறது அங்கு குழந்தைகள் தினமும் மாலையில் விளையாடுகிறார்கள்.",
        "เมื่อวานนี้ ฉันไปตลาด กับแม่ เราซื้อผัก ผลไม้ และปลา แล้วกลับบ้าน ทำอาหารเย็น กินด้วยกัน ทั้งครอบครัว อย่างมีความสุข",
        "ہمارے گاؤں کے پاس ایک پرانا دریا بہتا ہے جہاں بچے ہر شام کھیلنے جاتے ہیں۔",
        "ကျွန်တော် တို့ ရွာ အနီး တွင် မြစ် တစ်စင်း ရှိ ပြီး ကလေး များ ညနေတိုင်း ကစား ကြသည်။",
    ],
)
def test_prose_in_other_scripts_stays(prose):
    assert not quality_rules.line_fails(prose)


def test_lines_of_signs_fail():
    assert quality_rules.line_fails("== -- ** ++ word == -- **") and quality_rules.line_fails("कखग ।। ॥॥ ।। ॥॥")
