from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from tabstats.llm.bpe import BytePairCodec, decode_ids, encode_and_decode, encode_text
from tabstats.llm.tokens import tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")


def test_codec_agrees_with_the_tokenizer(odd_texts):
    whole, own, rng = Tokenizer.from_file(PATH), BytePairCodec(PATH), random.Random(1)
    texts = [t or "" for t in odd_texts]
    texts += ["".join(rng.choice("aeinrst hTé'\n .") for _ in range(rng.randrange(200))) for _ in range(300)]
    for text, encoded in zip(texts, own.encode(texts), strict=True):
        ids = np.frombuffer(encoded, "<i4")
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, text
        assert own.decode(ids) == text
    for ids in ([50256, 255, 3], [200, 201], []):
        assert own.decode(np.array(ids, np.int64)) == whole.decode(ids, skip_special_tokens=False)


def test_columns_round_trip(spark, odd_texts):
    rows = [(i, t, None) for i, t in enumerate(odd_texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, ids int").withColumn("tokens", encode_text("text", PATH))
    table = table.withColumn("both", encode_and_decode("text", PATH))
    got = {r.doc_id: r for r in table.withColumn("decoded", decode_ids("tokens", PATH)).collect()}
    whole = Tokenizer.from_file(PATH)
    for i, text, _ in rows:
        assert got[i].tokens == whole.encode(text or "", add_special_tokens=False).ids
        assert got[i].decoded == (text or "")
        assert (got[i].both.ids, got[i].both.text) == (got[i].tokens, got[i].decoded)
    assert table.where("doc_id < 0").withColumn("decoded", decode_ids("tokens", PATH)).collect() == []
    assert spark.sql("SELECT CAST(NULL AS array<int>) AS ids").select(decode_ids("ids", PATH)).first()[0] is None


def test_very_long_words():
    own, whole, rng = BytePairCodec(PATH), Tokenizer.from_file(PATH), random.Random(2)
    words = ["a" * 1025, "ab" * 700, "".join(rng.choices("etaoinshré", k=100_000))]
    for word, encoded in zip(words, own.encode(words)):
        assert np.frombuffer(encoded, "<i4").tolist() == whole.encode(word, add_special_tokens=False).ids


def test_texts_met_before_come_from_the_cache(monkeypatch):
    own, merged = BytePairCodec(PATH), []
    monkeypatch.setattr(own, "_words", lambda words, merge=own._words: merged.extend(words) or merge(words))
    # Made-up words, five million characters of them.
    text = " ".join(f"{i:x}".translate(str.maketrans("0123456789", "ghijklmnop")) * 2 for i in range(400_000))
    first = list(own.encode([text]))
    seen = len(merged)
    assert list(own.encode([text])) == first and len(merged) == seen
