from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabstats.llm import tokens
from tabstats.llm.storage import shared_folder
from tabstats.llm.token_files import read_token_files, write_token_files
from tabstats.llm.tokens import TextEncoder, tokenizer_file

SCHEMA = "doc_id bigint, text string, start int"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("cache_chars", [0, 10**6])
def test_pieces_encode_as_whole_texts(odd_texts, name, cache_chars, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_CHARS", cache_chars)
    monkeypatch.setattr(tokens, "BLOCK", 3)
    whole, pieces = Tokenizer.from_file(tokenizer_file(name)), TextEncoder(tokenizer_file(name))
    for text, ids in zip(odd_texts, pieces.encode(odd_texts), strict=True):
        want = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text


def test_plain_words_go_to_the_model_once(monkeypatch):
    encoder, seen = TextEncoder(tokenizer_file("byte_bpe_50k.json")), []
    whole = encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda pieces: seen.extend(pieces) or whole(pieces))
    # White space of several bytes belongs to the piece that it stands before.
    texts = ["One word, one wórd; it's one\u2003 x2", "\u00a0 a word", None, "é \u3000\u3000 word."]
    want = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [want.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sorted(seen) == sorted([" it's", " one\u2003 x2", "\u00a0 a", " \u3000\u3000 word."])


def test_files_read_back_in_document_order(spark, odd_texts):
    path = tokenizer_file("word_bpe_49k.json")
    rows = [(1000 - 7 * i, t, None) for i, t in enumerate(odd_texts)] + [(None, "no id", 3), (1000, "again", 4)]
    folder = shared_folder(spark, "token-test")
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(5), folder, path, 2)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, *sorted(r[0] for r in rows if r[0] is not None)]
    whole, at, texts = Tokenizer.from_file(path), 0, {}
    for row in rows:
        texts.setdefault(row[0], []).append([*whole.encode(row[1] or "", add_special_tokens=False).ids, 2])
    for r in got:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert (r.start, r.n_tokens) == (at, len(ids))
        texts[r.doc_id].remove(ids)
        at += len(ids)
    assert not any(texts.values())


def test_empty_table(spark):
    folder = shared_folder(spark, "token-test")
    write_token_files(spark.createDataFrame([], SCHEMA), folder, tokenizer_file("word_bpe_49k.json"), 2)
    assert read_token_files(spark, folder).collect() == []
