from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tabstats.llm.packing import pack_documents, plan_sequences
from tabstats.llm.tokens import tokenizer_file

SCHEMA = "doc_id bigint, text string, length int, place int"


def test_plan_places_every_piece_and_wastes_little():
    lengths = np.clip(np.random.default_rng(3).lognormal(5.6, 1.0, 50_000).astype(int) + 1, 1, 1024)
    histogram = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True))}
    plan, placed = plan_sequences(histogram, 1024), Counter()
    for configuration, times in plan:
        assert times > 0 and sum(n * k for n, k in configuration.items()) <= 1024
        placed.update({n: k * times for n, k in configuration.items()})
    assert placed == Counter(histogram)
    assert sum(times for _, times in plan) <= 1.002 * lengths.sum() / 1024
    assert plan_sequences({}, 1024) == []


def test_documents_fill_sequences(spark, odd_texts):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = [(i, t, 1, None) for i, t in enumerate(odd_texts)] + [(None, "no id", 1, 1)]
    rows += [(100 + i, "several words " * (7 * i % 90), 1, 2) for i in range(80)]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), path).collect()
    whole, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(pieces) == len(rows)
    for doc_id, text, *_ in rows:
        ids, at = [*whole.encode(text or "", add_special_tokens=False).ids, 2], 0
        for number, r in enumerate(sorted(pieces[doc_id], key=lambda r: r.piece)):
            part = np.array(ids[at : at + r.length], "<u4").tobytes()
            assert (r.piece, r.start, r.ids_crc32) == (number, at, zlib.crc32(part))
            assert r.length == 1024 or number == 0
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    assert len(sequences) <= 1.05 * sum(r.length for r in got) / 1024 + 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_file("byte_bpe_50k.json")).collect() == []
