from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tabstats.llm import elias_fano, language_model
from tabstats.llm.language_model import score_texts
from tabstats.llm.words import word_hashes

SCHEMA = "doc_id bigint, text string, model int, score string"


def test_sequences_find_their_values():
    rng = np.random.default_rng(8)
    for top, n in ((1 << 63, 5000), (20_000, 6000), (7, 7), (1 << 63, 1), (5, 0)):
        values = np.unique(rng.integers(0, top, n, np.uint64) * np.uint64(2))
        sequence = elias_fano.build(values)
        assert elias_fano.find(sequence, values).tolist() == list(range(len(values)))
        assert (elias_fano.find(sequence, values + np.uint64(1)) == -1).all()
        assert (elias_fano.find(sequence, np.array([2**64 - 1], np.uint64)) == -1).all()


def test_scores(spark, odd_texts):
    rng = random.Random(6)
    follow = {f"w{i}": [f"W{rng.randrange(300)}" for _ in range(3)] for i in range(300)}

    def prose(n: int) -> str:
        words = ["w1"]
        while len(words) < n:
            words.append(rng.choice(follow[words[-1].lower()]) if rng.random() < 0.8 else f"w{rng.randrange(300)}")
        return " \n".join(words)

    rows = [(i, prose(rng.randrange(1, 400)), 1, None) for i in range(150)] + [(1000 + i, t, None, "x") for i, t in enumerate(odd_texts)]
    table = spark.createDataFrame(rows, SCHEMA)
    training = F.col("doc_id") % 7 != 2
    got = {r.doc_id: r.model for r in score_texts(table, training).collect()}
    tokens = {i: [*(w.decode() for w in (t or "").encode().lower().split()), None] for i, t, *_ in rows}
    counts = Counter(t for i, own in tokens.items() if i % 7 != 2 for t in own)
    n, v, gains = counts.total(), len(counts), []
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(t in counts for t in own), n)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        if i % 7 == 2 and i < 1000:
            gains.append((got[i].score - base) / len(own))
    assert np.mean(gains) > 0.5


def test_probabilities_add_up(spark, monkeypatch):
    """What may follow a word, the text's end among it, has a probability of one in all."""
    rng, words = random.Random(1), [f"w{i}" for i in range(30)]
    text = " ".join(rng.choice(words) for _ in range(2000))
    model = language_model.train(spark.createDataFrame([(text,)], "text string"), 3)
    followers, _ = word_hashes([" ".join(words)])
    tokens = np.append(followers, language_model.END)
    for context in (followers[3], followers[7], language_model.START):
        each = tokens, np.full(len(tokens), context), np.arange(len(tokens) + 1)
        monkeypatch.setattr(language_model, "tokens_of", lambda texts: each)
        own = language_model._scores(model, model.levels(), [])[3]
        # Stored logarithms are rounded to a twentieth.
        assert abs((10**own).sum() - 1) < 0.06


def test_sparse_training(spark):
    rows = [(0, "w1 w2"), (1, "w3"), (2, None)]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    assert score_texts(table.where("doc_id > 100"), F.lit(True)).collect() == []
    assert {r.model.n_known for r in score_texts(table, F.lit(None).cast("boolean")).collect()} == {0}


def test_files_grow_with_the_text_and_change_no_score(spark, monkeypatch):
    rng = random.Random(2)
    table = spark.createDataFrame([(i, " ".join(f"w{rng.randrange(90)}" for _ in range(100))) for i in range(60)], "doc_id int, text string")
    one = sorted(map(tuple, score_texts(table, F.lit(True)).collect()))
    monkeypatch.setattr(language_model, "SHARD_TEXT", 3000)
    shards = []
    train = language_model.train
    monkeypatch.setattr(language_model, "train", lambda docs, n: shards.append(n) or train(docs, n))
    assert sorted(map(tuple, score_texts(table, F.lit(True)).collect())) == one
    assert score_texts(table.where("doc_id < 30"), F.lit(True)).count() == 30
    assert shards[0] > 1.8 * shards[1] > 5
