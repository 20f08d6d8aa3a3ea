from __future__ import annotations

import math
import random

import pytest

from tabstats.llm.quality import judge_labels, judge_quality

SCHEMA = "doc_id bigint, text string, source string, lang string, quality int, site_share int"


def test_unclean_documents_are_told_apart(spark, odd_texts):
    """All texts and insults are made up for the test."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(900):
        words = [f"w{rng.randrange(2000)}" for _ in range(rng.randrange(20, 200))]
        kind = rng.choice(["clean"] * 6 + ["toxic", "junk"])
        if kind == "toxic":
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["Blockhead,", "nitwit", "dunce."]))
        if kind == "junk":
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), f"s{i % 7}" if i % 50 else None, "en", 1, None))
        if i % 2 == 0:
            labels.append((i, int(kind != "junk"), int(kind == "toxic"), kind))
        else:
            rows[-1] = (*rows[-1][:4], {"clean": 1}.get(kind, 0), None)
    odd = [(1000 + i, t, None, None, None, 1) for i, t in enumerate(odd_texts)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    known = spark.createDataFrame([*labels, (5000, 1, 0, ""), (3, None, 1, ""), (None, 1, 1, "")], "doc_id bigint, quality int, toxic int, text string")
    got = {r.doc_id: r.quality for r in judge_quality(table, known).collect()}
    assert len(got) == len(rows) + len(odd)
    unseen = [(got[r[0]].kept, r[4] == 1) for r in rows if r[0] % 2]
    assert sum(kept == clean for kept, clean in unseen) >= 0.97 * len(unseen)


def test_sparse_tables(spark):
    table = spark.createDataFrame([(1, "a b", "s", "en", 1, 1), (2, None, None, None, 1, 1)], SCHEMA)
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert [r.quality.kept for r in judge_quality(table, none).collect()] == [True, True]
    assert judge_quality(table.where("doc_id > 5"), none).collect() == []


def test_a_site_is_judged_by_its_other_documents(spark):
    """Evidence speaks against both documents: alone at their sites, that must not count twice."""
    labels = spark.createDataFrame([(i, int(i > 20), 0) for i in range(100)], "doc_id bigint, quality int, toxic int")
    rows = [(i, "good fine word" if i > 20 else "bad dull word", "big", "en", 1, 1) for i in range(100)]
    rows += [(200, "bad dull word", "one", "en", 1, 1), (201, "bad dull word", "two", "en", 1, 1)]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, SCHEMA), labels, columns=["doc_id"]).collect()}
    p = {i: 1 / (1 + math.exp(-r.quality.evidence)) for i, r in got.items()}
    overall = sum(p.values()) / len(p)
    assert got[200].quality.site_share == pytest.approx(overall) and got[200].quality.p_clean == pytest.approx(p[200], rel=1e-6)
    assert got[50].quality.site_share > overall


def test_a_label_has_no_say_in_its_own_verdict(spark, odd_texts):
    """All texts and labels are made up for the test; every tenth label is wrong."""
    rng = random.Random(4)
    texts = [" ".join(rng.choice(("fine", "good", "clear") if i % 2 else ("SPAM", "BUY", "!!")) + f" w{rng.randrange(50)}" for _ in range(20)) for i in range(400)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1000, texts[7])] + [(2000 + i, t) for i, t in enumerate(odd_texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = [(i, (i % 2) ^ (i % 10 == 3)) for i in range(400)] + [(1000, 0), (2000, 1), (2001, None), (9999, 1)]

    def verdicts(labels):
        return {r.doc_id: r for r in judge_labels(docs, spark.createDataFrame(labels, "doc_id bigint, quality int")).collect()}

    got = verdicts(labels)
    assert len(got) == len(rows) and all(r.clean == (r.score >= 0.5) for r in got.values())
    assert all(got[i].clean == bool(i % 2) for i in range(400)) and got[3].label == 0
    assert [(got[i].score, got[i].clean) for i in (2000, 2001, 2002)] == [(0.0, False)] * 3 and got[2001].label is None
    # Other labels for one text, or none, leave its score as it was.
    changed = verdicts([(i, None if i == 7 else 1 if i == 1000 else q) for i, q in labels])
    assert changed[7].score == got[7].score == changed[1000].score and changed[7].label is None
