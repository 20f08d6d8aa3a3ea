from __future__ import annotations

import random

import numpy as np

from tabstats.llm.passages import common_part, compact_windows, drop_repeated_passages, longest_part, may_be_alike, repeated_passages
from tabstats.llm.words import word_hashes

SCHEMA = "doc_id bigint, text string, key int, cuts string"


def test_words_hash_by_content(odd_texts):
    hashes, edges = word_hashes(odd_texts)
    known = {}
    for text, a, b in zip(odd_texts, edges, edges[1:]):
        words = (text or "").encode().lower().split()
        assert len(words) == b - a
        assert all(known.setdefault(w, h) == h for w, h in zip(words, hashes[a:b].tolist()))
    assert len(set(known.values())) == len(known)


def test_windows_are_those_of_brute_force():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 62, 400, np.uint64)
    values[50:90] = values[50]
    text = np.sort(rng.integers(0, 6, 400))
    want = {}
    for a in range(400):
        for b in range(a + 19, 400):
            if text[a] == text[b]:
                c = a + int(values[a : b + 1].argmin())
                first, last = want.get(c, (a, b))
                want[c] = (min(first, a), max(last, b))
    centres, first, last = compact_windows(values >> np.uint64(9) << np.uint64(9), text, 20)
    assert dict(zip(centres.tolist(), zip(first.tolist(), last.tolist()))) == want


def test_bulk_check_rules_out_unlike_windows_only():
    rng, own, other, found = random.Random(7), np.zeros((1500, 90), np.uint16), np.zeros((1500, 110), np.uint16), []
    at, at_other = np.zeros(1500, int), np.zeros(1500, int)
    for row in range(1500):
        kinds = rng.choice([12, 60, 60_000])
        mine = [rng.randrange(1, kinds) for _ in range(rng.randrange(20, 90))]
        its = list(mine)
        at[row] = at_other[row] = place = rng.randrange(len(mine))
        for _ in range(rng.randrange(16)):
            changed = rng.randrange(len(its))
            if changed > at_other[row] or row % 2:
                its[changed] = its[changed] if changed == at_other[row] else rng.randrange(1, kinds)
            else:
                its.insert(changed, rng.randrange(1, kinds))
                at_other[row] += 1
        own[row, : len(mine)], other[row, : len(its)] = mine, its
        first, last, alike = common_part(mine, its, place, int(at_other[row]), 10)
        longest = longest_part(np.array(mine, np.uint16), np.array(its, np.uint16), place, int(at_other[row]), 20, 0.8)
        found.append(longest is not None or (alike >= 0.8 and last - first + 1 >= 20))
    may, found = may_be_alike(own, other, at, at_other, 20, 0.8), np.array(found)
    assert may[found].all() and found.sum() > 300
    assert (~may).sum() > 0.5 * (~found).sum() > 50


def _prose(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_planted_passages_are_found_and_cut(spark):
    rng = random.Random(9)
    passage, rows, where = _prose(rng, 60), [], {}
    near = list(passage)
    near[20] = "changed"
    for i in range(60):
        words, at = _prose(rng, rng.randrange(150)), 0
        if i % 4 == 1:
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage if i % 8 == 1 else near
            where[i] = at
        elif i % 4 == 2:
            words += ["a", "short", "notice"] * 8
        rows.append((i, " \n".join(words).upper(), i, None))
    rows += [(100, None, 1, "x"), (101, "", 1, "x"), (None, " ".join(passage), 1, "x"), (102, rows[3][1] + " end" * 60_000, 1, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in repeated_passages(table).collect()}
    assert {i for i in got if i < 100} == set(where) - {1}
    for i in set(where) - {1}:
        assert abs(got[i].first_word - where[i]) <= 12 and abs(got[i].last_word - where[i] - 59) <= 12
        assert got[i].earlier_id < i and got[i].similarity >= 0.8
    kept = {r.doc_id: r.text for r in drop_repeated_passages(table).collect()}
    assert len(kept) == len(rows) and kept[100] is None
    for i, text, *_ in rows[:60]:
        words = text.split()
        cut = words[: got[i].first_word] + words[got[i].last_word + 1 :] if i in got else words
        assert kept[i].split() == cut


def test_nothing_repeats(spark):
    rng = random.Random(2)
    table = spark.createDataFrame([(i, " ".join(_prose(rng, 90)), 1, "x") for i in range(4)], SCHEMA)
    assert repeated_passages(table).collect() == []
    assert repeated_passages(table.where("doc_id > 10")).collect() == []
    assert drop_repeated_passages(table).count() == 4


def _found(spark, pairs: list[tuple[list[str], ...]]) -> list[bool]:
    """For each group of texts, whether its last one has a passage of an earlier one."""
    rows = [(1000 * i + n, " ".join(words), 1, "x") for n, texts in enumerate(pairs) for i, words in enumerate(texts)]
    last = 1000 * (len(pairs[0]) - 1)
    got = {r.doc_id for r in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    return [last + n in got for n in range(len(pairs))]


def test_inserted_deleted_and_replaced_words(spark):
    rng, pairs = random.Random(3), []
    for n in range(120):
        passage, at = _prose(rng, 60), rng.randrange(5, 55)
        changed = passage[:at] + ["new"] * (n % 3 > 0) + passage[at + (n % 3 < 2) :]
        pairs.append((_prose(rng, 40) + passage + _prose(rng, 40), _prose(rng, 30) + changed + _prose(rng, 50)))
    found = _found(spark, pairs)
    assert all(sum(found[kind::3]) >= 38 for kind in range(3))


def test_equal_passages_with_a_phrase_that_recurs_before_one(spark):
    rng, pairs = random.Random(4), []
    for _ in range(60):
        phrase = _prose(rng, 20)
        passage = phrase + _prose(rng, 30)
        pairs.append((_prose(rng, 40) + passage + _prose(rng, 40), _prose(rng, 40) + phrase + passage + _prose(rng, 40)))
    assert all(_found(spark, pairs))


def test_equal_passage_before_a_form_filled_in_differently(spark):
    rng, pairs = random.Random(5), []
    for _ in range(60):
        passage, form = _prose(rng, 60), _prose(rng, 60)
        filled = [[w if i % 6 else f"{copy}{w}" for i, w in enumerate(form)] for copy in "ab"]
        pairs.append(tuple(_prose(rng, 20) + passage + f for f in filled))
    assert all(_found(spark, pairs))


def test_passage_whose_earliest_holder_has_only_a_part(spark):
    rng, triples = random.Random(6), []
    for _ in range(60):
        passage = _prose(rng, 50)
        triples.append(tuple(_prose(rng, 30) + part + _prose(rng, 30) for part in (passage[:45], passage, passage)))
    assert all(_found(spark, triples))


def test_passage_like_a_later_copy_only(spark):
    rng, triples = random.Random(8), []
    for _ in range(100):
        first = _prose(rng, 60)
        second, third = list(first), list(first)
        second[19] = third[19] = "changed"
        third[39] = "too"
        triples.append(tuple(_prose(rng, 30) + passage + _prose(rng, 30) for passage in (first, second, third)))
    assert sum(_found(spark, triples)) >= 98


def test_texts_of_one_passage_and_copies_of_whole_texts(spark):
    rng = random.Random(9)
    whole, part = _prose(rng, 400), _prose(rng, 50)
    rows = [(i, " ".join(words), 1, "x") for i, words in enumerate([whole, whole, part, whole + part, part[1:], whole[200:] + part])]
    got = sorted((r.doc_id, r.first_word, r.last_word, r.earlier_id) for r in repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(1, 0, 399, 0), (3, 0, 449, 0), (5, 0, 249, 0)]
