"""Near copies among made-up texts, against a comparison of every pair."""

import random

import pytest

from mandi.llm import near_copies
from mandi.llm.near_copies import choose_bands, classes, keep_one


def grams(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets, group = [grams(t) for t in texts], list(range(len(texts)))
    links = [0] * len(texts)
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return {i: (group[i], links[i]) for i in range(len(texts))}


@pytest.mark.parametrize("block", [512, 7])
def test_classes_and_links_match_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)
    rng = random.Random(1)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]

    def change(words, n):
        words = list(words)
        for _ in range(n):
            words[rng.randrange(len(words))] = "changed"
        return " ".join(words)

    bases = [text(120) for _ in range(6)]
    texts = [None, "", " \n", "one two", "one two", "one  two three", *(change(b, rng.randrange(4)) for b in bases for _ in range(9))]
    texts += [" ".join(text(rng.randrange(5, 80))) for _ in range(20)] + [" ".join(bases[0])] * 4
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    want = brute_force(texts)
    assert {r.doc_id: (r.class_id, r.n_links) for r in classes(docs).collect()} == want
    assert {r.doc_id for r in keep_one(docs).collect()} == {i for i, (c, _) in want.items() if c == i}


def test_empty_table_and_missing_keys(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, None)], "doc_id long, text string")
    assert [tuple(r) for r in classes(docs).collect()] == [(None, None, 0)] * 2
    assert keep_one(docs).count() == 2
    assert classes(docs.limit(0)).collect() == []


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999, 128)
    assert bands * rows <= 128 and 1 - (1 - 0.8**rows) ** bands >= 0.999
