"""Spelling variants, against a comparison of all pairs of made-up words."""

import random
from collections import Counter

import pytest

from mandi.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(words):
    n = {w: c for w, c in Counter(w for w in words if w).items() if len(w) >= 5 and c >= 3}
    near = {w: sorted((-n[v], v) for v in n if one_edit(w, v)) for w in n}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 2 * n[w] else None for w in n}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def made_up_words():
    rng = random.Random(11)
    words = ["".join(rng.choice("ab") for _ in range(rng.randrange(4, 9))) for _ in range(900)]
    words += ["".join(rng.choice("abcdefé×") for _ in range(5)) for _ in range(300)] * 3
    stem = "misspelling"
    for i in range(len(stem)):
        words += [stem[:i] + stem[i + 1 :], stem[:i] + "x" + stem[i:], stem[:i] + "é" + stem[i + 1 :]] * (3 + i)
    words += [stem] * 90 + ["a" * 3000] * 3 + ["a" * 2999] * 7 + ["aaaa", None, ""] * 4
    return words


@pytest.mark.parametrize("range_words", [1 << 16, 40])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, range_words):
    monkeypatch.setattr(spelling, "RANGE_WORDS", range_words)
    words = made_up_words()
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    rows = spelling.spelling_forms(frame).collect()
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n) for r in rows) == brute_force(words)


def test_runs_of_letters(spark):
    texts = [(1, "It's ÀÉ-Straße42 naïve_ABCK", "kept"), (2, None, "x"), (3, "", "x"), (4, "12 34", "x")]
    rows = spelling.letter_runs(spark.createDataFrame(texts, "doc_id long, text string, word string")).collect()
    assert [r.word for r in rows] == ["it", "s", "ÀÉ", "straße", "naïve", "abc"] and {r.doc_id for r in rows} == {1}


def test_no_words(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string")).collect() == []
