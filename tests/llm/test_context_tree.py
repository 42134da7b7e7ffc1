"""Context-tree scores of made-up texts, against the recursion written out."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mandi.llm.context_tree import DEPTH, END, score_texts


def estimate(counts, byte=None):
    """Log of the estimate for all counted bytes, or the chance of the next one."""
    log, chance = 0.0, 1.0
    for bit in range(8):
        for prefix in {b >> (8 - bit) for b in counts}:
            a, b = (sum(n for c, n in counts.items() if c >> (7 - bit) == 2 * prefix + side) for side in (0, 1))
            log += math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
        if byte is not None:
            whole = sum(n for c, n in counts.items() if c >> (8 - bit) == byte >> (8 - bit))
            half = sum(n for c, n in counts.items() if c >> (7 - bit) == byte >> (7 - bit))
            chance *= (half + 0.5) / (whole + 1)
    return log if byte is None else chance


def brute_force(train, texts):
    nodes = {}
    steps = lambda text: [(bytes([END] * DEPTH) + text + bytes([END]))[i : i + DEPTH + 1] for i in range(len(text) + 1)]
    for text in train:
        for step in steps(text):
            for d in range(DEPTH + 1):
                nodes.setdefault(step[DEPTH - d : DEPTH], Counter())[step[-1]] += 1
    weighted = {}
    for node in sorted(nodes, key=len, reverse=True):
        own = estimate(nodes[node])
        if len(node) < DEPTH:
            below = sum(w for n, w in weighted.items() if len(n) == len(node) + 1 and n[1:] == node)
            weighted[node] = max(own, below) + math.log1p(math.exp(-abs(own - below))) - math.log(2)
        else:
            weighted[node] = own

    def mixed(step, d=0):
        node, longer = step[DEPTH - d : DEPTH], step[DEPTH - d - 1 : DEPTH]
        chance = estimate(nodes.get(node, {}), step[-1])
        if d == DEPTH or longer not in nodes:
            return chance
        stop = math.exp(estimate(nodes[node]) - math.log(2) - weighted[node])
        return stop * chance + (1 - stop) * mixed(step, d + 1)

    return [sum(math.log10(mixed(step)) for step in steps(text)) for text in texts]


def test_scores_equal_the_recursion(spark):
    texts = ["the cat sat on the mat", "the cat ate the rat", "", None, "zebra the cat", "naïve — ça", "THE the", "a" * 60]
    learn = [True, True, True, True, False, False, False, True]
    docs = spark.createDataFrame(list(zip(range(8), texts, learn, strict=True)), "doc_id long, text string, learn boolean")
    rows = score_texts(docs, F.col("learn")).orderBy("doc_id").collect()
    data = [(t or "").encode() for t in texts]
    want = brute_force([d for d, l in zip(data, learn, strict=True) if l], data)
    assert [r.score for r in rows] == pytest.approx(want, rel=1e-5)
    counts = Counter(w for d, l in zip(data, learn, strict=True) if l for w in [*d.decode().lower().split(), None])
    total = sum(counts.values())
    for row, text in zip(rows, data, strict=True):
        tokens = [*text.decode().lower().split(), None]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert row.base_score == pytest.approx(base)


def test_without_rows_and_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []
    row = score_texts(docs, F.lit(None).cast("boolean")).first()
    assert row.score == pytest.approx(-3 * math.log10(256)) and row.train_tokens == 0
