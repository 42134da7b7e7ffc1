"""Repeated passages, against a count of all windows of made-up texts."""

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from mandi.llm.repeats import remove_repeats


def brute_force(texts, window):
    words = [(t or "").replace("\t", " ").replace("\n", " ").split(" ") for t in texts]
    words = [[w for w in t if w] for t in words]
    seen = Counter(tuple(t[i : i + window]) for t in words for i in range(len(t) - window + 1))
    result = []
    for t in words:
        gone = set()
        for i in range(len(t) - window + 1):
            if seen[tuple(t[i : i + window])] > 1:
                gone.update(range(i, i + window))
        result.append((len(t), len(gone), " ".join(w for i, w in enumerate(t) if i not in gone)))
    return result


def made_up_texts():
    """Random words from a small vocabulary with planted repeats, runs and periods."""
    rng = random.Random(5)
    text = lambda n, v=400: " ".join(f"w{rng.randrange(v)}" for _ in range(n))
    shared, near = text(60), text(35)
    texts = [None, "", "short", text(34), shared, f"{text(20)} {shared}\n{text(9)}", f"{text(50)}\t{shared} {text(3)} {shared}",
             f"{text(40)} {near} {text(40)}", f"{text(11)} {near}", "a " * 90, "a " * 36 + text(5), "a b " * 40, "b a " * 33 + text(8), "x y z " * 30, text(3000, 5), text(500, 2)]
    return texts + [text(rng.randrange(30, 200)) for _ in range(30)] + [texts[7]] * 3 + [text(200, 2) for _ in range(5)]


def test_removes_exactly_the_words_in_repeated_windows(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    rows = remove_repeats(docs).orderBy("doc_id").collect()
    got = [(r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in rows]
    assert got == brute_force(texts, 35)
    assert rows[0].text is None


def test_empty_table_and_texts_without_repeats(spark):
    docs = spark.createDataFrame([], "text string, block int")
    assert remove_repeats(docs).collect() == []
    row = remove_repeats(spark.createDataFrame([("  one\n two ", 7)], "text string, block int")).first()
    assert (row.text, row.block, row.n_words, row.n_removed) == ("  one\n two ", 7, 2, 0)
