"""Benchmark items in made-up documents, against a full alignment of every pair."""

import random

import numpy as np

from mandi.llm.decontaminate import EDITS, align, contamination, drop_contaminated


def least_edits(item, text):
    """Edits between the item and the best part of the text, by the whole table."""
    cost = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(cost[j] + 1, new[-1] + 1, cost[j - 1] + (a != b)))
        cost = new
    return min(cost)


def edited(rng, text, n):
    letters = list(text)
    for _ in range(n):
        at = rng.randrange(len(letters))
        letters[at : at + rng.randrange(2)] = rng.choice(["", "x", "yz"[: rng.randrange(1, 2)]])
    return "".join(letters)


def test_finds_what_a_full_alignment_finds(spark):
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choice("abcdeinorst") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    items = [words(rng.randrange(8, 30)) for _ in range(8)]
    texts = [None, "", "  ", words(100), items[0], f"{words(9)}  {items[1].upper()}\n", f"{items[2]} {items[2]}"]
    for i in range(60):
        item = items[i % 8]
        texts.append(f"{words(rng.randrange(20))} {edited(rng, item, rng.randrange(0, len(item) // 7))} {words(rng.randrange(20))}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, "short"), (0, items[0])], "item_id long, text string")
    got = {(r.doc_id, int(r.item_id)): r for r in contamination(docs, bench).collect()}
    want = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            edits = least_edits(item, " ".join((text or "").lower().split()))
            if edits <= int(EDITS * len(item)):
                want[i, j] = edits
    assert {k: r.edits for k, r in got.items()} == want
    place = got[5, 1]
    assert texts[5].encode()[place.start : place.end].decode().lower() == items[1]
    clean = {r.doc_id for r in drop_contaminated(docs, bench).collect()}
    assert clean == set(range(len(texts))) - {i for i, _ in want}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text that is long enough")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(docs, none).collect() == []
    assert contamination(docs.limit(0), none.union(docs)).collect() == []


def test_alignment_gives_edits_and_end():
    assert align(b"abcdef", b"xxabcdefyy", 1) == (0, 8)
    assert align(b"abcdef", b"xxabdefyy", 1) == (1, 7)
    assert align(b"abcdef", b"nothing", 2) is None
    assert np.all([align(b"ab", b"", 1) is None])
