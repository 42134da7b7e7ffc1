"""Long repeated byte strings, against a count of all strings of made-up texts."""

import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mandi.llm import long_matches
from mandi.llm.long_matches import corpus_order, parse, remove_long_matches


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    result = []
    for d in data:
        gone = bytearray(len(d) + 1)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(d)))
        result.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return result


def made_up_texts():
    """Random letters with planted repeats, periods, small edits and accented characters."""
    rng = random.Random(3)
    text = lambda n, letters="abcdefghij klmnopqré": "".join(rng.choice(letters) for _ in range(n))
    shared, edge = text(900), text(200, "abcdef")
    texts = [None, "", "short", text(199), edge, f"{text(30)}{edge}{text(70)}", edge[:199] + "z", shared, f"{text(300)}{shared}{text(11)}",
             f"{shared[:400]}!{shared[401:]}", f"{text(50)}{shared[300:650]}{text(5)}{shared[100:420]}", "a" * 450, "a" * 230 + text(40),
             "ab" * 150, "ba" * 120 + text(9), "xyz " * 70, text(4000, "ab"), text(2500)]
    return texts + [text(rng.randrange(150, 700)) for _ in range(25)] + [texts[8]] * 3 + [texts[17][i * 90 :] for i in range(1, 6)]


@pytest.mark.parametrize("blocks", [1, 7])
def test_removes_exactly_the_bytes_of_repeated_strings(spark, monkeypatch, blocks):
    monkeypatch.setattr(long_matches, "count_blocks", lambda *_: blocks)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "old", 5) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes string, block int")
    rows = remove_long_matches(docs).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.text or b"")) for r in rows] == brute_force(texts, 200)
    assert rows[0].text is None and rows[0].block == 5


def test_strings_stand_in_the_order_of_their_bytes():
    texts = made_up_texts()
    parsed = parse(pa.array(texts), 200)
    data = parsed.data.tobytes()
    starts = np.array([i for a, b in zip(parsed.offsets, parsed.offsets[1:]) for i in range(a, b - 199)])
    ordered = [data[i : i + 200] for i in starts[corpus_order(parsed, starts, 200)].tolist()]
    assert ordered == sorted(ordered)


def test_only_suffixes_that_share_a_rank_are_sorted_again(monkeypatch):
    sorted_, pair_order = [], long_matches._pair_order
    monkeypatch.setattr(long_matches, "_pair_order", lambda high, low: sorted_.append(len(high)) or pair_order(high, low))
    rng = random.Random(5)
    phrases = [bytes(rng.choices(b"abcdefgh", k=rng.randrange(1, 190))) for _ in range(60)]
    phrases += [phrases[0][3:], b"a" * 150, b"ba" * 60]
    offsets = np.cumsum([0, *map(len, phrases)])
    ranks = long_matches.suffix_ranks(np.frombuffer(b"".join(phrases), np.uint8), offsets, 200)
    suffixes = [p[i:] for p in phrases for i in range(len(p))]
    ordered = sorted(suffixes)
    assert ranks.tolist() == [bisect_left(ordered, s) for s in suffixes]
    assert sum(sorted_) < 2 * len(suffixes)


def test_pairs_too_large_for_one_number_are_ordered_too():
    rng = np.random.default_rng(2)
    for top in (9, 1 << 40):
        high, low = rng.integers(top - 5, top, (2, 300))
        assert long_matches._pair_order(high, low).tolist() == np.lexsort((low, high)).tolist()


def test_empty_table(spark):
    assert remove_long_matches(spark.createDataFrame([], "text string")).collect() == []
