"""Vector codes, against k-means that compares every quarter with every entry."""

import random

import numpy as np
import pytest

from mandi.llm.vector_codes import compress


def plain(vectors):
    whole = np.floor(np.array(vectors) * 1024).astype(np.int64)
    cut = whole.reshape(len(whole), 4, -1)
    books = [cut[:256, i].copy() for i in range(4)]

    def nearest(i):
        far = np.stack([((cut[:, i] - e) ** 2).sum(1) for e in books[i]], 1)
        return far.argmin(1), far.min(1)

    for _ in range(4):
        for i in range(4):
            own, _ = nearest(i)
            for e in set(own.tolist()):
                books[i][e] = cut[own == e, i].sum(0) // (own == e).sum()
    found = [nearest(i) for i in range(4)]
    codes = ["".join(f"{own[r]:02x}" for own, _ in found) for r in range(len(whole))]
    return codes, sum(far for _, far in found).tolist(), np.stack(books)


@pytest.mark.parametrize("count,size,spread", [(1500, 16, 1.0), (3000, 8, 0.01), (40, 4, 1.0)])
def test_equals_full_comparison(spark, count, size, spread):
    rng = random.Random(count)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(30)]
    vectors = [[x + rng.gauss(0, 0.2) * spread for x in rng.choice(centres)] for _ in range(count)]
    vectors[-5:] = vectors[:5]
    rows = [(i, v, "old", "kept") for i, v in enumerate(vectors)]
    rows += [(-1, None, "", ""), (-2, [float("nan")] * size, "", ""), (-3, [None] + [0.0] * (size - 1), "", ""), (-4, [float("inf")] * size, "", "")]
    frame = spark.createDataFrame(rows, "vec_id long, v array<double>, code string, note string").repartition(5)
    coded, codebook = compress(frame, "vec_id", "v")
    got = coded.orderBy("vec_id").collect()
    codes, errors, expected = plain(vectors)
    assert [r.vec_id for r in got] == list(range(count))
    assert np.array_equal(codebook, expected)
    assert [r.error for r in got] == errors
    assert [r.code for r in got] == codes
    assert got[0].note == "kept"


def test_no_usable_vectors(spark):
    coded, codebook = compress(spark.createDataFrame([(1, None)], "vec_id long, v array<float>"), "vec_id", "v")
    assert coded.collect() == [] and coded.columns == ["vec_id", "v", "code", "error"]
    assert codebook.size == 0


def test_vectors_of_different_lengths_are_refused(spark):
    with pytest.raises(ValueError, match="one length"):
        compress(spark.createDataFrame([(1, [1.0] * 4), (2, [1.0] * 8)], "vec_id long, v array<double>"), "vec_id", "v")
