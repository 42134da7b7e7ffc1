"""Exchange of keys between blocks: whole at any number of levels, and in proportion to the blocks."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mandi.llm import context_tree, corpus_keys, repeats
from mandi.llm.arrow_text import mix
from tests.llm.test_context_tree import test_scores_equal_the_recursion as check_scores
from tests.llm.test_repeats import brute_force, made_up_texts


@pytest.fixture()
def many_blocks(monkeypatch):
    """Thirteen blocks, merged by threes of two at most: four levels."""
    monkeypatch.setattr(corpus_keys, "FAN", 2)
    for module in (repeats, context_tree):
        monkeypatch.setattr(module, "count_blocks", lambda *_: 13)


def test_repeats_are_found_over_several_levels(spark, many_blocks):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = repeats.remove_repeats(docs).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in rows] == brute_force(texts, 35)


def test_scores_stay_the_same_over_several_levels(spark, many_blocks):
    check_scores(spark)


def test_rows_grow_with_the_blocks_and_answers_are_whole(spark, monkeypatch):
    monkeypatch.setattr(corpus_keys, "FAN", 4)

    def ask(part):
        keys = np.array([int(t) for t in part.column("text").to_pylist()], np.uint64)
        yield (0, *corpus_keys.tally(mix(keys)))

    sent = {}
    for blocks in (16, 64):
        rows = [(str(i % (blocks * 40)),) for i in range(blocks * 60)]
        texts = corpus_keys.in_blocks(spark.createDataFrame(rows, "text string"), blocks)
        asked = corpus_keys.asked_by_block(texts, ask, blocks)
        finer = corpus_keys._fewer(corpus_keys._with_asker(asked), 4)
        sent[blocks] = asked.count(), finer.count()
        replies = corpus_keys.answers(asked, lambda kind, keys, counts: (keys, counts), blocks)
        got = Counter()
        for row in replies.where(F.length("keys") > 0).collect():
            got.update(dict(zip(corpus_keys.unpack_keys(row["keys"]).tolist(), corpus_keys.unpack(row["values"]).tolist(), strict=True)))
        want = Counter(mix(np.array([int(t) for (t,) in rows], np.uint64)).tolist())
        assert got == want
    assert all(large <= 4.4 * small for small, large in zip(*sent.values(), strict=True))
