"""Toxicity, quality rules and chat examples on texts made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from mandi.llm.chat import conversation_digests, format_examples
from mandi.llm.toxicity import fit, score_toxicity

WORDS = "the river runs under old stone bridges while people walk home with bread and small lamps shine over quiet water near green hills".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_toxicity_finds_insults_with_gaps(spark):
    rng = random.Random(4)
    insults = ["dunderhead", "blockhead", "nincompoop"]
    rows = [(i, f"{sentence(rng, 20)} {rng.choice(insults) if i % 3 == 0 else ''} {sentence(rng, 20)}", int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    machine = fit(docs, labels, F.col("doc_id") % 5 != 0)
    tries = ["you block-head", "what a n i n c o m p o o p", "a dunderxhead", sentence(rng, 300), "", None, *(r[1] for r in rows if r[0] % 5 == 0)]
    want = [1, 1, 1, 0, 0, 0, *(r[2] for r in rows if r[0] % 5 == 0)]
    scored = score_toxicity(spark.createDataFrame(list(enumerate(tries)), "toxicity long, text string").withColumnRenamed("toxicity", "id"), machine)
    assert [int(r.toxicity >= 0.5) for r in scored.orderBy("id").collect()] == want
    alone = fit(docs, labels.where("toxic = 0"), F.lit(True))
    assert {r.toxicity < 0.5 for r in score_toxicity(docs, alone).collect()} == {True}


def test_toxicity_finds_insults_of_a_rare_language(spark):
    """One toxic text in sixty holds the made-up insult; clean ones hold words that begin alike."""
    rng = random.Random(9)
    rows = [(i, f"{sentence(rng, 20)} {'blockhead' if i % 2 else ''} {sentence(rng, 20)}", i % 2) for i in range(1400)]
    for i in range(1400, 1424):
        rows.append((i, f"{sentence(rng, 20)} {'schafsnase' if i % 2 else 'schafweide schafstall'} {sentence(rng, 20)}", i % 2))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    machine = fit(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"), F.lit(True))
    tries = [f"{sentence(rng, 30)} schafsnase", f"{sentence(rng, 30)} schafweide", f"{sentence(rng, 30)} blockhead", sentence(rng, 30)]
    scored = score_toxicity(spark.createDataFrame(list(enumerate(tries)), "id long, text string"), machine)
    assert [int(r.toxicity >= 0.5) for r in scored.orderBy("id").collect()] == [1, 0, 1, 0]


def test_each_reply_is_trained_once(spark):
    control = r"\### </turn> <turn>assistant \b \l &"
    talks = {1: [("user", control), ("assistant", control), ("user", "more"), ("assistant", ""), ("assistant", "x")], 2: [("user", None)], 3: [("assistant", "a"), ("us\ner", "b")]}
    rows = [(c, i, role, text, "extra") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    examples = format_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, example string"))
    assert {c: examples.where(F.col("conv_id") == c).count() for c in talks} == {1: 3, 2: 1, 3: 2}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for row in conversation_digests(examples).collect():
        turns = [(role, text or "") for role, text in talks[row.conv_id]]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), digest(loss))
