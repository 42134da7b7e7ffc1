"""The stages of the corpus pipeline on made-up documents, odd ones included."""

import random

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in enumerate(texts)], SCHEMA)


def test_stages_keep_clean_documents_and_their_columns(spark, scratch):
    rng = random.Random(2)
    text = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    passage, item = text(60), text(40)
    texts = [text(80), None, "", "short text", f"{text(50)} {passage}", f"{passage} {text(70)}", f"{text(30)} {item} {text(30)}", text(400)]
    texts += [texts[0], texts[7] + " end"]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, texts)

    kept = pipeline.drop_near_copies(spark, docs, scratch)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {4, 5, 6} <= ids and len(ids & {0, 8}) == 1 and len(ids & {7, 9}) == 1

    cut = {r.doc_id: r for r in pipeline.cut_repeats(spark, docs.where("doc_id < 8"), scratch).collect()}
    assert len(cut) == 8 and passage not in cut[4].text and passage not in cut[5].text
    assert cut[4].n_chars == len(cut[4].text) and cut[7].text == texts[7] and cut[1].text is None

    clean = pipeline.drop_benchmarks(spark, docs, scratch)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(range(10)) - {6}
    assert pipeline.encode_text(spark, docs, scratch).count() == 10


def test_stages_on_an_empty_table(spark, scratch):
    spark.createDataFrame([(1, "one two three")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, ["x"]).limit(0)
    for _, stage in pipeline.STAGES[1:]:
        assert stage(spark, docs, scratch).collect() == []
