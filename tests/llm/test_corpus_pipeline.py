import os
import random

import corpus_pipeline
from spendlens.llm.tables import documents


def test_stages_on_documents(spark, sf0001):
    docs = before = documents(spark, sf0001)
    left = {}
    for name, apply in corpus_pipeline.STAGES:
        docs = apply(spark, docs, sf0001)
        assert docs.schema.names == before.schema.names
        docs = spark.createDataFrame(docs.toArrow())
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    sizes = [len(ids) for ids in left.values()]
    assert before.count() > sizes[0] > sizes[1] > sizes[2] > 0 and left["secrets"] == left["benchmark leaks"]
    items = [r.text for r in spark.read.parquet(os.path.join(sf0001, "benchmark.parquet")).collect()]
    texts = [r.text for r in docs.collect()]
    assert len(texts) > sizes[3] and not any(item in text for item in items for text in texts)


def good_text(rng, n=60):
    return " ".join(rng.choice(["the", "a", "of", *[f"{x}{y}a" for x in "bdfgklm" for y in "eiou"]]) for _ in range(n)) + "."


def test_every_stage_takes_odd_rows(spark, tmp_path):
    """Made-up rows: missing and repeated numbers, copies, empty and long texts, a source of empty texts."""
    rng = random.Random(8)
    texts = [good_text(rng) for _ in range(12)]
    rows = [(k, texts[k], "en", "a", 1) for k in range(8)]
    rows += [(None, texts[8], None, None, None), (None, texts[9], "en", "b", 1), (3, texts[10], "en", "a", 1)]
    rows += [(4, texts[4], "en", "a", 1), (None, texts[5], "en", "a", 1), (20, texts[0] + " " + good_text(rng, 2), "en", "a", 1)]
    rows += [(21, None, "en", "empty", None), (22, "", "en", "empty", 0), (23, " ".join(good_text(rng) for _ in range(3000)), "en", "a", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    folder = str(tmp_path)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, texts[11])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    apply = {name: stage for name, stage in corpus_pipeline.STAGES}
    kept = lambda name: sorted(r.text or "" for r in apply[name](spark, docs, folder).collect())
    assert kept("quality rules") == sorted(t for _, t, *_ in rows if t)
    groups = apply["near duplicates"](spark, docs, folder).collect()
    assert sorted(r.text or "" for r in groups) == sorted(["", "", *texts[:11], rows[-1][1]])
    assert {r.doc_id for r in groups if r.text == texts[5]} == {5}
    assert kept("benchmark leaks") == kept("secrets") == sorted(t or "" for _, t, *_ in rows)
    assert {r.source for r in apply["source mix"](spark, docs, folder).collect()} >= {"a"}
    for stage in apply.values():
        assert stage(spark, docs.limit(0), folder).collect() == []
