"""Planted documents on their way through all stages; all texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from shopwright.session import run_dir


def _prose(seed, n=120):
    pick = random.Random(seed)
    syllables = ["ba", "ke", "li", "mo", "nu", "pa", "re", "si", "to", "vu"]
    lines = []
    for _ in range(n // 12):
        words = ["".join(pick.choices(syllables, k=pick.randrange(2, 5))) for _ in range(9)]
        lines.append(" ".join(["the", *words[:5], "and", *words[5:], "of"]) + ".")
    return "\n".join(lines)


def test_planted_documents_end_where_they_should(spark):
    question = "in the old shop near the river she sold 3 pens and 5 pads for the school and took one note home"
    clean = {k: _prose(k) for k in range(1, 21)}
    texts = list(clean.items()) + [
        (101, clean[1]), (102, clean[2].replace("and", "or", 1)),  # an exact and a near copy
        (103, _prose(50) + "\n" + question + "\n" + _prose(51)), (104, _prose(52) + "\n" + question.replace("3", "8") + "\n" + _prose(53)),
        (105, "spam " * 200), (106, "too short"), (107, ""), (108, None)]
    columns = "doc_id long, text string, lang string, source string, copies string, shard string, id string"
    rows = [(k, text, "en" if k % 2 else None, "src0" if k % 3 else "src1", "c", "s", "i") for k, text in texts]
    root = run_dir(spark, "pipeline_test")
    spark.createDataFrame(rows, columns).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")

    docs, kept = corpus_pipeline.jobs.documents(spark, root), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, root).write.parquet(f"{root}/{number}")
        columns, docs = docs.columns, spark.read.parquet(f"{root}/{number}")
        assert set(docs.columns) - {"n_bytes"} == set(columns)
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert kept["quality rules"] == set(clean) | {101, 102, 103, 104}
    assert kept["near duplicates"] == set(clean) | {103, 104}
    assert kept["benchmark leaks"] == set(clean)
    assert kept["shards"] == kept["source mix"] <= set(clean)
    assert docs.where("copies = 'c' and id = 'i' and shard != 's'").count() == docs.count()


def test_an_empty_corpus_gives_no_shards(spark):
    root = run_dir(spark, "pipeline_test")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, "a question")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0
