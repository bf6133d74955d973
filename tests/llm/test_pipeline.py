"""The five stages on a small table with one case for each of them."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.conftest import tables_dir
from tradelens.llm.storage import stored


def test_stages_keep_clean_documents(spark):
    folder = tables_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] > 0.6 * counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == counts[4]


def test_stages_on_odd_rows(spark, documents, scratch_dir):
    rng = random.Random(1)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    one, item = text(), text()
    documents([None, "", one, one, item, text()]).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()} == {0, 2, 5}
