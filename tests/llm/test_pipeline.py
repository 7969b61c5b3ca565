"""The whole chain from documents to packed windows on odd rows."""

from __future__ import annotations

import corpus_pipeline
from tests.llm import rows


def test_every_stage_passes_on_odd_rows(spark, tmp_path):
    insult = "you utter zarnok"  # made up for the test
    docs = rows.documents(spark, 120)
    toxic = spark.createDataFrame([(i, f"{rows.prose(i)} {insult}", "en", "s0", 1) for i in range(500, 560)], rows.SCHEMA)
    docs.unionByName(toxic).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(120)] + [(i, 1, 1) for i in range(500, 560)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    found = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert not found & set(range(500, 560)) and len(found & set(range(120))) > 60
    assert len(found & set(range(120, 125))) <= 1  # one text five times
    lengths = packed.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert all(r[1] <= 2048 for r in lengths)


def test_empty_tables(spark, tmp_path):
    rows.none(spark).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
