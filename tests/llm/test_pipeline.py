"""All stages of the corpus pipeline on one small table; all texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F


def test_all_stages_keep_clean_documents_and_columns(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(2)
    some = [f"word{i}" for i in range(400)]
    texts = {i: " ".join(rng.choices(some, k=60)) for i in range(80)}
    toxic = set(range(0, 80, 4))
    texts |= {i: f"{texts[i]} scum {texts[i]} vermin" for i in toxic}
    item = " ".join(rng.choices(some, k=12))
    texts |= {100: texts[1], 101: texts[2] + " end", 102: f"{texts[3][:90]} {item} and so on", 103: None, 104: "",
              105: "write to jo@example.org " + " ".join(rng.choices(some, k=30))}
    rows = [(7.5, i, t, f"t{i}", f"t{i}", "w", i) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "toxicity double, doc_id long, text string, row string, _text string, n_words string, n_hit long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(80)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for name, stage in pipeline.STAGES[:-1]:
        kept = pipeline.stored(stage(spark, kept, str(tmp_path)), "stage")
        assert kept.schema == docs.schema, name
    found = {r.doc_id: r for r in kept.collect()}
    clean = {i for i in texts if i not in toxic} - {100, 101, 102}
    assert clean - {103, 104} <= set(found) <= clean
    assert all(r.toxicity == 7.5 and r.row == r._text == f"t{i}" and r.n_hit == i for i, r in found.items())
    assert found[105].text.startswith("write to [EMAIL] ")
    packed = pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(found)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
