"""The five stages of the corpus pipeline on made-up documents whose extra columns clash with names used inside."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

CLASHING = ("score", "predicted", "copies", "target", "source_size", "times", "size", "node", "component", "kept", "row", "__row", "bands")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(12)

    def prose(n):
        return " ".join("".join(rng.choice(["ba", "ko", "ri", "tu", "ne", "sa"]) for _ in range(rng.randint(2, 5))) for _ in range(n))

    texts = [prose(rng.randint(60, 150)) for _ in range(600)]
    for i in range(0, 600, 4):  # a made-up insult marks the toxic ones
        texts[i] = texts[i].replace(" ", " grumbelish snorfy ", 2)
    shared = prose(90)
    texts[101], texts[102], texts[103] = f"{texts[101]} {shared}", f"{shared} {texts[102]}", texts[101] + f" {shared} end"
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumns({c: F.lit(f"own {c}") for c in CLASHING}).write.parquet(f"{folder}/documents.parquet")
    (spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet"))
    return folder


def test_each_stage_does_its_work_and_keeps_all_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, tables).checkpoint()
        assert docs.columns == before.columns
        assert all(docs.where(F.col(c) != f"own {c}").count() == 0 for c in CLASHING)
        old, new = ({r.doc_id: r.text for r in d.select("doc_id", "text").collect()} for d in (before, docs))
        if name == "toxicity":
            assert {i for i in old if i not in new} == set(range(0, 600, 4))
        elif name == "near copies":
            assert {i for i in old if i not in new} == {103}
        elif name == "repeated passages":
            assert {i for i in old if new.get(i) != old[i]} == {102} and len(new[102]) < len(old[102]) - 300
        else:
            assert 0 < len(new) and all(new[i] == old[i] for i in new)
    pieces = pipeline.pack(spark, docs, tables)
    assert pieces.where("piece = 0").count() == docs.count()
    assert pipeline.run(spark, tables).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
