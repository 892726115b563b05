"""The stages one after another on a small corpus."""

import os

import corpus_pipeline
from tests.llm.texts import DOCUMENTS, prose


def test_each_stage_takes_effect(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 2
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


def test_near_duplicates_are_judged_by_row(spark):
    base, other, unnamed = prose(1, 120), prose(2, 120), prose(3, 120)
    rows = [(7, base, "a"), (7, other, "b"), (9, f"{base} more", "c"), (None, base, "d"), (None, unnamed, "e"), (None, f"{unnamed} more", "f"),
            (4, "", "g"), (4, "", "h"), (5, "", "i"), (None, None, "j"), (None, None, "k")]
    docs = spark.createDataFrame([(*r, None) for r in rows], DOCUMENTS)
    kept = "".join(sorted(r.lang for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()))
    assert len(kept) == 6 and kept[:2] == "ab" and kept[2] in "ef" and kept[3] in "gh" and kept[4] == "i" and kept[5] in "jk"


def test_texts_between_stages_are_well_compressed(spark, data_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("all", lambda spark, docs, folder: docs)])
    files = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001")).inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
