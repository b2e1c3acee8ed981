"""All stages in a row, over rows that real tables hold by accident. All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline
import pytest

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture()
def folder(spark, odd_docs, tmp_path):
    good = [(100 + i, f"The boats of harbour {i} came home in the evening, and their crews told of the weather at sea.", "en", "web", 90) for i in range(40)]
    bad = [(200 + i, f"BUY {i} NOW!!! $$$ click click click {i} $$$", "en", "junk", 40) for i in range(40)]
    rows = spark.createDataFrame(good + bad + good[:3], "doc_id long, text string, lang string, source string, n_chars long")
    odd_docs.select(rows.columns).unionByName(rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(d, int(d < 200), 0) for d, *_ in good + bad]
    spark.createDataFrame(labels, LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stages_keep_the_columns_and_pass_on_odd_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        docs = docs.checkpoint()
        if name == "drop_near_copies":
            assert docs.count() == docs.distinct().count() < before
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.where("n_tokens < 2").count() == 0
    assert encoded.count() == docs.count() > 0


def test_an_empty_table_goes_through(spark, folder, no_docs):
    empty = no_docs
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, folder)
    assert empty.count() == 0
