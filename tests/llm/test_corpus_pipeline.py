"""The pipeline's stages on rows made up for the tests whose ids repeat or are missing."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

ONE = "the cat sat on the mat and it was not a dog but a fox that ran to the old mill by the river with us"
TWO = "in this house we have many books that were written by people who lived far away and long before our time"
SIX = "when the rain stops they will walk up to the hill and look for the boat which left at noon from that bay"
ROWS = [(5, ONE, "a"), (5, ONE, "a"), (7, ONE, "b"), (None, ONE, "b"), (None, TWO, "a"), (None, TWO, "a"),
        (5, SIX, "b"), (9, SIX, "a")]


def test_each_dedup_stage_keeps_one_row_of_each_text(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    want = Counter([(5, ONE, "a"), (None, TWO, "a"), (5, SIX, "b")])
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        got = stage(spark, docs, "")
        assert got.columns == docs.columns and Counter(map(tuple, got.collect())) == want


def test_the_mix_takes_no_document_more_than_twice_when_ids_repeat(spark):
    rows = [(n, ONE, source) for n in range(20) for source in "abc"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter(map(tuple, corpus_pipeline.mix_sources(spark, docs, "").collect()))
    assert taken and max(taken.values()) <= 2


def test_the_whole_pipeline_keeps_clashing_columns_and_takes_an_empty_table(spark, tmp_path):
    rows = [(n, text, "a", n, 1, "x") for n, text in enumerate([ONE, ONE, TWO, SIX, "too short", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _row int, _copies int, h string")
    step = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        step = stage(spark, step, "")
        assert step.columns == docs.columns
    left = Counter(r.doc_id for r in step.collect())
    assert set(left) <= {0, 2, 3} and max(left.values()) <= 2
    docs.write.parquet(str(tmp_path / "some" / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path / "some"))
    assert Counter(r.doc_id for r in out.collect()) == left and out.where("NOT exact OR n_pieces <> size(pieces)").count() == 0
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
