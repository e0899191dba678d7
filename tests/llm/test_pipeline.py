"""The corpus pipeline from documents to training sequences."""

import corpus_pipeline
from usagescope.llm import identifiers


def test_stages_keep_clean_documents_and_their_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd).cache()
        assert kept.columns == docs.columns, name
        assert 0.5 * left < kept.count() <= left, name
        docs, left = kept, kept.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.where("piece = 0").count() == left


def test_one_document_of_each_group_stays(spark):
    # Made-up rows: copies with and without an id, repeated rows, and one id with two spellings of a text.
    rows = [(3, "the same text here"), (8, "the same text here"), (None, "the same text here"), (5, "quite another thing"), (5, "quite another thing")]
    rows += [(5, "Quite ANOTHER thing"), (None, "x y z"), (None, "X Y Z"), (None, "u v w"), (9, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "").collect()
    assert sorted((str(r.doc_id), (r.text or "").lower()) for r in kept) == [
        ("3", "the same text here"), ("5", "quite another thing"), ("7", ""), ("None", "u v w"), ("None", "x y z")
    ]


def test_one_copy_stays_with_all_its_columns(spark):
    rows = [(2, "one two three four", "a"), (1, "one two three four", "b"), (None, "other words are here", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert {tuple(r) for r in kept.collect()} == {rows[1], rows[2]}


def test_masking_keeps_its_rule_with_very_many_patterns(spark, monkeypatch):
    """A filter that passes everything stands for very many patterns. The texts and ids are made up for the test."""
    rows = [(k, f"please write to name{k}@mail.example.com for details") for k in range(20)]
    rows += [(99, "please write to QX-Zebra for details")]
    docs = spark.createDataFrame([(k, text, len(text)) for k, text in rows], "doc_id long, text string, n_chars long")
    monkeypatch.setattr(identifiers, "FILTER_BITS", 64)
    masked = {r.doc_id: r.text for r in corpus_pipeline.mask_personal_data(spark, docs, "").collect()}
    assert masked == {k: "please write to <email> for details" for k in range(20)} | {99: "please write to <other> for details"}
