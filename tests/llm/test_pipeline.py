"""The corpus pipeline on a small stored table."""

import corpus_pipeline
from footfall.sources.tables import read_table


def test_stages_narrow_the_corpus(spark, tiny):
    docs = before = read_table(spark, tiny, "documents").cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny).cache()
        assert set(docs.columns) == set(before.columns)
        assert 0 < docs.count() <= before.count()
        before = docs
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tiny)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.collect()}


def test_a_shared_passage_stays_in_one_document(spark, tiny, passages):
    shared = passages(50)
    docs = spark.createDataFrame([(i, f"{shared} {passages(10)}" if i else shared, 0) for i in range(3)],
                                 "doc_id BIGINT, text STRING, n_chars BIGINT")
    cut = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_passages(spark, docs, tiny).collect()}
    assert cut.keys() == {0, 1, 2} and [i for i, text in cut.items() if shared in text] == [0]
