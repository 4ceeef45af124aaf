"""Test each stage of the corpus pipeline. The injected documents and their details are synthetic."""

from pyspark.sql import functions as F

import corpus_pipeline
from arpent.llm.corpus import read_corpus_table
from arpent.sources.workspace import stage
from tests.llm.support import make_corpus, sort_rows, read_sample_table, count_shuffles
from tests.support import get_test_data_dir, collect_rows


def run_stages(spark, docs) -> list:
    results = []
    for _, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, get_test_data_dir("sf0.001")))
        results.append(docs)
    return results


def test_each_stage_affects_only_targeted_rows(spark):
    texts = dict(collect_rows(read_sample_table("documents"), "doc_id", "text"))
    labels = collect_rows(read_sample_table("labels"), "doc_id", "quality")
    good_texts = {texts[doc_id] for doc_id, quality in labels if quality}
    good_texts = {text for text in good_texts if set(text).isdisjoint("0123456789")}
    long_text, *others = sorted(good_texts, key=lambda text: (-len(text), text))[:61:20]
    rows = [
        (1, long_text),
        (2, long_text + " the"),
        (3, others[0]),
        (4, others[0] + "\n"),
        (5, None),
        (6, ""),
        (7, others[1] + " me@mail.example"),
        (7, others[1] + " me@mail.example"),
        (None, others[2]),
    ]
    declared_lang = F.when(F.col("doc_id").isNull() | (F.col("doc_id") != 2), "en")
    documents = make_corpus(spark, rows).withColumn("lang", declared_lang)
    *filtered, packed = run_stages(spark, documents)
    assert [
        [doc_id for (doc_id,) in sort_rows(collect_rows(docs, "doc_id"))]
        for docs in filtered
    ] == [
        [1, 2, 3, 4, 7, 7, None],
        [1, 2, 4, 7, None],
        [1, 4, 7, None],
        [1, 4, 7, None],
    ]
    assert all(docs.dtypes == documents.dtypes for docs in filtered)
    expected = make_corpus(
        spark, [rows[0], rows[3], (7, others[1] + " [EMAIL]"), rows[-1]]
    )
    assert sort_rows(collect_rows(filtered[-1])) == sort_rows(
        collect_rows(expected.withColumn("lang", declared_lang))
    )
    assert set(collect_rows(packed, "doc_id")) == {(1,), (4,), (7,), (None,)}


def test_pipeline_handles_empty_corpus(spark, data_dir):
    documents = read_corpus_table(spark, get_test_data_dir("sf0.001"), "documents")
    documents.limit(0).write.parquet(f"{data_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, data_dir)
    assert packed.isEmpty() and packed.columns[-2:] == ["sequence_id", "offset"]


def test_near_duplicate_removal_shuffles_rows_and_keys_once_each(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    documents = make_corpus(
        spark, [(1, "the same words"), (2, "The same words"), (None, "others")]
    )
    deduplicated = corpus_pipeline.drop_near_copies(
        spark, documents, get_test_data_dir("sf0.001")
    )
    assert {row.doc_id for row in deduplicated.collect()} == {1, None}
    assert count_shuffles(deduplicated) == 2
