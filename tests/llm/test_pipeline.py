from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from airtime.llm.corpus import read_table
from airtime.llm.quality import fit_quality_rules, score_quality
from airtime.scratch import materialize
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    WORD_BPE,
    documents,
    library_ids,
    make_edge_case_documents,
    make_prose,
    words,
)

BENCHMARK_ITEM = " ".join(words(30, 7))

# "grumblefink" is a made-up toxic term for the tests.
TOXIC_DOCS = {
    doc_id: f"grumblefink {make_prose(80, doc_id)} grumblefink"
    for doc_id in range(100, 130)
}
LOW_QUALITY_DOCS = {
    doc_id: make_prose(80, doc_id).replace(" ", "### ") for doc_id in range(130, 160)
}
CLEAN_DOCS = {doc_id: make_prose(80, doc_id) for doc_id in range(160, 260)}
DUPLICATE_DOCS = {300: CLEAN_DOCS[160], 301: f"{CLEAN_DOCS[161]} One more."}
CONTAMINATED_DOCS = {
    400: f"{make_prose(50, 400)} {BENCHMARK_ITEM}. {make_prose(20, 401)}"
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        spark,
        TOXIC_DOCS | LOW_QUALITY_DOCS | CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS,
    )
    docs_df = docs_df.selectExpr(
        "*", "'xx' AS lang", "'test' AS source", "bigint(len(text)) AS n_chars"
    )
    labels = [
        (n, int(n not in LOW_QUALITY_DOCS), int(n in TOXIC_DOCS))
        for n in TOXIC_DOCS | LOW_QUALITY_DOCS | CLEAN_DOCS
    ]
    tables = {
        "documents": docs_df,
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": documents(spark, {1: BENCHMARK_ITEM}).toDF("item_id", "text"),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_filter_drops_only_its_target_documents(spark, folder):
    docs_df = read_table(spark, folder, "documents")
    for (name, stage), dropped in zip(
        corpus_pipeline.STAGES,
        (TOXIC_DOCS, LOW_QUALITY_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS),
    ):
        filtered_df = materialize(stage(spark, docs_df, folder), name)
        assert filtered_df.dtypes == docs_df.dtypes
        expected = [row for row in docs_df.collect() if row.doc_id not in dropped]
        assert sorted(filtered_df.collect()) == sorted(expected)
        docs_df = filtered_df


def test_pipeline_packs_only_clean_documents(spark, folder):
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == set(
        CLEAN_DOCS
    )


def expected_edge_case_rows(stage_name: str, spark, folder: str) -> list[tuple]:
    if stage_name == "near_dedup":
        return [*dict(EDGE_CASE_ROWS).items()]
    if stage_name == "quality":
        tables = (read_table(spark, folder, name) for name in ("documents", "labels"))
        rules = fit_quality_rules(*tables)
        scored_rows = score_quality(documents(spark, EDGE_CASE_ROWS), rules).collect()
        return [row[:2] for row in scored_rows if row.score >= 0.5]
    return EDGE_CASE_ROWS


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_each_filter_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    docs_df = make_edge_case_documents(spark)
    result_df = materialize(stage(spark, docs_df, folder), name)
    row_counts = Counter(row[:2] for row in result_df.collect())
    assert (
        row_counts == Counter(expected_edge_case_rows(name, spark, folder))
        and row_counts[4, LONG_TEXT] == 1
    )
    assert result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), folder).collect() == []


def test_packing_handles_edge_case_rows_and_empty_input(spark, folder):
    docs_df = make_edge_case_documents(spark)
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += len(library_ids(WORD_BPE, text)) + 1
    packed_df = corpus_pipeline.packed(spark, docs_df, folder)
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == expected
    assert corpus_pipeline.packed(spark, docs_df.limit(0), folder).collect() == []
