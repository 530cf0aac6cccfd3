from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from claimsflow.session import create_small_df
from tests.llm import corpora
from tests.llm.corpora import (
    row_multiset,
    collect_dicts,
    make_documents_df,
    collect_and_check_passthrough,
    random_text,
    with_conflicting_columns,
)

BENCHMARK_QUESTION = random_text(900, 30)
CLEAN_DOCS = [(n, random_text(n, 240)) for n in range(30)]
# Synthetic text, deliberately corrupted for the tests.
LOW_QUALITY_DOCS = [
    (n, random_text(n, 100).upper().replace(" ", "!! ")) for n in range(30, 50)
]
INJECTED_DOCS = [
    (50, CLEAN_DOCS[0][1]),
    (51, f"{random_text(51, 120)}\n{random_text(1, 24)}"),
    (52, CLEAN_DOCS[2][1].replace("\n", " ")),
    (53, f"{random_text(53, 100)} {BENCHMARK_QUESTION}"),
]
FILTER_STAGES = corpus_pipeline.STAGES[:-1]


def make_corpus_df(spark, rows):
    return make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [{"doc_id": n, "quality": int(n < 30)} for n in range(5, 45)]
    labels += [{"doc_id": 5, "quality": 0}, {"doc_id": 6}, {"quality": 0}, labels[-1]]
    tables = {
        "documents": make_corpus_df(
            spark, CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS
        ),
        "labels": create_small_df(spark, labels, "doc_id long, quality int"),
        "benchmark": make_documents_df(
            spark, [(1, BENCHMARK_QUESTION)]
        ).withColumnRenamed("doc_id", "item_id"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_removes_expected_content(spark, folder):
    segments_df = corpus_pipeline.run(spark, folder)
    output_dir = segments_df.inputFiles()[0].rsplit("/", 2)[0]
    stage_outputs = [
        collect_dicts(spark.read.parquet(f"{output_dir}/{name}"))
        for name, _ in FILTER_STAGES
    ]
    assert [sorted(row["doc_id"] for row in rows)[30:] for rows in stage_outputs] == [
        [50, 51, 52, 53],
        [51, 52, 53],
        [51, 53],
        [51],
    ]
    assert row_multiset(stage_outputs[-1], "doc_id", "text", "n_chars") == Counter(
        (doc_id, text, len(text))
        for doc_id, text in [*CLEAN_DOCS, (51, random_text(51, 120))]
    )
    assert {row["doc_id"] for row in collect_dicts(segments_df)} == {*range(30), 51}


@pytest.mark.parametrize("name, stage", FILTER_STAGES)
def test_filter_preserves_input_columns_for_edge_case_rows(spark, folder, name, stage):
    operator_columns = (
        "score",
        "predicted",
        "removed",
        "kept_text",
        "contaminated",
        "fingerprint",
    )
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, corpora.edge_case_rows()), *operator_columns
    )
    filtered_df = stage(spark, docs_df, folder)
    assert filtered_df.dtypes == docs_df.dtypes
    rows = collect_and_check_passthrough(filtered_df)
    assert all(row[column] == column for row in rows for column in operator_columns)
    assert (12, random_text(2, 60_000)) in row_multiset(rows, "doc_id", "text")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert collect_dicts(stage(spark, make_corpus_df(spark, []), folder)) == []


@pytest.mark.parametrize("name, stage", FILTER_STAGES[:2])
def test_filter_evaluates_python_udf_once(spark, folder, name, stage):
    filtered_df = stage(spark, make_corpus_df(spark, CLEAN_DOCS), folder)
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
