"""Tests for the built-in reports and the corpus pipeline on sample data and empty tables."""

import hashlib
import struct

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, assert_same_table
from tests.llm import (
    test_decontamination,
    test_exact_dedup,
    test_jaccard_join,
    test_line_dedup,
    test_lm_scoring,
    test_substring_dedup,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df
from txrisk.llm import bpe, queries, queries_sql
from txrisk.llm.tables import TABLES, open_table
from txrisk.sources.tables import table_path


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return [
        (row.doc_id, row.text)
        for row in open_table(spark, sample_dir, "documents").collect()
    ]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "near_copy_groups", "exact_copies", "url_verdicts"]
)
def test_report_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(table_path(sample_dir, table)).create_view(table)
        expected = pa.table(conn.sql(getattr(queries_sql, name.upper())))
    assert_same_table(getattr(queries, name)(spark, sample_dir).toArrow(), expected)


def test_repeated_substrings(spark, sample_dir, texts):
    expected = []
    for doc_id, kept_bytes, spans in test_substring_dedup.brute_force(
        texts, 200, keep_first=False
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                sha256(kept_bytes),
            )
        )
    assert_same_rows(queries.repeated_substrings(spark, sample_dir), expected)


def test_deduplicated_lines(spark, sample_dir, texts):
    expected = []
    for doc_id, deduped_text, n_lines, n_removed, runs in test_line_dedup.brute_force(
        texts, 1
    ):
        expected.append((doc_id, n_lines, n_removed, len(runs), deduped_text))
    assert_same_rows(queries.deduplicated_lines(spark, sample_dir), expected)


def test_language_model_scores(spark, sample_dir, texts):
    scores = queries.language_model_scores(spark, sample_dir).collect()
    held_out_ids = {row.doc_id for row in scores if row.held_out}
    assert 0.07 < len(held_out_ids) / len(texts) < 0.25
    expected = test_lm_scoring.brute_force(
        [(*row, row[0] not in held_out_ids) for row in texts], 4
    )
    assert_same_rows(
        scores,
        [
            (doc_id, not is_train, *metrics)
            for doc_id, _, is_train, *metrics in expected
        ],
    )


def test_identifies_language_of_held_out_documents(spark, larger_sample_dir):
    labeled_df = open_table(spark, larger_sample_dir, "documents")
    held_out = (
        queries.document_languages(spark, larger_sample_dir)
        .filter("held_out")
        .join(labeled_df, "doc_id")
        .collect()
    )
    assert (
        len(held_out) > 150
        and sum(row.lang == row.lang_pred for row in held_out) / len(held_out) > 0.97
    )


def test_token_round_trip(spark, sample_dir, texts):
    tokenizer, expected = bpe.load_tokenizer(), []
    for doc_id, text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(text.encode()),
            )
        )
    assert_same_rows(queries.token_round_trip(spark, sample_dir), expected)


def test_each_pipeline_stage_removes_expected_rows(spark, sample_dir):
    edge_case_df = make_docs_df(
        spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS], TABLES["documents"]
    )
    docs_df = (
        open_table(spark, sample_dir, "documents")
        .union(edge_case_df)
        .selectExpr("*", "1 AS kept", "2 AS score")
    )
    benchmark_rows = open_table(spark, sample_dir, "benchmark").collect()
    stage_rows = [docs_df.collect()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_rows.append(
            stage(
                spark, spark.createDataFrame(stage_rows[-1], docs_df.schema), sample_dir
            ).collect()
        )
        assert (
            set(stage_rows[-1]) < set(stage_rows[-2])
            and list(stage_rows[-1][0].asDict()) == docs_df.columns
        )
    raw, filtered, exact_deduped, near_deduped, decontaminated = (
        [row[:2] for row in rows] for rows in stage_rows
    )

    assert (
        all(text.strip() for _, text in filtered)
        and len(filtered) >= len(raw) - len(EDGE_CASE_ROWS) - 2
    )
    assert_same_rows(
        exact_deduped,
        [row[:2] for row in test_exact_dedup.brute_force(filtered) if row[-1]],
    )
    assert_same_rows(
        near_deduped,
        [
            row[:2]
            for row in test_jaccard_join.brute_force(exact_deduped, 5, 0.8)
            if row[-1]
        ],
    )
    assert_same_rows(
        decontaminated,
        [
            row
            for row in near_deduped
            if not test_decontamination.brute_force(row[1], benchmark_rows, 10)[2]
        ],
    )
    with_edge_cases_df = spark.createDataFrame(
        stage_rows[-1], docs_df.schema
    ).unionByName(edge_case_df, allowMissingColumns=True)
    tokenized_df = corpus_pipeline.tokenize(spark, with_edge_cases_df, sample_dir)
    assert_same_rows(
        tokenized_df.select("doc_id", "round_trips"),
        [(row[0], True) for row in [*decontaminated, *EDGE_CASE_ROWS]],
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name, schema in TABLES.items():
        make_docs_df(spark, [], schema).write.parquet(table_path(str(tmp_path), name))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
