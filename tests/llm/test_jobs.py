"""Tests for the corpus jobs and pipeline on sample tables, edge-case rows and empty tables."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from riskloom.llm import jobs, jobs_sql
from riskloom.llm.__main__ import main
from riskloom.llm.frames import materialize
from tests.compare import assert_matches_sql, fetch_sql_rows
from tests.llm.corpus import documents, generate_text

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.mark.parametrize(
    "job, columns, sql",
    [
        (jobs.secret_spans, "doc_id n_assign n_access n_hex", jobs_sql.SECRET_COUNTS),
        (
            jobs.benchmark_overlap,
            "doc_id n_words n_hit n_items items_sha256 contaminated",
            jobs_sql.BENCHMARK_OVERLAP,
        ),
        (
            jobs.rule_verdicts,
            "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed",
            jobs_sql.TEXT_MEASURES,
        ),
        (
            jobs.near_duplicate_groups,
            "doc_id n_shingles component_id kept",
            jobs_sql.NEAR_DUPLICATE_GROUPS,
        ),
    ],
    ids=["secrets", "overlap", "rules", "duplicates"],
)
def test_jobs_match_reference_sql(spark, tiny_dir, job, columns, sql):
    assert_matches_sql(job(spark, tiny_dir).select(columns.split()), sql, tiny_dir)


@pytest.mark.parametrize(
    "job, fold, folds, predicted, truth",
    [
        (
            jobs.quality_scores,
            2,
            4,
            "predicted",
            "SELECT doc_id, quality AS value FROM labels",
        ),
        (
            jobs.predicted_languages,
            1,
            3,
            "lang_pred",
            "SELECT doc_id, lang AS value FROM documents",
        ),
    ],
    ids=["quality", "language"],
)
def test_classifiers_are_accurate_on_held_out_fold(
    spark, sample_dir, job, fold, folds, predicted, truth
):
    labels = {row["doc_id"]: row["value"] for row in fetch_sql_rows(truth, sample_dir)}
    rows = job(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    is_correct = [
        row[predicted] == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(is_correct) > 50 and sum(is_correct) >= 0.95 * len(is_correct)


def test_cli_runs_job(spark, tiny_dir, tmp_path):
    main(
        [
            "source_mix",
            tiny_dir,
            "weights={src0=1, src1=1}",
            "budget_share=0.05",
            "--result",
            f"{tmp_path}/mix",
        ]
    )
    plan = spark.read.parquet(f"{tmp_path}/mix").collect()
    assert sum(row.taken for row in plan) == pytest.approx(
        0.05 * sum(row.size for row in plan), rel=0.3
    )


def write_tables(spark, data_dir, document_rows, benchmark_rows) -> str:
    documents(spark, document_rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(benchmark_rows, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    clean = [
        (i, generate_text(rng, 100, lang), lang, f"s{i % 3}", None)
        for i, lang in enumerate(["north", "west"] * 20)
    ]
    clean += [
        (None, generate_text(rng, 20_000), None, None, None),
        (3, generate_text(rng, 50), None, "s0", 1),
    ]
    benchmark_text = generate_text(rng, 20)
    unknown_lang = [
        (50, None, None, None, None),
        (51, "", "north", "s0", 0),
        (52, "123 456", "west", "s1", 7),
    ]
    duplicates = [
        clean[0],
        (60, *clean[1][1:]),
        (61, clean[2][1] + " more", *clean[2][2:]),
    ]
    contaminated = [
        (70, f"{generate_text(rng, 50)} {benchmark_text}", "north", "s0", None)
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean + unknown_lang + duplicates + contaminated,
        [(1, benchmark_text), (None, None)],
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    known_lang, deduplicated, decontaminated, mixed = (
        Counter(row[:5] for row in df.collect()) for df in stage_dfs[1:5]
    )
    assert (known_lang, deduplicated, decontaminated) == (
        Counter(clean + duplicates + contaminated),
        Counter(clean + contaminated),
        Counter(clean),
    )
    assert set(mixed) <= set(clean) and set(mixed.values()) == {1, 2}
    assert Counter(row.doc_id for row in stage_dfs[-1].collect()) == Counter(
        row[0] for row in mixed.elements()
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.collect() == []
    )
