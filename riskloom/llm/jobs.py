"""Corpus jobs that each apply one operator to the full ``documents`` table and return per-document results."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import personal_data, quality_rules, secret_scan
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.language_id import LanguageIdentifier
from riskloom.llm.language_model import score_texts
from riskloom.llm.minhash import MinHash
from riskloom.llm.mixing import SourceWeights, plan_mix, with_document_weights
from riskloom.llm.near_duplicates import find_near_duplicates
from riskloom.llm.quality_classifier import QualityClassifier
from riskloom.llm.spans import Detector, format_spans, filter_spans_by_kind
from riskloom.llm.token_files import read_documents, write_token_files
from riskloom.llm.tokenizing import Vocabulary
from riskloom.sources.inputs import read_table, read_tables
from riskloom.sources.scratch import resolve_output_dir

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
BUDGET_SHARE = 1.5
TOKENIZER_FILE = "byte_bpe_50k.json"


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` modulo ``num_folds`` equals ``fold``. Null IDs match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _build_span_report(spans_df: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Report match counts and a digest for the rule-based detectors, plus the offsets of all spans."""
    spans = F.col("spans")
    kinds = [detector.kind for detector in detectors]
    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(spans, kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(spans, *kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Score every document with an interpolated n-gram model trained on 80% of the corpus."""
    scores = score_texts(
        read_table(spark, data_dir, "documents"), ~in_fold(1, 5), order
    )
    return scores.selectExpr(
        "doc_id",
        "NOT trained AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known credential patterns and random-looking tokens."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.RandomnessModel.fit(secret_scan.bootstrap_samples(docs))
    return _build_span_report(
        secret_scan.find_secrets(docs, model), secret_scan.SECRET_DETECTORS
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document's quality with a classifier trained on 75% of the labels."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    held_out = in_fold(2, 4)
    scored = QualityClassifier.fit(docs, labels.filter(~held_out)).score(docs)
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str, span: int = 10) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the benchmark items they match."""
    contamination = find_contamination(
        *read_tables(spark, data_dir, "documents", "benchmark"), span
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        "contaminated",
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: SourceWeights = SOURCE_WEIGHTS,
    budget_share: float = BUDGET_SHARE,
) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    weighted_docs = with_document_weights(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    plan = plan_mix(weighted_docs.drop("text"), weights, budget_share)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(
    spark: SparkSession, data_dir: str, protected: Sequence[str] = ()
) -> DataFrame:
    """Detect PII (personal addresses and numbers) and the terms that disclose it."""
    docs = read_table(spark, data_dir, "documents")
    disclosures = personal_data.measure_disclosure(
        docs, protected, min_disclosure=personal_data.GENERALISATION_THRESHOLD
    )
    replacements = personal_data.choose_replacements(disclosures)
    return _build_span_report(
        personal_data.sanitise(docs, replacements, protected),
        personal_data.PII_DETECTORS,
    )


def rule_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quality rule results and evaluate every document against the minimal and standard policies."""
    results_dir = f"{resolve_output_dir(spark, output_dir)}/rule_ledger"
    rule_results = quality_rules.RuleResultsTable.write(
        read_table(spark, data_dir, "documents"), results_dir
    )
    return rule_results.apply(quality_rules.STANDARD_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~rule_results.keeps(quality_rules.MINIMAL_POLICY)).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Label every document with the smallest ID in its near-duplicate cluster."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words, threshold)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer: str | None = None
) -> DataFrame:
    """Write token files, then read them back to return each document's offset and checksum.

    ``tokenizer`` is the path to a tokenizer file and defaults to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    tokens_dir = f"{resolve_output_dir(spark, output_dir)}/tokens"
    vocabulary = Vocabulary.load(
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    write_token_files(docs, tokens_dir, vocabulary)
    return read_documents(spark, tokens_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_checksums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Export all documents to token files and verify them by reading them back."""
    return export_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer
    )
