"""Tests that a saved and reloaded model gives exactly the same results as the fitted model."""

from __future__ import annotations

import random

import pytest

from riskloom.llm.language_id import LanguageIdentifier
from riskloom.llm.quality_classifier import EmbeddingSettings, QualityClassifier
from riskloom.llm.saved_models import load_model, save_model
from riskloom.llm.secret_scan import RandomnessModel
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, generate_text

SMALL_SETTINGS = EmbeddingSettings(bucket_bits=12, updates=200)


@pytest.mark.parametrize(
    "fit, apply",
    [
        (LanguageIdentifier.fit, LanguageIdentifier.identify),
        (
            lambda df: QualityClassifier.fit(
                df,
                df.selectExpr("doc_id", "doc_id % 2 AS quality"),
                settings=SMALL_SETTINGS,
            ),
            QualityClassifier.score,
        ),
        (
            lambda df: RandomnessModel.fit(
                df.selectExpr("text AS value", "lang = 'west' AS is_secret")
            ),
            lambda model, df: df.withColumn("score", model.log_ratio(df["text"])),
        ),
    ],
    ids=["language", "quality", "secrets"],
)
def test_save_load_round_trip_preserves_scores(spark, tmp_path, fit, apply):
    rng = random.Random(0)
    path = f"{tmp_path}/model.json"
    rows = [
        (i, generate_text(rng, 30, lang), lang)
        for i, lang in enumerate(["north", "west"] * 8)
    ]
    rows += [(None, text, None) for text in EDGE_CASE_TEXTS]
    docs_df = documents(spark, rows, "doc_id bigint, text string, lang string")
    fitted_model = fit(docs_df)
    save_model(spark, fitted_model, path)
    expected = apply(fitted_model, docs_df).collect()
    assert len({row.score for row in expected}) > 10
    assert sort_rows(apply(load_model(spark, path), docs_df).collect()) == sort_rows(
        expected
    )
    with pytest.raises(FileExistsError):
        save_model(spark, fitted_model, path)


def test_load_rejects_unknown_model_kind(spark, tmp_path):
    (tmp_path / "other.json").write_text('{"kind": "Forest", "parts": {}}')
    with pytest.raises(ValueError, match="known kind"):
        load_model(spark, f"{tmp_path}/other.json")
