"""Tests for the quality rule results table against metrics computed in pure Python."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest

from riskloom.llm.quality_rules import (
    MINIMAL_POLICY,
    QUALITY_RULES,
    STANDARD_POLICY,
    Policy,
    Rule,
    RuleResultsTable,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import documents, sort_rows, generate_text, with_edge_case_rows

RNG = random.Random(0)
CLEAN_TEXTS = [
    generate_text(RNG, 80, language) for language in ("north", "south", "west", "east")
]
# Deliberately low-quality texts, keyed by the rule each must fail.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(RNG, 9),
    "repeated_passages": " ".join([generate_text(RNG, 8)] * 3),
    "repeated_lines": "".join(
        f"{generate_text(RNG, 6)}\nsame line again\n" for _ in range(9)
    ),
    "many_symbols": CLEAN_TEXTS[0].replace(" ", "## "),
    "shouting": CLEAN_TEXTS[0].upper(),
    "few_letter_words": CLEAN_TEXTS[0].replace(" ", " ... "),
}
RANDOM_TEXTS = [
    "".join(RNG.choices(["a ", "é ", "a ", "\n", "#", "\r", "A "], k=k))
    for k in [60] * 200 + [100_000]
]
ROWS = with_edge_case_rows([*CLEAN_TEXTS, *LOW_QUALITY_TEXTS.values(), *RANDOM_TEXTS])


def expected_metrics(text: str | None) -> tuple:
    text_bytes = (text or "").encode()
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(byte in b"#*$%&|<>" for byte in text_bytes),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        max(Counter(words).values(), default=0),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory) -> RuleResultsTable:
    return RuleResultsTable.write(
        documents(spark, ROWS), str(tmp_path_factory.mktemp("ledger"))
    )


def test_metrics_match_reference(ledger):
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines top_word_count".split()
    assert sort_rows(ledger.rows.select(columns).collect()) == sort_rows(
        (i, *expected_metrics(text)) for i, text in ROWS
    )


def test_policies_read_only_stored_bitmask(ledger):
    results_by_id = {
        row.doc_id: row for row in ledger.apply().filter("doc_id != 1").collect()
    }
    assert all(
        results_by_id[i].kept and not results_by_id[i].failures for i in (0, 2, 3)
    )
    for doc_id, rule in enumerate(LOW_QUALITY_TEXTS, len(CLEAN_TEXTS)):
        assert (
            results_by_id[doc_id].failures & ledger.mask([rule])
            and not results_by_id[doc_id].kept
        ), rule
    for row in ledger.apply(MINIMAL_POLICY).collect():
        assert (row.kept, row.policy_version) == (
            row.n_words >= 10 and 5 * row.n_repeat_words <= row.n_words,
            "v1",
        )
    assert "Python" not in get_physical_plan(ledger.apply())


def test_ablation_matches_policy_with_rule_removed(ledger):
    def count_retained(policy: Policy) -> tuple[int, int]:
        return (
            ledger.apply(policy)
            .filter("kept")
            .selectExpr("count(*)", "sum(n_words)")
            .first()
        )

    ablations = ledger.ablations().collect()
    baseline = count_retained(STANDARD_POLICY)
    assert len(ablations) == len(QUALITY_RULES) and any(
        row.regained_documents for row in ablations
    )
    for row in ablations:
        fatal, warnings = (
            tuple(set(names) - {row.rule})
            for names in (STANDARD_POLICY.fatal, STANDARD_POLICY.warnings)
        )
        ablated = count_retained(
            replace(STANDARD_POLICY, fatal=fatal, warnings=warnings)
        )
        assert (row.regained_documents, row.regained_words) == (
            ablated[0] - baseline[0],
            ablated[1] - baseline[1],
        )


def test_results_table_persists_custom_rules_and_handles_empty_input(spark, tmp_path):
    RuleResultsTable.write(
        documents(spark, []), str(tmp_path), [Rule("long", "n_words > 5")]
    )
    results_table = RuleResultsTable.read(spark, str(tmp_path))
    policy = Policy("own", ("long",))
    assert (
        results_table.apply(policy).collect()
        == results_table.ablations(policy).collect()
        == []
    )
    with pytest.raises(ValueError, match="no rules named"):
        results_table.apply(STANDARD_POLICY)
