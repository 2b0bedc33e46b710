"""Heuristic text quality rules, persisted as a table of per-document metrics and failure bitmasks.

The corpus is scanned once. Policies and ablations are evaluated with bitwise operations on the stored
results, so trying another policy does not require a rescan.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import segment_reduce
from riskloom.llm.frames import map_text_batches
from riskloom.llm.text import WHITESPACE, Words, group_within_texts, count_occurrences
from riskloom.sources import files

_REPEAT_WINDOW = 5
_SYMBOLS = b"#*$%&|<>"
# Each UTF-8 character has exactly one byte outside 0x80-0xBF. Code points from U+00C0 upward count as letters.
_WORD_CHARACTERS = bytes(
    code for code in range(256) if code not in WHITESPACE and not 0x80 <= code <= 0xBF
)
_LETTERS = string.ascii_letters.encode() + bytes(range(0xC3, 0x100))

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "dup_line_words",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_letter_words",
    "top_word_count",
)


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate over ``MEASUREMENTS`` that is true when a document fails the rule."""

    name: str
    fails: str


# A rule's index is its bit position in the failure bitmask.
QUALITY_RULES = (
    Rule("too_short", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule(
        "repeated_lines",
        "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_words > 10 * n_words",
    ),
    Rule("many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule("shouting", "100 * n_capitals > 50 * n_letters"),
    Rule("few_letter_words", "100 * n_letter_words < 70 * n_words"),
    Rule("odd_word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule("many_digits", "100 * n_digits > 20 * word_chars"),
    Rule(
        "one_word_dominates",
        "top_word_count > 2 AND 100 * top_word_count > 25 * n_words",
    ),
    Rule("short_lines", "n_lines > 4 AND n_words < 3 * n_lines"),
)


@dataclass(frozen=True)
class Policy:
    """A filter policy that keeps documents failing no ``fatal`` rules and at most ``tolerated`` ``warnings``."""

    version: str
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0


MINIMAL_POLICY = Policy("v1", ("too_short", "repeated_passages"))
STANDARD_POLICY = Policy(
    "v2",
    (
        *MINIMAL_POLICY.fatal,
        "repeated_lines",
        "many_symbols",
        "shouting",
        "few_letter_words",
    ),
    ("odd_word_length", "many_digits", "one_word_dominates", "short_lines"),
    tolerated=1,
)


def _measure_lines(words: Words) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    word_counts = np.diff(np.searchsorted(words.starts, ends), prepend=0)
    starts = starts[word_counts > 0]
    ends = ends[word_counts > 0]
    word_counts = word_counts[word_counts > 0]
    offsets = np.searchsorted(starts, words.bounds)
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[
        np.unique(
            group_within_texts(words.hash_spans(starts, ends), offsets),
            return_index=True,
        )[1]
    ] = False
    return {
        "n_lines": np.diff(offsets),
        "n_dup_lines": segment_reduce(is_duplicate, offsets),
        "dup_line_words": segment_reduce(word_counts * is_duplicate, offsets),
    }


def _measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    # Truncated n-grams at the end of a text each have a unique length, so they never count as repeated.
    is_repeated = count_occurrences(words.grams(_REPEAT_WINDOW), words.offsets) > 1
    in_repeated_ngram = is_repeated.copy()
    for shift in range(1, _REPEAT_WINDOW):
        in_repeated_ngram[shift:] |= is_repeated[:-shift]
    letters_per_word = segment_reduce(
        words.marks(_LETTERS), np.append(words.starts, len(words.data))
    )
    return {
        "n_words": words.counts,
        "word_chars": words.count_bytes(_WORD_CHARACTERS),
        "n_symbols": words.count_bytes(_SYMBOLS),
        "n_repeat_words": segment_reduce(in_repeated_ngram, words.offsets),
        "n_letters": segment_reduce(letters_per_word, words.offsets),
        "n_capitals": words.count_bytes(string.ascii_uppercase.encode()),
        "n_digits": words.count_bytes(string.digits.encode()),
        "n_letter_words": segment_reduce(letters_per_word > 0, words.offsets),
        "top_word_count": segment_reduce(
            count_occurrences(words.hashes, words.offsets), words.offsets, np.maximum
        ),
        **_measure_lines(words),
    }


@dataclass(frozen=True)
class RuleResultsTable:
    """A persisted table of ``doc_id``, ``MEASUREMENTS`` and a ``failures`` bitmask where bit i maps to ``rules[i]``."""

    rows: DataFrame
    rules: tuple[Rule, ...]

    @classmethod
    def write(
        cls, docs: DataFrame, folder: str, rules: Sequence[Rule] = QUALITY_RULES
    ) -> RuleResultsTable:
        """Compute metrics on each full text, evaluate the rules, and write the results and rules to a new folder.

        Words are split on ASCII whitespace and lines on line feeds. Both are compared by exact match, and blank
        lines are ignored. ``n_repeat_words`` counts words covered by a 5-gram that repeats within the text.
        All metrics are 0 for null or empty text. Each input row, including duplicates, produces one output row,
        and extra columns are ignored. A rule that evaluates to null counts as passed.
        """
        if len({rule.name for rule in rules}) != len(rules) or len(rules) > 63:
            raise ValueError("a ledger takes up to 63 rules with different names")
        schema = ", ".join(f"{name} bigint" for name in MEASUREMENTS)
        metrics_df = map_text_batches(
            docs.select("doc_id", "text"), _measure_texts, schema
        )
        failure_bits = (
            F.when(F.expr(rule.fails), 1 << bit).otherwise(0)
            for bit, rule in enumerate(rules)
        )
        failures = sum(failure_bits, F.lit(0).cast("bigint"))
        metrics_df.select(
            "doc_id", *MEASUREMENTS, failures.alias("failures")
        ).write.parquet(f"{folder}/entries")
        files.write_json(
            docs.sparkSession,
            f"{folder}/rules.json",
            [[rule.name, rule.fails] for rule in rules],
        )
        return cls.read(docs.sparkSession, folder)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> RuleResultsTable:
        """Load a results table along with the rule definitions it was written with."""
        rules = tuple(
            Rule(*entry) for entry in files.read_json(spark, f"{folder}/rules.json")
        )
        return cls(spark.read.parquet(f"{folder}/entries"), rules)

    def mask(self, names: Iterable[str]) -> int:
        """Return the bitmask for the named rules."""
        bit_by_name = {rule.name: 1 << bit for bit, rule in enumerate(self.rules)}
        if unknown := set(names) - set(bit_by_name):
            raise ValueError(f"the ledger has no rules named {sorted(unknown)}")
        return sum(bit_by_name[name] for name in set(names))

    def keeps(self, policy: Policy, failures: Column | None = None) -> Column:
        """Build a predicate for rows that pass the policy, using ``failures`` instead of the stored mask if given."""
        failures = F.col("failures") if failures is None else failures
        warning_count = F.bit_count(failures.bitwiseAND(self.mask(policy.warnings)))
        return (failures.bitwiseAND(self.mask(policy.fatal)) == 0) & (
            warning_count <= policy.tolerated
        )

    def apply(self, policy: Policy = STANDARD_POLICY) -> DataFrame:
        """Evaluate the policy and return the results with ``kept`` and ``policy_version`` columns added."""
        return self.rows.withColumns(
            {"kept": self.keeps(policy), "policy_version": F.lit(policy.version)}
        )

    def ablations(self, policy: Policy = STANDARD_POLICY) -> DataFrame:
        """Count the failing documents per ``rule``, and the documents and words recovered by disabling it.

        Rows are pre-aggregated by failure bitmask. An empty results table returns no rows.
        """
        totals_df = self.rows.groupBy("failures").agg(
            F.count("*").alias("documents"), F.sum("n_words").alias("words")
        )
        rule_bits = F.create_map(
            *(
                F.lit(item)
                for rule in self.rules
                for item in (rule.name, self.mask([rule.name]))
            )
        )
        failed_bit = F.col("failures").bitwiseAND(F.col("bit"))
        is_recovered = ~self.keeps(policy) & self.keeps(
            policy, F.col("failures") - failed_bit
        )
        return (
            totals_df.select("*", F.explode(rule_bits).alias("rule", "bit"))
            .groupBy("rule")
            .agg(
                F.sum(F.when(failed_bit != 0, F.col("documents")).otherwise(0)).alias(
                    "failing_documents"
                ),
                F.sum(F.when(is_recovered, F.col("documents")).otherwise(0)).alias(
                    "regained_documents"
                ),
                F.sum(F.when(is_recovered, F.col("words")).otherwise(0)).alias(
                    "regained_words"
                ),
            )
        )
