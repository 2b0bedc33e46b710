"""SQL expressions for cleaning values and mapping scores to decisions."""

from __future__ import annotations

from collections.abc import Iterable

from riskloom import policy

RISK_LEVELS = ("low", "medium", "high")
_MIN_PSI_SHARE = 0.0001
_ID_LENGTH = 40


def double_literal(value: float | None) -> str:
    """Format a Python number as a SQL double literal; a bare ``0.3`` would be parsed as a decimal."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def string_array_literal(names: Iterable[str]) -> str:
    """Format column names as a SQL array of string literals."""
    return "array({})".format(", ".join(f"'{name}'" for name in names))


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return f"IF(abs(CAST({value} AS DOUBLE)) < CAST('inf' AS DOUBLE), {value}, NULL)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def normalize_text(text: str) -> str:
    """Trim and lowercase text for comparison."""
    return f"lower(trim({text}))"


def stable_id(*parts: str) -> str:
    """Hash ``parts`` into a short, deterministic id that is stable across reruns."""
    fields = ", ".join(f"CAST({part} AS STRING)" for part in parts)
    return f"left(sha2(to_json(array({fields})), 256), {_ID_LENGTH})"


def risk_level(score: str) -> str:
    """Map a score to 'low', 'medium' or 'high'. A score equal to a threshold gets the higher level."""
    return (
        f"CASE WHEN {score} < {policy.MEDIUM_RISK_THRESHOLD}D THEN 'low' "
        f"WHEN {score} < {policy.HIGH_RISK_THRESHOLD}D THEN 'medium' WHEN {score} IS NOT NULL THEN 'high' END"
    )


def predicts_default(score: str) -> str:
    """Check whether a score is at or above the decision threshold."""
    return f"({score} >= {policy.DECISION_THRESHOLD}D)"


def confidence(score: str) -> str:
    """Return the value reported as confidence in scoring responses: 1 at a score of 0.5, 0 at a score of 0 or 1."""
    return f"(1D - 2D * abs(0.5D - {score}))"


def psi_term(current_share: str, baseline_share: str) -> str:
    """Return one bin's population stability index (PSI) term. Shares are clamped to a minimum so empty bins count."""
    current, baseline = (
        f"greatest({share}, {_MIN_PSI_SHARE}D)"
        for share in (current_share, baseline_share)
    )
    return f"(({current} - {baseline}) * ln({current} / {baseline}))"
