"""Periods and thresholds defined by the risk team, used as defaults for job parameters."""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Period(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date

    def holds(self, column: str) -> Column:
        """Return a predicate that checks whether a date or timestamp column falls within the period."""
        return F.expr(
            f"CAST({column} AS DATE) BETWEEN DATE '{self.first}' AND DATE '{self.last}'"
        )

    def days(self) -> list[date]:
        return [
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        ]


TRAIN_PERIOD = Period(date(2023, 1, 1), date(2024, 1, 31))
VALIDATION_PERIOD = Period(date(2024, 2, 1), date(2024, 2, 29))
TEST_PERIOD = Period(date(2024, 3, 1), date(2024, 3, 31))

SEED = 42
VELOCITY_WINDOWS = ("1h", "6h", "24h", "7d", "30d")

DEPLOYED_VERSION = "latest"
FEATURE_VERSION = "v1"
LABEL_TYPE = "default_30d"
OUTCOME_HORIZON_DAYS = 30

FRESHNESS_LIMIT_HOURS = 24
LATENESS_LIMIT_HOURS = 24

MEDIUM_RISK_THRESHOLD = 0.3
HIGH_RISK_THRESHOLD = 0.7
DECISION_THRESHOLD = 0.5
RISKY_NEIGHBOR_THRESHOLD = 0.5

PSI_DRIFT_THRESHOLD = 0.2

# A model must pass the quality gates to be deployed; once deployed, it raises an alert below the alert thresholds.
QUALITY_GATES = {"auc_roc": 0.75, "ks_statistic": 0.40, "gini_coefficient": 0.50}
ALERT_THRESHOLDS = {"auc_roc": 0.70, "ks_statistic": 0.35}
