"""Materialized training data with row counts, imputation values and cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.distribution import medians_from_ranks, rank_values_by_condition
from riskloom.operators.numbering import with_row_index
from riskloom.sources.scratch import materialize, materialize_and_measure
from riskloom.store.gaps import (
    validate_strategy,
    compute_fill_values,
    compute_fill_values_by_condition,
)
from riskloom.store.labels import LABEL_KEY

SHARD_ROWS = "spark.riskloom.trainingShardRows"
_DEFAULT_SHARD_ROWS = 100_000


def train_fold_filter(fold: int) -> str:
    """Return a SQL predicate selecting the training rows when ``fold`` is held out; -1 selects all rows."""
    return "true" if fold < 0 else f"fold != {fold}"


def _fill_none_with_zero(fills: dict[str, float | None]) -> dict[str, float]:
    return {name: value or 0.0 for name, value in fills.items()}


@dataclass(frozen=True)
class TrainingSet:
    """Training data whose ``rows`` hold the label key, ``is_default`` and the features.

    Models impute missing values with ``fills``, which are computed using the ``missing`` strategy.
    """

    rows: DataFrame
    features: tuple[str, ...]
    size: int
    defaults: int
    missing_rate: float
    missing: str

    @classmethod
    def prepare(
        cls, labelled: DataFrame, features: Sequence[str], missing: str = "median"
    ) -> TrainingSet:
        """Build a training set, raising if it has no rows or features. Features that can't be imputed fall back to zero."""
        if not features:
            raise ValueError("there are no features to train on")
        df = labelled.selectExpr(*LABEL_KEY, "is_default", *features)
        if missing == "drop":
            df = df.dropna()
        null_count_expr = " + ".join(
            f"CAST({name} IS NULL AS INT)" for name in features
        )
        df, stats = materialize_and_measure(
            df,
            size=F.expr("count(*)"),
            defaults=F.expr("count_if(is_default)"),
            gaps=F.expr(f"avg({null_count_expr})"),
        )
        if not stats["size"]:
            raise ValueError(
                "there are no training rows: no decided label in the period has usable features"
            )
        validate_strategy(missing)
        missing_rate = stats["gaps"] / len(features)
        return cls(
            df, tuple(features), stats["size"], stats["defaults"], missing_rate, missing
        )

    @cached_property
    def fills(self) -> dict[str, float]:
        """Fill values over all rows. Computed lazily, since boosting derives them along with its bins."""
        return _fill_none_with_zero(
            compute_fill_values(self.rows, self.features, self.missing)
        )

    def fills_without(self, folds: Sequence[int]) -> list[dict[str, float]]:
        """Compute fill values for each of ``folds``, excluding that fold's rows."""
        if (holdout_folds := sorted(set(folds))) == [-1]:
            return [self.fills for _ in folds]
        fold_fills = compute_fill_values_by_condition(
            self.rows,
            self.features,
            self.missing,
            [train_fold_filter(fold) for fold in holdout_folds],
        )
        return [
            _fill_none_with_zero(fold_fills[holdout_folds.index(fold)])
            for fold in folds
        ]

    def ranks_and_fills(
        self, folds: Sequence[int]
    ) -> tuple[DataFrame, list[dict[str, float]]]:
        """Return feature value ranks and :meth:`fills_without` values per holdout fold; medians reuse the ranks."""
        ranked = rank_values_by_condition(
            self.rows, self.features, [train_fold_filter(fold) for fold in folds]
        )
        if self.missing != "median":
            return ranked, self.fills_without(folds)
        return ranked, [
            _fill_none_with_zero(medians)
            for medians in medians_from_ranks(ranked, self.features, len(folds))
        ]

    def with_folds(self, num_folds: int) -> TrainingSet:
        """Add a stratified ``fold``: split each class, ordered by date and customer, into equal contiguous blocks."""
        if num_folds < 2:
            raise ValueError("cross-validation needs at least two folds")
        ranked = with_row_index(
            self.rows, ["is_default", "event_date"], ["customer_id"], "position"
        )
        non_defaults = self.size - self.defaults
        index_in_class = f"position - IF(is_default, {non_defaults}, 0)"
        class_size = f"IF(is_default, {self.defaults}, {non_defaults})"
        fold_expr = (
            f"CAST({num_folds} * ({index_in_class}) DIV {class_size} AS INT) AS fold"
        )
        return replace(
            self, rows=materialize(ranked.selectExpr(*self.rows.columns, fold_expr))
        )

    @property
    def fold(self) -> Column:
        """The ``fold`` column, or a literal 0 if no folds are assigned."""
        return F.col("fold") if "fold" in self.rows.columns else F.lit(0)

    @property
    def shard_count(self) -> int:
        """The number of shards needed to keep each roughly within the ``SHARD_ROWS`` limit."""
        return -(
            -self.size
            // int(
                self.rows.sparkSession.conf.get(SHARD_ROWS, str(_DEFAULT_SHARD_ROWS))
            )
        )

    def sharded(self, num_shards: int | None = None) -> DataFrame:
        """Hash-partition the rows into ``num_shards`` partitions (default ``shard_count``), one per ``shard``.

        Partitioning, and therefore the fit, depends only on the rows and shard count, not the cluster or input files.
        """
        num_shards = num_shards or self.shard_count
        sharded_df = self.rows.withColumn(
            "shard", F.pmod(F.xxhash64(*LABEL_KEY), num_shards).cast("int")
        )
        return sharded_df.repartitionById(num_shards, "shard").sortWithinPartitions(
            *LABEL_KEY
        )

    def describe(self) -> dict[str, Any]:
        """Return training data statistics for the run report."""
        return {
            "sample_count": self.size,
            "feature_count": len(self.features),
            "missing_rate": self.missing_rate,
            "shards": self.shard_count,
        }
