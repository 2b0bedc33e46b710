"""Credit default labels and their point-in-time join to the features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.functions import times
from riskloom.operators.latest import latest_per_key
from riskloom.operators.numbering import with_row_index
from riskloom.operators.skew import find_hot_customers
from riskloom.policy import Period
from riskloom.schemas import MODEL_FEATURES, STORED_FEATURES, require_columns
from riskloom.sources.scratch import materialize_and_measure
from riskloom.store.snapshots import join_snapshots_as_of

LABEL_KEY = ("customer_id", "event_date")
SPLITS = {
    "train": policy.TRAIN_PERIOD,
    "validation": policy.VALIDATION_PERIOD,
    "test": policy.TEST_PERIOD,
}

_LABEL_TIME = times.midnight("event_date")
_HOLDOUT_RESOLUTION = 1_000_000


def get_latest_labels(labels: DataFrame, label_column: str = "is_default") -> DataFrame:
    """Return the latest version of each label."""
    require_columns(labels, [label_column], "the label table")
    versions = labels.select(*LABEL_KEY, label_column, "created_at")
    return latest_per_key(versions, LABEL_KEY, ["created_at"]).drop("created_at")


def get_resolved_labels(labels: DataFrame) -> DataFrame:
    """Return the latest labels with a known outcome. A label is excluded if its latest version is null."""
    return get_latest_labels(labels).filter("is_default IS NOT NULL")


def build_training_dataset(
    labels: DataFrame,
    history: DataFrame,
    features: Sequence[str] = STORED_FEATURES,
    period: Period | None = None,
    label_column: str = "is_default",
) -> DataFrame:
    """Join each label to its customer's snapshot as of 00:00 on the event date, dropping unmatched labels."""
    hot_keys = find_hot_customers(labels, history)
    if period:
        labels = labels.filter(period.holds("event_date"))
        history = history.filter(f"feature_timestamp <= TIMESTAMP_NTZ '{period.last}'")
    joined_df = join_snapshots_as_of(
        get_latest_labels(labels, label_column),
        history,
        _LABEL_TIME,
        ["feature_version", *features],
        hot=hot_keys,
    )
    return joined_df.drop("created_at")


def build_labelled_dataset(
    labels: DataFrame,
    history: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    period: Period | None = None,
) -> DataFrame:
    """Return the training dataset rows with a known outcome, for model training and evaluation."""
    return (
        build_training_dataset(labels, history, features, period)
        .filter("is_default IS NOT NULL")
        .drop("feature_version")
    )


def split_by_date(df: DataFrame, splits: Mapping[str, Period] = SPLITS) -> DataFrame:
    """Add ``split``, the name of the period containing ``event_date``, and drop rows outside all periods."""
    split = F.coalesce(
        *(F.when(period.holds("event_date"), name) for name, period in splits.items())
    )
    return df.withColumn("split", split).filter("split IS NOT NULL")


def split_by_position(
    df: DataFrame, train_fraction: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Add ``split``, assigning the first ``train_fraction`` of rows (rounded down) by date and customer to training."""
    materialized_df, metrics = materialize_and_measure(df, size=F.expr("count(*)"))
    indexed_df = with_row_index(
        materialized_df, ["event_date"], ["customer_id"], "position"
    )
    train_count = int(metrics["size"] * train_fraction)
    return indexed_df.selectExpr(
        *df.columns, f"IF(position < {train_count}, 'train', 'test') AS split"
    )


def split_by_customer(
    df: DataFrame, test_fraction: float = 0.2, seed: int = policy.SEED
) -> DataFrame:
    """Add a deterministic ``split`` based only on a hash of the customer ID and ``seed``."""
    bucket_sql = f"pmod(xxhash64({int(seed)}L, customer_id), {_HOLDOUT_RESOLUTION})"
    return df.selectExpr(
        "*",
        f"IF({bucket_sql} < {round(test_fraction * _HOLDOUT_RESOLUTION)}, 'test', 'train') AS split",
    )


def audit_training_join(labels: DataFrame, history: DataFrame) -> DataFrame:
    """Count labels per month whose snapshot is missing, stale or written after the label time."""
    joined_df = join_snapshots_as_of(
        get_latest_labels(labels),
        history,
        _LABEL_TIME,
        [],
        how="left",
        hot=find_hot_customers(labels, history),
    )
    is_stale = times.exceeds_hours(
        "feature_timestamp", _LABEL_TIME, policy.FRESHNESS_LIMIT_HOURS
    )
    return joined_df.groupBy(
        F.expr(f"{times.month_of('event_date')} AS month_start")
    ).agg(
        F.expr("count(*) AS label_count"),
        F.expr("count_if(is_default IS NULL) AS undecided_count"),
        F.expr("count_if(feature_timestamp IS NULL) AS no_snapshot_count"),
        F.expr(f"count_if({is_stale}) AS stale_count"),
        F.expr(f"count_if(created_at > {_LABEL_TIME}) AS written_late_count"),
        F.expr(
            f"avg({times.hours_between('feature_timestamp', _LABEL_TIME)}) AS mean_age_hours"
        ),
    )
