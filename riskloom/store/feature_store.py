"""The feature store's five tables and two views."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import policy, schemas
from riskloom.functions import times
from riskloom.functions.values import risk_level, stable_id
from riskloom.operators.latest import latest_per_key_wide
from riskloom.policy import Period
from riskloom.sources.inputs import read_table
from riskloom.sources.layout import hash_bucket_filter, partition_by_hash, epoch_day_sql
from riskloom.sources.tables import DailyOverwriteTable, KeyedTable
from riskloom.store.labels import LABEL_KEY, build_training_dataset
from riskloom.store.snapshots import (
    SNAPSHOT_KEY,
    VERSIONED_FEATURES,
    get_latest_snapshots,
    nullify_non_finite,
)

_CUSTOMER_BUCKETS = 8
_CUSTOMER_LAYOUT = partition_by_hash("customer_id", _CUSTOMER_BUCKETS)
_SNAPSHOT_LAYOUT = replace(
    _CUSTOMER_LAYOUT,
    derived={**_CUSTOMER_LAYOUT.derived, "_day": epoch_day_sql("feature_timestamp")},
)


class FeatureStore:
    """Tables of snapshots, labels, predictions and monitoring metrics, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.customer_features = KeyedTable(
            spark,
            f"{root}/customer_features",
            schemas.CUSTOMER_FEATURES,
            SNAPSHOT_KEY,
            ["created_at"],
            layout=_SNAPSHOT_LAYOUT,
        )
        self.labels = KeyedTable(
            spark, f"{root}/labels", schemas.LABELS, LABEL_KEY, ["created_at"]
        )
        self.model_predictions = KeyedTable(
            spark,
            f"{root}/model_predictions",
            schemas.MODEL_PREDICTIONS,
            ["prediction_id"],
        )
        self.feature_drift_metrics = DailyOverwriteTable(
            spark,
            f"{root}/feature_drift_metrics",
            schemas.FEATURE_DRIFT_METRICS,
            "metric_date",
        )
        self.model_performance_metrics = DailyOverwriteTable(
            spark,
            f"{root}/model_performance_metrics",
            schemas.MODEL_PERFORMANCE_METRICS,
            "metric_date",
        )

    @property
    def tables(self) -> dict[str, KeyedTable | DailyOverwriteTable]:
        """The five tables by name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, (KeyedTable, DailyOverwriteTable))
        }

    def create(self) -> None:
        """Create the tables that don't exist yet."""
        for table in self.tables.values():
            table.create()

    def load_snapshots(self, snapshots: DataFrame, *, unique: bool = False) -> None:
        """Upsert snapshots, keeping the entire row with the latest ``created_at`` regardless of load order."""
        self.customer_features.upsert(_prepare_snapshots(snapshots), unique=unique)

    def load_history(self, history: DataFrame) -> None:
        """Like :meth:`load_snapshots`, for a materialized table: scans it several times but shuffles it only once."""
        table = self.customer_features
        table.upsert(
            latest_per_key_wide(
                _prepare_snapshots(history), table.key, table.precedence
            ),
            unique=True,
        )

    def snapshots_on(self, days: Iterable[date]) -> DataFrame:
        """Return the snapshots timestamped 00:00 on ``days``, skipping loads that cover only other days."""
        epoch_days = [(day - date(1970, 1, 1)).days for day in days]
        at_midnight = F.expr(
            f"feature_timestamp = {times.midnight('CAST(feature_timestamp AS DATE)')}"
        )
        return self.customer_features.read(
            where=F.col("_day").isin(epoch_days) & at_midnight
        )

    def restate_snapshots(self, snapshots: DataFrame, days: Iterable[date]) -> None:
        """Overwrite stored snapshots by key. The input must have unique keys and be timestamped 00:00 on ``days``.

        Columns missing from ``snapshots`` keep their stored values. ``created_at`` is set to the later
        of the current time and the stored value, so the new rows always take precedence.
        """
        missing_columns = [
            name for name in VERSIONED_FEATURES if name not in snapshots.columns
        ]
        existing_df = self.snapshots_on(days).select(
            *SNAPSHOT_KEY, *missing_columns, "created_at"
        )
        created_at = F.greatest("created_at", F.expr(times.utc_now()))
        merged_df = snapshots.join(existing_df, list(SNAPSHOT_KEY), "left")
        self.load_snapshots(merged_df.withColumn("created_at", created_at), unique=True)

    def load_labels(self, labels: DataFrame) -> None:
        """Upsert labels, keeping the row with the latest ``created_at`` for each key."""
        self.labels.upsert(_with_defaults(labels, label_type=f"'{policy.LABEL_TYPE}'"))

    def log_predictions(self, predictions: DataFrame, *, unique: bool = False) -> None:
        """Upsert predictions by ID, deriving their risk level. Reasons and feature version are optional."""
        null_defaults = {
            field.name: f"CAST(NULL AS {field.dataType.simpleString()})"
            for field in self.model_predictions.schema
            if field.nullable and field.name != "created_at"
        }
        prepared_df = _with_defaults(
            predictions.drop("risk_level"),
            **null_defaults,
            risk_level=risk_level("risk_score"),
        )
        self.model_predictions.upsert(
            prepared_df.selectExpr(*self.model_predictions.schema.names), unique=unique
        )

    def write_drift(self, metrics: DataFrame, period: Period | None = None) -> None:
        """Overwrite the drift metrics for every day in ``metrics`` or ``period``."""
        _write_metrics(self.feature_drift_metrics, metrics, "feature_name", period)

    def write_performance(
        self, metrics: DataFrame, period: Period | None = None
    ) -> None:
        """Overwrite the performance metrics for every day in ``metrics`` or ``period``."""
        _write_metrics(self.model_performance_metrics, metrics, "model_version", period)

    def register_views(self) -> dict[str, DataFrame]:
        """Register the two views, and each table as ``store_<name>``, as temp views of the data committed so far."""
        table_dfs = {name: table.read() for name, table in self.tables.items()}
        views = {
            "v_latest_customer_features": get_latest_snapshots(
                table_dfs["customer_features"]
            ),
            "v_training_dataset": build_training_dataset(
                table_dfs["labels"], table_dfs["customer_features"]
            ),
        }
        for name, rows in (
            *views.items(),
            *((f"store_{name}", rows) for name, rows in table_dfs.items()),
        ):
            rows.createOrReplaceTempView(name)
        return views

    def sql(self, query: str, **parameters: Any) -> DataFrame:
        """Query the store. Values for ``:name`` markers are bound as parameters, never interpolated."""
        self.register_views()
        return self.spark.sql(query, args=parameters)

    def features_of(self, customer_ids: Iterable[str]) -> DataFrame:
        """Return the latest snapshot for each of the given customers, omitting those without one."""
        customer_filter = hash_bucket_filter(
            "customer_id", list(customer_ids), _CUSTOMER_BUCKETS
        )
        return get_latest_snapshots(self.customer_features.read(where=customer_filter))

    def find_customer(self, customer_id: str) -> dict[str, Any] | None:
        """Return a customer's latest snapshot, or ``None`` if there is none."""
        row = self.features_of([customer_id]).first()
        return None if row is None else row.asDict()

    def features_of_customer(self, customer_id: str) -> dict[str, Any]:
        """Return a customer's latest snapshot, or raise ``KeyError`` if there is none."""
        if (features := self.find_customer(customer_id)) is None:
            raise KeyError(f"no features are stored for customer {customer_id!r}")
        return features


def read_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Read snapshots from the store at ``store_dir`` if given, otherwise from the ``customer_features`` input table."""
    if store_dir is None:
        return read_table(spark, data_dir, "customer_features")
    table = FeatureStore(spark, store_dir).customer_features
    if not table.has_loads():
        raise FileNotFoundError(f"the store at {store_dir} holds no snapshots")
    return table.read()


def read_labels(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Read labels from the store at ``store_dir`` if any were loaded, otherwise from the ``default_labels`` input table."""
    table = FeatureStore(spark, store_dir).labels if store_dir else None
    return (
        table.read()
        if table and table.has_loads()
        else read_table(spark, data_dir, "default_labels")
    )


def _prepare_snapshots(snapshots: DataFrame) -> DataFrame:
    return nullify_non_finite(
        _with_defaults(snapshots, feature_version=f"'{policy.FEATURE_VERSION}'")
    )


def _with_defaults(rows: DataFrame, **defaults: str) -> DataFrame:
    """Fill nulls and add missing columns from ``defaults``. ``created_at`` defaults to the current time."""
    defaults = {"created_at": times.utc_now(), **defaults}
    existing_columns = rows.columns
    return rows.selectExpr(
        *(name for name in existing_columns if name not in defaults),
        *(
            (
                f"coalesce({name}, {value}) AS {name}"
                if name in existing_columns
                else f"{value} AS {name}"
            )
            for name, value in defaults.items()
        ),
    )


def _write_metrics(
    table: DailyOverwriteTable,
    metrics: DataFrame,
    key_column: str,
    period: Period | None,
) -> None:
    table.replace(
        _with_defaults(metrics, metric_id=stable_id(key_column, "metric_date")),
        period.days() if period else (),
    )
