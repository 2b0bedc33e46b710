"""Task count must scale with input size so that rows per task stay bounded."""

from __future__ import annotations

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from riskloom.operators.skew import HOT_KEY_ROWS, TASK_ROWS, HotKeys
from riskloom.operators.timeline import WindowFrame, WindowAggregate, SlicedTimeline
from riskloom.plans import features, features_sql, streams, streams_sql
from riskloom.sources.inputs import read_table
from tests.compare import assert_matches_sql
from tests.costs import counting_costs


@pytest.mark.parametrize(
    "job, sql",
    [
        pytest.param(
            features.unique_merchants_daily,
            features_sql.UNIQUE_MERCHANTS_DAILY,
            id="merchants",
        ),
        pytest.param(
            features.rolling_custom_windows,
            features_sql.ROLLING_CUSTOM_WINDOWS,
            id="rolling",
        ),
        pytest.param(
            features.temporal_features, features_sql.TEMPORAL_FEATURES, id="temporal"
        ),
        pytest.param(
            features.diversity_features, features_sql.DIVERSITY_FEATURES, id="diversity"
        ),
        pytest.param(
            streams.stream_velocity_sliding,
            streams_sql.STREAM_VELOCITY_SLIDING,
            id="sliding",
        ),
        pytest.param(
            features.customer_summary, features_sql.CUSTOMER_SUMMARY, id="summary"
        ),
    ],
)
def test_task_count_scales_with_row_count(spark, sample_dir, configure, job, sql):
    row_count = read_table(spark, sample_dir, "card_transactions").count()
    target_tasks = spark.sparkContext.defaultParallelism + 12
    configure(
        {HOT_KEY_ROWS: str(row_count // 4), TASK_ROWS: str(row_count // target_tasks)}
    )
    with counting_costs(spark) as costs:
        assert_matches_sql(job(spark, sample_dir), sql, sample_dir)
    assert costs.widest_stage >= 0.9 * target_tasks


@pytest.mark.parametrize(
    "job, sql",
    [
        pytest.param(
            features.rolling_custom_windows,
            features_sql.ROLLING_CUSTOM_WINDOWS,
            id="rolling",
        ),
        pytest.param(
            features.temporal_features, features_sql.TEMPORAL_FEATURES, id="temporal"
        ),
        pytest.param(
            features.diversity_features, features_sql.DIVERSITY_FEATURES, id="diversity"
        ),
        pytest.param(
            features.customer_summary, features_sql.CUSTOMER_SUMMARY, id="summary"
        ),
    ],
)
def test_customer_over_task_row_limit_is_split_despite_small_row_share(
    spark, tmp_path, configure, job, sql
):
    # Synthetic transactions in which one customer has 200 of the 5,000 rows.
    transactions_df = spark.range(5_000).selectExpr(
        "string(id) AS transaction_id",
        "string(IF(id < 200, -1, id % 600)) AS customer_id",
        "string(id % 7) AS merchant_id",
        "string(id % 3) AS merchant_category",
        "CAST(1 + id % 97 AS DECIMAL(12,2)) AS amount",
        "timestampadd(HOUR, id DIV 2 * 9, TIMESTAMP_NTZ '2023-01-01') AS txn_ts",
        "false AS is_online",
        "'GBP' AS currency",
        "txn_ts AS posted_at",
        "'' AS memo",
    )
    pq.write_table(transactions_df.toArrow(), tmp_path / "card_transactions.parquet")
    configure({HOT_KEY_ROWS: "50", TASK_ROWS: "150"})
    with patch.object(
        HotKeys, "deal_others", autospec=True, side_effect=HotKeys.deal_others
    ) as repartition_spy:
        assert_matches_sql(job(spark, str(tmp_path)), sql, str(tmp_path))
    non_hot_df = HotKeys.deal_others(*repartition_spy.call_args.args)
    assert non_hot_df.groupBy("customer_id").count().filter("count > 150").isEmpty()


def test_split_customer_totals_are_aggregated_per_slice(spark):
    df = spark.range(2_000, numPartitions=1).selectExpr(
        "int(id < 0) AS customer", "id AS time"
    )
    timeline = SlicedTimeline(("customer",), ("time",), 10)
    aggregates = {"older": WindowAggregate("sum", "1", WindowFrame.OLDER, 5)}
    with patch.object(
        SlicedTimeline, "_carried", autospec=True, side_effect=SlicedTimeline._carried
    ) as carry_spy:
        result_rows = timeline.scan(df, aggregates).select("time", "older").collect()
    assert dict(result_rows) == {
        time: time - 4 if time >= 5 else None for time in range(2_000)
    }
    partition_counts_df = (
        carry_spy.call_args.args[1]
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert partition_counts_df.filter("count > 500").isEmpty()
