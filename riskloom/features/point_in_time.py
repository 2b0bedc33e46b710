"""Point-in-time features computed directly from the ledger, using transactions made and posted before each date.

``dates`` is any table with ``customer_id`` and ``event_date``; features are computed as of 00:00 on that date.
Transactions and dates are unioned into one events table, which is shuffled by customer once for all steps.
Hot customers are excluded from that shuffle to avoid skew. Their events are pre-aggregated by day in stages,
so each has at most one row per calendar day whenever a single task processes all of that customer's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.features.ledger import (
    KEY_COLUMNS,
    HAS_CUSTOMER_AND_TS,
    MOMENT_COLUMNS,
    with_measures,
)
from riskloom.functions import money, times
from riskloom.functions.values import ratio_or_zero
from riskloom.operators.skew import HotKeys, find_hot_customers, salted_join
from riskloom.policy import RISKY_NEIGHBOR_THRESHOLD

_WINDOW_DAYS = 30
_EVENT_DATE = "date_from_unix_date(day) AS event_date"
# Sum risk scores as fixed-point integers so row order has no effect and identical histories give identical features.
_RISK_SCALE = 10**9


def activity_at_dates(
    dates: DataFrame, transactions: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute 30-day count, amount and behavior features, and days since the first and last transaction, per date.

    Pass precomputed ``hot_keys`` to skip hot customer detection.
    """
    block_expr = f"floor(day / {_WINDOW_DAYS})"
    query_blocks = _to_query_days(dates).selectExpr(
        "*", f"explode(array({block_expr} - 1, {block_expr})) AS block"
    )
    txn_blocks = _with_day_numbers(transactions).selectExpr(
        "*", f"floor(made_day / {_WINDOW_DAYS}) AS block"
    )
    hot_keys = (
        find_hot_customers(dates, transactions, fit_tasks=True)
        if hot_keys is None
        else hot_keys
    )
    return _apply_to_events(
        query_blocks, txn_blocks, hot_keys, _aggregate_activity
    ).selectExpr(
        "customer_id",
        _EVENT_DATE,
        "coalesce(txns_24h, 0) AS txn_count_24h",
        "coalesce(txns_7d, 0) AS txn_count_7d",
        "coalesce(txns, 0) AS txn_count_30d",
        "merchants AS unique_merchants_30d",
        f"{money.mean('amounts', 'cents')} AS avg_amount_30d",
        "largest / 100D AS max_amount_30d",
        f"{money.sum_amount('amounts', 'cents')} AS total_amount_30d",
        f"coalesce({money.sample_std(*MOMENT_COLUMNS)}, 0D) AS std_amount_30d",
        "weekends / txns AS weekend_ratio_30d",
        "nights / txns AS night_ratio_30d",
        "CAST(day - last_day AS BIGINT) AS days_since_last_txn",
        "CAST(day - first_day AS BIGINT) AS days_since_first_txn",
    )


def merchant_risk_at_dates(
    dates: DataFrame,
    transactions: DataFrame,
    merchants: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute merchant risk exposure over the full history up to each date. Unrated merchants have a risk of 0.

    Pass precomputed ``hot_keys`` to skip hot customer detection.
    """
    scores = merchants.groupBy("merchant_id", "risk_score").agg(
        F.expr("count(*) AS listings"),
        F.expr(
            f"CAST(CAST(CAST(risk_score AS DOUBLE) AS DECIMAL(10,9)) * {_RISK_SCALE} AS BIGINT) AS units"
        ),
    )
    visits = (
        _with_day_numbers(transactions)
        .filter("merchant_id IS NOT NULL")
        .drop("amount", "made_day")
    )
    scored_visits = salted_join(
        visits,
        scores,
        ["merchant_id"],
        "left",
        HotKeys.find(transactions, "merchant_id"),
    ).selectExpr(
        *visits.columns,
        "coalesce(risk_score, 0D) AS risk",
        "coalesce(units, 0) AS units",
        "coalesce(listings, 1) AS listings",
    )
    hot_keys = (
        find_hot_customers(dates, transactions, fit_tasks=True)
        if hot_keys is None
        else hot_keys
    )
    unscale_risk = f"CAST(CAST({{}} AS DECIMAL(19,0)) / {_RISK_SCALE} AS DOUBLE)".format
    return _apply_to_events(
        _to_query_days(dates),
        scored_visits,
        hot_keys,
        lambda events, _: _aggregate_exposure(events),
    ).selectExpr(
        "customer_id",
        _EVENT_DATE,
        "coalesce(merchants, 0) AS num_merchants",
        f"coalesce({unscale_risk('merchant_risk')}, 0D) AS merchant_risk_exposure",
        f"{ratio_or_zero('risky_merchants', 'merchants')} AS high_risk_merchant_ratio",
        "coalesce(worst, 0D) AS max_merchant_risk",
        f"{ratio_or_zero(unscale_risk('visit_risk'), 'visits')} AS risk_per_visit",
        f"{ratio_or_zero('risky_visits', 'visits')} AS high_risk_visit_ratio",
        f"{ratio_or_zero('night_visits', 'visits')} AS night_visit_ratio",
    )


def _to_query_days(dates: DataFrame) -> DataFrame:
    return dates.selectExpr(
        "customer_id", "unix_date(event_date) AS day", "true AS asked"
    )


def _with_day_numbers(transactions: DataFrame) -> DataFrame:
    """Add the epoch days of the first midnight after a transaction is made (``made_day``) and also posted (``day``)."""
    return transactions.filter(
        f"{HAS_CUSTOMER_AND_TS} AND posted_at IS NOT NULL"
    ).selectExpr(
        *KEY_COLUMNS,
        "merchant_id",
        "amount",
        f"{times.next_midnight_day('txn_ts')} AS made_day",
        f"{times.next_midnight_day('greatest(txn_ts, posted_at)')} AS day",
        "false AS asked",
    )


def _apply_to_events(
    query_days: DataFrame,
    txns: DataFrame,
    hot_keys: HotKeys,
    agg_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Apply ``agg_fn`` to the deduplicated union of ``query_days`` and ``txns``, handling hot customers separately.

    ``agg_fn`` also receives the salt columns that split a customer's transactions into buckets.
    The customer's query days are replicated to every bucket.
    """
    non_hot_events = hot_keys.deal_others(
        txns.unionByName(query_days, allowMissingColumns=True)
    )
    result = agg_fn(non_hot_events.distinct(), [])
    if not hot_keys:
        return result
    salted_txns = hot_keys.spread(txns.filter(hot_keys.holds()))
    replicated_days = hot_keys.repeat(query_days.filter(hot_keys.holds()).distinct())
    return result.unionByName(
        agg_fn(
            salted_txns.distinct().unionByName(
                replicated_days, allowMissingColumns=True
            ),
            hot_keys.salt,
        )
    )


def _cumulative_totals(
    events: DataFrame, totals: Mapping[str, tuple[str, str]], *daily_aggs: Column
) -> DataFrame:
    """Return each customer's running ``totals`` through each query day, plus ``daily_aggs`` for that day alone."""
    daily = events.groupBy("customer_id", "day").agg(
        F.bool_or("asked").alias("asked"),
        *daily_aggs,
        *(F.expr(f"{op}({value}) AS {name}") for name, (op, value) in totals.items()),
    )
    running_window = (
        Window.partitionBy("customer_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = daily.withColumns(
        {
            name: F.expr(f"{op}({name})").over(running_window)
            for name, (op, _) in totals.items()
        }
    )
    return running.filter("asked").drop("asked")


def _aggregate_activity(events: DataFrame, salt: Sequence[str]) -> DataFrame:
    """Aggregate the lookback window and full history for each query day.

    Partitioning into 30-day blocks pairs a transaction only with nearby query days. It is assigned to every
    query day whose window contains it. If there are none, it keeps its own day and counts only toward the history.
    """
    nearby_days = F.expr("collect_list(IF(asked, day, NULL))").over(
        Window.partitionBy("customer_id", "block", *salt)
    )
    paired = events.withColumn("nearby", nearby_days).selectExpr(
        "*",
        f"explode_outer(filter(nearby, later -> day <= later AND later < made_day + {_WINDOW_DAYS})) AS window_day",
    )
    flagged = with_measures(paired).selectExpr(
        "* EXCEPT (day)",
        "coalesce(window_day, day) AS day",
        "CAST(window_day = made_day AS INT) AS txns_24h",
        "CAST(window_day < made_day + 7 AS INT) AS txns_7d",
    )
    sum_columns = ("txns_24h", "txns_7d", "txns", "weekends", "nights", *MOMENT_COLUMNS)
    in_window = "WHERE window_day IS NOT NULL"
    per_merchant = flagged.groupBy("customer_id", "day", "merchant_id").agg(
        *map(
            F.expr,
            [
                *(
                    f"sum({name}) FILTER ({in_window}) AS {name}"
                    for name in sum_columns
                ),
                f"max(cents) FILTER ({in_window}) AS largest",
                "min(made_day) AS first_day",
                "max(made_day) AS last_day",
                "bool_or(asked) AS asked",
            ],
        )
    )
    return _cumulative_totals(
        per_merchant,
        {"first_day": ("min", "first_day"), "last_day": ("max", "last_day")},
        *(F.expr(f"sum({name}) AS {name}") for name in sum_columns),
        F.expr("max(largest) AS largest"),
        F.expr("count(merchant_id) FILTER (WHERE txns > 0) AS merchants"),
    )


def _aggregate_exposure(events: DataFrame) -> DataFrame:
    """Compute cumulative counts and risk totals for visits and distinct merchants through each query day."""
    daily = events.groupBy(
        "customer_id", "merchant_id", "day", "asked", "risk", "units"
    ).agg(
        F.expr("sum(listings) AS txns"),
        F.expr(f"sum(listings * {times.is_night('txn_ts')}) AS nights"),
    )
    first_day = F.min("day").over(Window.partitionBy("customer_id", "merchant_id"))
    is_first_visit = (~F.col("asked") & (F.col("day") == first_day)).cast("int")
    is_risky = f"CAST(risk > {RISKY_NEIGHBOR_THRESHOLD}D AS INT)"
    return _cumulative_totals(
        daily.withColumn("is_new", is_first_visit),
        {
            "visits": ("sum", "txns"),
            "night_visits": ("sum", "nights"),
            "visit_risk": ("sum", "txns * units"),
            "risky_visits": ("sum", f"txns * {is_risky}"),
            "merchants": ("sum", "is_new"),
            "merchant_risk": ("sum", "is_new * units"),
            "risky_merchants": ("sum", f"is_new * {is_risky}"),
            "worst": ("max", "risk"),
        },
    )
