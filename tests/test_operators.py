"""Test skew-resistant operators against brute-force results and check how they partition hot keys."""

from __future__ import annotations

import random
import statistics

import pytest

from riskloom.operators.asof import asof_join
from riskloom.operators.distribution import exact_medians
from riskloom.operators.latest import latest_per_key
from riskloom.operators.loads import split_into_batches
from riskloom.operators.numbering import with_row_index
from riskloom.operators.skew import HotKeys, salted_join
from riskloom.operators.timeline import (
    WindowFrame,
    WindowAggregate,
    SlicedTimeline,
    SimpleTimeline,
)
from riskloom.sources.inputs import read_table

TIMELINES = [
    pytest.param(SimpleTimeline(("key",), ("tick", "id")), id="whole"),
    pytest.param(SlicedTimeline(("key",), ("tick", "id"), slices=13), id="sliced"),
]
OPS = {"sum": sum, "max": max, "min": min}


@pytest.fixture(scope="module")
def events(spark):
    """Return events with a hot key (half its rows at one timestamp), a null key, negative times and null values."""
    rng = random.Random(3)
    rows = [
        (
            event_id,
            rng.choice(["big"] * 6 + ["a", "b", None]),
            rng.choice([4, rng.randint(-30, 30)]),
            rng.choice([None, rng.randint(-50, 50), rng.randint(-50, 50)]),
        )
        for event_id in range(300)
    ]
    return spark.createDataFrame(
        [*rows, (300, "alone", 0, None)], "id long, key string, tick long, value long"
    )


def aggregate(op, rows):
    values = [row.value for row in rows if row.value is not None]
    return OPS[op](values) if values else None


@pytest.mark.parametrize("timeline", TIMELINES)
def test_window_aggregates_match_brute_force(events, timeline):
    frame_predicates = {
        WindowFrame.THROUGH: lambda row, other, lag: (other.tick, other.id)
        <= (row.tick, row.id),
        WindowFrame.BEFORE: lambda row, other, lag: (other.tick, other.id)
        < (row.tick, row.id),
        WindowFrame.ALL: lambda row, other, lag: True,
        WindowFrame.OLDER: lambda row, other, lag: other.tick <= row.tick - lag,
        WindowFrame.NEWER: lambda row, other, lag: other.tick > row.tick - lag,
    }
    variants = [
        WindowAggregate(op, "value", frame, lag)
        for op in OPS
        for frame in WindowFrame
        for lag in (0, 5, -3)
    ]
    aggregates = {
        f"scan_{index}": agg
        for index, agg in enumerate(variants)
        if agg.is_lagged or not agg.lag
    }
    result = timeline.scan(events, aggregates).collect()
    assert len(result) == 301
    for row in result:
        partition_rows = [other for other in result if other.key == row.key]
        for name, agg in aggregates.items():
            frame_rows = [
                other
                for other in partition_rows
                if frame_predicates[agg.frame](row, other, agg.lag)
            ]
            assert row[name] == aggregate(agg.op, frame_rows), agg


@pytest.mark.parametrize("timeline", TIMELINES)
def test_previous_row_preserves_nulls(events, timeline):
    result = sorted(
        timeline.previous(events, {"before": "value"}).collect(),
        key=lambda row: (str(row.key), row.tick, row.id),
    )
    assert result[0].before is None
    for previous_row, row in zip(result, result[1:]):
        assert row.before == (
            previous_row.value if previous_row.key == row.key else None
        )


def test_only_mergeable_aggregates_are_accepted():
    with pytest.raises(ValueError, match="avg"):
        WindowAggregate("avg", "value")


def test_hot_key_is_salted_evenly(spark):
    df = spark.range(900_000).selectExpr("id", "IF(id % 3 = 0, NULL, id % 5000) AS key")
    hot_keys = HotKeys.find(df, "key")
    assert len(hot_keys.pieces) == 1
    sizes = [
        row["count"]
        for row in hot_keys.spread(df)
        .filter("key IS NULL")
        .groupBy(*hot_keys.salt)
        .count()
        .collect()
    ]
    assert sum(sizes) == 300_000
    assert sizes == pytest.approx(
        [25_000] * len(sizes), rel=0.1
    ), "each piece is a quarter of the hot-key threshold"
    assert not HotKeys.find(df.filter("key IS NOT NULL"), "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, at_scale, how):
    dimension_df = spark.createDataFrame(
        [("big", 1), ("big", 2), ("a", 3), (None, 4), ("unused", 5)],
        "key string, tag int",
    )
    assert HotKeys.find(events, "key")
    salted_df = salted_join(events, dimension_df, ["key"], how)
    unsalted_df = events.join(dimension_df, "key", how)
    assert sorted(salted_df.collect(), key=str) == sorted(
        unsalted_df.collect(), key=str
    )


def test_asof_join_never_matches_future_rows_or_null_keys_and_timestamps(spark):
    probe_df = spark.createDataFrame(
        [
            (1, "k", 4),
            (2, "k", 5),
            (3, "k", 9),
            (4, "k", None),
            (5, None, 9),
            (6, "other", 9),
        ],
        "id int, key string, at int",
    )
    history_df = spark.createDataFrame(
        [
            ("k", 5, 1, "first"),
            ("k", 5, 2, "restated"),
            ("k", 8, 1, None),
            ("k", None, 9, "timeless"),
            (None, 1, 1, "keyless"),
        ],
        "key string, since int, written int, state string",
    )
    joined_df = asof_join(
        probe_df,
        history_df,
        ["key"],
        at="at",
        valid_from="since",
        precedence=["since", "written"],
        how="left",
    )
    actual = {row.id: (row.since, row.state) for row in joined_df.collect()}
    assert actual == {2: (5, "restated"), 3: (8, None)} | dict.fromkeys(
        (1, 4, 5, 6), (None, None)
    )


def test_latest_per_key_deduplicates_and_preserves_nulls(spark):
    df = spark.createDataFrame(
        [("k", None, "a"), ("k", 1, "b"), ("k", 2, None), ("k", 2, None)],
        "key string, at int, v string",
    )
    assert [tuple(row) for row in latest_per_key(df, ["key"], ["at"]).collect()] == [
        ("k", 2, None)
    ]
    assert [
        tuple(row)
        for row in latest_per_key(df.select("key"), ["key"], ["key"]).collect()
    ] == [("k",)]


def test_row_index_is_consecutive_across_slices(events, at_scale):
    rows = sorted(
        with_row_index(events, ["tick"], ["id"], "position").collect(),
        key=lambda row: (row.tick, row.id),
    )
    assert [row.position for row in rows] == list(range(301))


def test_medians_are_exact(spark, at_scale):
    df = spark.range(0, 20_000, 1, 7).selectExpr(
        "exp(hash(id) / 1e9D) AS spread",
        "IF(id < 10000, 0, 10) AS halves",
        "IF(id % 3 = 0, id, NULL) AS gappy",
        "IF(id < 2, id * 7.5D, NULL) AS pair",
        "double(NULL) AS empty",
    )
    columns = df.toArrow().to_pydict()
    non_null_values = {
        name: [value for value in values if value is not None]
        for name, values in columns.items()
    }
    medians = exact_medians(df, df.columns)
    assert medians.pop("empty") is None
    assert medians == pytest.approx(
        {
            name: statistics.median(values)
            for name, values in non_null_values.items()
            if values
        },
        rel=1e-14,
    )


def test_batches_contain_every_row_exactly_once(spark, awkward_dir):
    messages_df = read_table(spark, awkward_dir, "transaction_messages")
    batches = [
        [row.message_id for row in df.collect()]
        for df in split_into_batches(messages_df, "received_at", 4)
    ]
    assert len(batches) == 4 and all(batches)
    assert sorted(sum(batches, [])) == list(range(150))
