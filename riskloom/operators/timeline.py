"""Exact per-key window aggregates that handle key skew.

A plain ``Window.partitionBy(key)`` puts all of a key's rows into one task. :func:`apply_timeline_windows`
does that only for non-hot keys. Hot keys are range-partitioned into equal-sized slices by their sort
order; each slice is aggregated independently and then merged with the totals of the other slices.
Callers define their aggregates once, as :class:`WindowAggregate` objects, for both execution paths.

All frames are expanding, so each row is aggregated once, whereas Spark recomputes a sliding frame
for every row.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.skew import HotKeys
from riskloom.sources.scratch import materialize_and_measure

_PROBES_PER_SLICE = 32
_EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class WindowFrame(IntEnum):
    """The rows of a key that a window aggregate covers. Members are ordered to minimize the number of sorts."""

    NEWER = 1
    """Rows whose time is after the current row's time minus the lag."""
    THROUGH = 2
    """All rows up to and including the current row."""
    BEFORE = 3
    """All rows before the current row."""
    ALL = 4
    """All rows of the key."""
    OLDER = 5
    """Rows whose time is at or before the current row's time minus the lag."""


@dataclass(frozen=True)
class WindowAggregate:
    """The ``sum``, ``max`` or ``min`` of a SQL expression over a window frame; null if the frame has no values."""

    op: str
    value: str
    frame: WindowFrame = WindowFrame.THROUGH
    lag: int = 0

    def __post_init__(self):
        if self.op not in ("sum", "max", "min"):
            raise ValueError(
                f"{self.op!r} can't be merged across slices; use sum, max or min"
            )

    @property
    def is_lagged(self) -> bool:
        return self.frame in (WindowFrame.OLDER, WindowFrame.NEWER)

    @property
    def looks_ahead(self) -> bool:
        """Whether the frame extends to the key's last row."""
        return self.frame in (WindowFrame.ALL, WindowFrame.NEWER)


@dataclass(frozen=True)
class Timeline(ABC):
    """Rows partitioned by ``keys`` and sorted by ``order``. Lags apply to the first order column, an integer."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def time(self) -> str:
        return self.order[0]

    def within(self, *columns: str) -> Timeline:
        """Return a timeline with ``columns`` added to the partition keys. Non-hot keys need no extra shuffle."""
        return replace(self, keys=(*self.keys, *columns))

    @abstractmethod
    def scan(
        self, rows: DataFrame, aggregates: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        """Add one column to ``rows`` per window aggregate."""

    @abstractmethod
    def previous(self, rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add values from the preceding row. ``columns`` maps output names to source expressions."""

    @abstractmethod
    def attach(self, rows: DataFrame, summaries: DataFrame) -> DataFrame:
        """Join ``rows`` to their aggregated ``summaries``, which must have a fixed number of rows per key."""


@dataclass(frozen=True)
class SimpleTimeline(Timeline):
    """Timeline that uses plain window functions, for keys that each fit in one task."""

    def scan(
        self, rows: DataFrame, aggregates: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        by_frame = sorted(aggregates.items(), key=lambda item: item[1].frame)
        columns = [
            f"{agg.op}({agg.value}) {self._window(agg)} AS {name}"
            for name, agg in by_frame
        ]
        if num_descending := sum(
            agg.frame is WindowFrame.NEWER for agg in aggregates.values()
        ):
            # Without explicit sorts, Spark evaluates every aggregate's input first and carries them all through both sorts.
            newest_first = rows.sortWithinPartitions(
                *self.keys, F.desc(self.time)
            ).selectExpr("*", *columns[:num_descending])
            return newest_first.sortWithinPartitions(
                *self.keys, *self.order
            ).selectExpr("*", *columns[num_descending:])
        return rows.selectExpr("*", *columns)

    def previous(self, rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        window = _over_clause(self.keys, self.order)
        return rows.selectExpr(
            "*",
            *(f"lag({source}) {window} AS {name}" for name, source in columns.items()),
        )

    def attach(self, rows: DataFrame, summaries: DataFrame) -> DataFrame:
        return rows.join(summaries, list(self.keys))

    def _window(self, agg: WindowAggregate) -> str:
        if agg.frame is WindowFrame.OLDER:
            return _over_clause(self.keys, [self.time], _range_frame_clause(-agg.lag))
        if agg.frame is WindowFrame.NEWER:
            return _over_clause(
                self.keys, [f"{self.time} DESC"], _range_frame_clause(agg.lag - 1)
            )
        return _over_clause(self.keys, self.order, _ROWS[agg.frame])


@dataclass(frozen=True)
class SlicedTimeline(Timeline):
    """Timeline for the few hot keys: computes windows per slice, then merges in the carry-over from other slices.

    A row takes effect in an aggregate at its own sort position, offset by the aggregate's lag if it has one.
    Only the slice containing that position needs the row itself, so the row is replicated there if
    necessary. Every other slice either fully includes or fully excludes the row, so a total is sufficient.
    """

    slices: int
    _bounds_by_keys: dict[tuple[str, ...], Column] = field(default_factory=dict)

    def scan(
        self, rows: DataFrame, aggregates: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        lags = sorted({agg.lag for agg in aggregates.values() if agg.is_lagged})
        return self._scan_slices(
            self._write_and_choose_bounds(rows, lags), aggregates, lags
        )

    def _scan_slices(
        self,
        rows: DataFrame,
        aggregates: Mapping[str, WindowAggregate],
        lags: Sequence[int] = (),
    ) -> DataFrame:
        replicated = self._with_slices(rows, lags).selectExpr(
            "*", "explode(array_distinct(_due_in)) AS _slice"
        )

        def restrict_to_slice(agg: WindowAggregate) -> WindowAggregate:
            index = 1 + lags.index(agg.lag) if agg.is_lagged else 0
            return replace(
                agg, value=f"IF(_due_in[{index}] = _slice, {agg.value}, NULL)"
            )

        slice_aggregates = {
            name: restrict_to_slice(agg) for name, agg in aggregates.items()
        }
        slice_timeline = SimpleTimeline((*self.keys, "_slice"), self.order)
        repartitioned = replicated.repartitionById(self.slices, "_slice")
        windowed = slice_timeline.scan(repartitioned, slice_aggregates).filter(
            "_due_in[0] = _slice"
        )
        # Each slice boundary splits at most one key, so at most two carry-over rows per slice are broadcast.
        # Trailing window totals may sort wide rows, so they are also computed per slice rather than per file split.
        carry_over = F.broadcast(
            self._carried(repartitioned if lags else replicated, slice_aggregates)
        )
        joined = windowed.selectExpr("*", f"{self._place} AS _place").join(
            carry_over, "_place", "left"
        )
        return joined.selectExpr(
            *rows.columns,
            *(
                f"{_merge_carry_sql(name, agg)} AS {name}"
                for name, agg in aggregates.items()
            ),
        )

    def previous(self, rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add values from the preceding row. After :meth:`scan`, reuse its bounds to avoid rewriting the widened rows."""
        if self.keys not in self._bounds_by_keys:
            rows = self._write_and_choose_bounds(rows, ())
        fields = ", ".join(
            [*self.order, *(f"{source} AS {name}" for name, source in columns.items())]
        )
        windowed = self._scan_slices(
            rows,
            {
                "_previous": WindowAggregate(
                    "max", f"struct({fields})", WindowFrame.BEFORE
                )
            },
        )
        return windowed.selectExpr(
            *rows.columns, *(f"_previous.{name} AS {name}" for name in columns)
        )

    def attach(self, rows: DataFrame, summaries: DataFrame) -> DataFrame:
        # Safe to broadcast: the number of hot keys, and so of summary rows, is bounded regardless of data size.
        return rows.join(F.broadcast(summaries), list(self.keys))

    @property
    def _place(self) -> str:
        return f"struct({', '.join(self.keys)}, _slice)"

    def _position(self, lag: int | None) -> str:
        """Build a row's global sort key. With a lag, the key sorts just before the rows at ``time + lag``."""
        effective_time = self.time if lag is None else f"{self.time} + {lag}L"
        parts = [*self.keys, effective_time, str(lag is None), *self.order[1:]]
        return f"struct({', '.join(f'{part} AS part_{index}' for index, part in enumerate(parts))})"

    def _positions(self, lags: Sequence[int]) -> str:
        return f"array({', '.join(map(self._position, (None, *lags)))})"

    def _write_and_choose_bounds(
        self, rows: DataFrame, lags: Sequence[int]
    ) -> DataFrame:
        """Materialize ``rows``, which the aggregation reads twice, and compute the slice bounds.

        As in range partitioning, the bounds are quantiles of a sample whose size depends only on the
        number of slices. They affect how balanced the slices are, but never the results.
        """
        rows, metrics = materialize_and_measure(rows, size=F.expr("count(*)"))
        fraction = min(
            1.0,
            _PROBES_PER_SLICE * self.slices / max(metrics["size"] * (1 + len(lags)), 1),
        )
        sample = rows.sample(fraction=fraction, seed=0)
        sampled_positions = sample.selectExpr(
            f"sort_array(flatten(collect_list({self._positions(lags)}))) AS seen"
        )
        is_bound = f"rank * {self.slices}L % size(seen) < {self.slices} AND rank > 0"
        bounds_df = sampled_positions.selectExpr(
            f"filter(seen, (position, rank) -> {is_bound}) AS bounds"
        )
        bounds_json = bounds_df.select(F.to_json("bounds", _EXACT_TIMES)).first()[0]
        bounds = F.from_json(
            F.lit(bounds_json), bounds_df.schema[0].dataType, _EXACT_TIMES
        )
        self._bounds_by_keys[self.keys] = F.sort_array(bounds)
        return rows

    def _with_slices(self, rows: DataFrame, lags: Sequence[int]) -> DataFrame:
        """Add ``_due_in``, an array of slice IDs: one for the row's own position, then one for each lagged position."""
        bounds = self._bounds_by_keys[self.keys]
        steps = F.lit([2**power for power in reversed(range(self.slices.bit_length()))])

        def bisect(position: Column) -> Column:
            def advance(low: Column, step: Column) -> Column:
                return F.when(
                    F.get(bounds, low + step - 1) <= position, low + step
                ).otherwise(low)

            return F.aggregate(steps, F.lit(0), advance)

        return rows.withColumn(
            "_due_in", F.transform(F.expr(self._positions(lags)), bisect)
        )

    def _carried(
        self, replicated: DataFrame, aggregates: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        """Compute each slice's carry-over from the other slices, per aggregate, for keys that span multiple slices."""
        slice_totals = replicated.groupBy(*self.keys, "_slice").agg(
            *(
                F.expr(f"{agg.op}({agg.value}) AS {name}")
                for name, agg in aggregates.items()
            )
        )
        carry_aggregates = {
            f"_carried_{name}": WindowAggregate(
                agg.op, name, agg.frame if agg.looks_ahead else WindowFrame.BEFORE
            )
            for name, agg in aggregates.items()
        }
        carry_over = SimpleTimeline(self.keys, ("_slice",)).scan(
            slice_totals,
            carry_aggregates
            | {"_spanned": WindowAggregate("sum", "1", WindowFrame.ALL)},
        )
        return carry_over.filter("_spanned > 1").selectExpr(
            f"{self._place} AS _place", *carry_aggregates
        )


def apply_timeline_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
    *,
    hot: HotKeys | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Apply ``transform`` separately to non-hot and hot keys, each with the appropriate timeline, and union the results.

    Non-hot keys are shuffled only once, for both deduplication and all of ``transform``'s window aggregates.
    Pass ``hot`` to skip sampling ``rows`` when the hot keys are cheaper to detect from a raw table.
    """
    keys, order = tuple(keys), tuple(order)
    hot = HotKeys.find(rows, *keys, fit_tasks=drop_copies) if hot is None else hot
    non_hot_rows = rows.filter(~hot.holds()) if hot else rows
    result = transform(
        hot.deal_others(rows).distinct() if drop_copies else non_hot_rows,
        SimpleTimeline(keys, order),
    )
    if not hot:
        return result
    hot_rows = rows.filter(hot.holds())
    timeline = SlicedTimeline(keys, order, sum(hot.pieces.values()))
    return result.unionByName(
        transform(hot_rows.distinct() if drop_copies else hot_rows, timeline)
    )


def add_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add one column per window aggregate. Shorthand for a single-step :func:`apply_timeline_windows`."""
    return apply_timeline_windows(
        rows, keys, order, lambda df, timeline: timeline.scan(df, aggregates), hot=hot
    )


_ROWS = {
    WindowFrame.THROUGH: "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW",
    WindowFrame.BEFORE: "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    WindowFrame.ALL: "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
}


def _over_clause(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} {frame})"


def _range_frame_clause(offset: int) -> str:
    return f"RANGE BETWEEN UNBOUNDED PRECEDING AND {abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"


def _merge_carry_sql(name: str, agg: WindowAggregate) -> str:
    carry_column = f"_carried_{name}"
    if agg.frame is WindowFrame.ALL:
        return f"coalesce({carry_column}, {name})"
    if agg.op == "sum":
        return f"coalesce({carry_column} + {name}, {carry_column}, {name})"
    return f"{'greatest' if agg.op == 'max' else 'least'}({carry_column}, {name})"
