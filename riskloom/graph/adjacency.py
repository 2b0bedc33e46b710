"""Cached, pre-partitioned arcs for iterative message-passing algorithms."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.skew import HotKeys
from riskloom.session import shuffle_partitions

BROADCAST_NODES = "spark.riskloom.broadcastNodes"
_DEFAULT_BROADCAST_NODES = 200_000
_MESSAGES_PER_PARTITION = 100_000
_MAX_MESSAGES_PER_TASK = 1_000_000


class Adjacency:
    """Arcs from ``node`` to ``target``, cached so that iterations can join node values without reshuffling the arcs.

    If the node count is within ``BROADCAST_NODES``, node values are joined with a broadcast join.
    Otherwise the arcs are partitioned and sorted by ``node``, with hot keys salted, and only the
    values are shuffled for a sort-merge join.

    The cache is only an optimisation: lost partitions are recomputed from the materialized table behind ``arcs``.
    """

    def __init__(self, arcs: DataFrame, arc_count: int, node_count: int):
        spark = arcs.sparkSession
        broadcast_threshold = int(
            spark.conf.get(BROADCAST_NODES, str(_DEFAULT_BROADCAST_NODES))
        )
        self._is_small = node_count <= broadcast_threshold
        if self._is_small:
            num_partitions = math.ceil(max(arc_count, 1) / _MESSAGES_PER_PARTITION)
            # Partition by target so that messages are aggregated map-side, before any shuffle.
            hot_keys = HotKeys.find(arcs, "target", row_count=arc_count)
            self._arcs = hot_keys.spread(arcs).repartition(
                min(num_partitions, shuffle_partitions(spark)), "target", *hot_keys.salt
            )
        else:
            hot_keys = HotKeys.find(arcs, "node", row_count=arc_count)
            arcs_by_source = hot_keys.spread(arcs).repartition(
                shuffle_partitions(spark), "node", *hot_keys.salt
            )
            self._arcs = arcs_by_source.sortWithinPartitions("node", *hot_keys.salt)
        self._hubs = hot_keys
        self._inboxes = max(
            math.ceil(arc_count / _MAX_MESSAGES_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )

    def __enter__(self) -> Adjacency:
        self._arcs.persist()
        return self

    def __exit__(self, *_) -> None:
        self._arcs.unpersist()

    def lookup(self, node_values: DataFrame) -> DataFrame:
        """Add a broadcast or sort-merge hint, depending on graph size, to the right side of a join."""
        return F.broadcast(node_values) if self._is_small else node_values.hint("merge")

    def send(self, node_values: DataFrame) -> DataFrame:
        """Join the arcs to ``node_values`` on ``node``, returning one row per arc and matching row."""
        if self._is_small:
            return self._arcs.drop(*self._hubs.salt).join(
                self.lookup(node_values), "node"
            )
        replicated_values = self.lookup(self._hubs.repeat(node_values))
        return self._arcs.join(replicated_values, ["node", *self._hubs.salt]).drop(
            *self._hubs.salt
        )

    def deliver(
        self,
        messages: DataFrame,
        salt_by: str,
        pre_aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Co-locate messages by ``target`` so that all steps keyed on :attr:`inbox` share one shuffle.

        The arcs must be symmetric, so that sources and targets have the same hot keys. Messages for a hot key
        are first reduced by ``pre_aggregate`` to a few per value of ``salt_by``, then salted by that column.
        """
        hot_keys = replace(self._hubs, columns=("target",))
        if hot_keys:
            pre_aggregated = messages.filter(~hot_keys.holds()).unionByName(
                pre_aggregate(messages.filter(hot_keys.holds()))
            )
            messages = hot_keys.spread(pre_aggregated, by=salt_by)
        return (
            messages
            if self._is_small and not hot_keys
            else messages.repartition(self._inboxes, *self.inbox)
        )

    @property
    def inbox(self) -> list[str]:
        """The partition columns of the messages returned by :meth:`deliver`."""
        return ["target", *self._hubs.salt]

    def meet(self, messages: DataFrame, target_values: DataFrame) -> DataFrame:
        """Join delivered messages, or their aggregates, to ``target_values`` on ``target``."""
        replicated_values = replace(self._hubs, columns=("target",)).repeat(
            target_values
        )
        return messages.join(self.lookup(replicated_values), self.inbox).drop(
            *self._hubs.salt
        )
