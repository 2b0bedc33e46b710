"""Tests for computing feature contributions in batches."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np

from riskloom.models import forest
from riskloom.models.forest import NODE, Forest


def test_leaf_effects_are_computed_per_pattern_not_per_row():
    splits = [
        (0, 0.5, 1, 2, True, 0, 10),
        (1, 0.3, 3, 4, False, 0, 6),
        (0, 0.8, 5, 6, True, 0, 4),
    ]
    leaves = [
        (-1, 0, node_id, node_id, True, node_id - 4.5, cover)
        for node_id, cover in zip(range(3, 7), (2, 4, 3, 1))
    ]
    model = Forest([np.array(splits + leaves, NODE)])
    matrix = np.random.default_rng(0).random((200, 3))
    matrix[matrix < 0.1] = np.nan
    per_row_contributions = np.vstack(
        [model.contributions(row[None]) for row in matrix]
    )
    with patch.object(
        forest, "_leaf_effects", wraps=forest._leaf_effects
    ) as leaf_effects_spy:
        assert np.array_equal(model.contributions(matrix), per_row_contributions)
    assert max(call.args[2].shape[1] for call in leaf_effects_spy.call_args_list) == 4
