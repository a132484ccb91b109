"""Tests that batch scoring with shared masks matches per-tree traversal."""

import numpy as np
import pytest

from txnrisk.learning import forest, scoring
from txnrisk.learning.forest import Forest, Tree


def generate_unbalanced_tree(rng, max_depth):
    depths, left_children = [0], []
    for node, node_depth in enumerate(depths):
        is_split = node_depth < max_depth and (
            node == len(depths) - 1 or rng.random() < 0.7
        )
        left_children.append(len(depths) if is_split else -1)
        depths += [node_depth + 1] * 2 * is_split
    return Tree(
        {
            "left_child": left_children,
            "right_child": [child + (child > 0) for child in left_children],
            "split_feature": rng.integers(5, size=len(left_children)),
            "split_value": rng.integers(8, size=len(left_children)).astype(float),
            "node_value": rng.normal(size=len(left_children)),
        }
    )


@pytest.mark.parametrize(
    ("most_splits", "walked_depths"), [(32_000, [9, 12]), (20, [6, 8, 9, 12])]
)
@pytest.mark.parametrize("size", [1, 1_003])
def test_only_large_trees_use_traversal_and_margins_are_exact(
    monkeypatch, size, most_splits, walked_depths
):
    rng = np.random.default_rng(size)
    actual_depths = []
    original_output = Tree.output
    trees = [generate_unbalanced_tree(rng, depth) for depth in (0, 1, 3, 6, 8, 9, 12)]
    matrix = rng.choice([*range(8), np.nan, np.inf, -np.inf], size=(size, 5))
    expected = sum(tree.output(matrix) for tree in trees)
    monkeypatch.setattr(forest, "_MOST_MASKED_SPLITS", most_splits)
    monkeypatch.setattr(
        Tree,
        "output",
        lambda tree, rows: actual_depths.append(tree.depth)
        or original_output(tree, rows),
    )
    assert (scoring.margins(Forest(trees), matrix) == expected).all()
    assert actual_depths == walked_depths
