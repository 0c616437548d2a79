"""Test distributed trees against a reference implementation, and the tree, probability and graph feature jobs."""

from dataclasses import replace
from math import comb

import numpy as np
import pandas as pd
import pytest

from tabweave.functions import trees
from tabweave.operators import triangles
from tabweave.plans.inputs_sql import INSPECTION_FEATURES
from tabweave.sources.tables import read_table, create_small_table
from tests.support import make_graph

NUM_TREES = 12


def reference_boosting(x, y, settings):
    """Return gradient boosting predictions for all rows using an exhaustive split search.

    Each level of each tree chooses splits from the residuals available at that step, which may be stale.
    """
    is_logistic = settings.objective == "logistic"
    depth = settings.max_depth
    penalty = settings.penalty
    margins = [
        np.full(len(y), np.log(y.mean() / (1 - y.mean())) if is_logistic else y.mean())
    ]
    for tree in range(settings.num_trees):
        active_nodes, leaves = [np.arange(len(y))], []
        for level in range(depth):
            margin = margins[max(0, tree + level + 1 - depth)]
            predictions = 1 / (1 + np.exp(-margin)) if is_logistic else margin
            gradient, hessian = predictions - y, (
                predictions * (1 - predictions) if is_logistic else np.ones(len(y))
            )

            def score_split(split):
                return sum(
                    gradient[rows].sum() ** 2 / (hessian[rows].sum() + penalty)
                    for rows in split
                )

            best_splits = []
            for rows in active_nodes:
                columns = x[rows][:, settings.drawn_features(tree, x.shape[1])].T
                left_masks = (
                    values <= threshold
                    for values in columns
                    for threshold in np.unique(values)[:-1]
                )
                best_splits.append(
                    max(
                        [[rows], *([rows[mask], rows[~mask]] for mask in left_masks)],
                        key=score_split,
                    )
                )
            leaves += [split[0] for split in best_splits if len(split) == 1]
            active_nodes = [
                rows for split in best_splits if len(split) == 2 for rows in split
            ]
        margins.append(margins[-1].copy())
        for rows in leaves + active_nodes:
            margins[-1][rows] -= (
                settings.learning_rate
                * gradient[rows].sum()
                / (hessian[rows].sum() + penalty)
            )
    return 1 / (1 + np.exp(-margins[-1])) if is_logistic else margins[-1]


@pytest.mark.parametrize("depth", [1, 5, 8])
def test_bitmap_traversal_matches_standard_traversal(depth):
    rng = np.random.default_rng(depth)
    bins = rng.integers(0, 256, (4, 1001), np.uint8)
    num_nodes = 2 << depth
    tree = trees.Tree(
        rng.integers(0, 4, num_nodes),
        rng.integers(0, 256, num_nodes, np.uint8),
        np.zeros(num_nodes),
    )
    bitmap_depth = min(depth, trees.BITMAP_LEVELS)
    assert (
        tree._by_bitmaps(bins, bitmap_depth)
        == tree.descend(bins.astype(float), bitmap_depth)
    ).all()
    assert (tree.descend(bins) == tree.descend(bins.astype(float))).all()


@pytest.mark.parametrize("sizes", [(1, 2, 9, 64), (9, 65, 90)])
def test_only_high_degree_external_vertices_trigger_graph_triangle_count(
    spark, monkeypatch, sizes
):
    adjacency = np.triu(np.random.default_rng(0).random((90, 90)) < 0.7, 1)
    calls = []
    original_per_vertex = triangles._per_vertex
    monkeypatch.setattr(triangles, "CORE_DEGREE", 64)
    monkeypatch.setattr(
        triangles,
        "_per_vertex",
        lambda graph: calls.append(graph) or original_per_vertex(graph),
    )
    external_edges = create_small_table(
        spark,
        [(size, dst) for size in sizes for dst in range(size)],
        "src bigint, dst bigint",
    )

    result = triangles.compute_external_clustering(
        external_edges, make_graph(spark, range(90), np.argwhere(adjacency).tolist())
    )

    expected = [
        (size, size, adjacency[:size, :size].sum() / max(1, comb(size, 2)))
        for size in sizes
    ]
    np.testing.assert_allclose(sorted(map(tuple, result.collect())), expected)
    assert bool(calls) == (max(sizes) > 64)
