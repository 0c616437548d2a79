"""A trained boosted tree ensemble, stored as a table of nodes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa

from tabweave.functions.trees import Tree
from tabweave.settings import ModelSettings

NODE_SCHEMA = pa.schema(
    {
        "tree": "int32",
        "node": "int32",
        "feature": "string",
        "threshold": "f8",
        "leaf_value": "f8",
        "gain": "f8",
    }
)


@dataclass(frozen=True)
class Ensemble:
    """A boosted tree model. A row's margin is ``base_value`` plus the ``leaf_value`` it reaches in each tree.

    Attributes:
        features: The input columns, in order.
        settings: The training settings. The objective determines how a margin is converted to a prediction.
        nodes: One row per node. Node n of a ``tree`` is either a leaf or a split that routes rows with ``feature`` <=
            ``threshold`` to node 2n and all other rows to 2n + 1. ``gain`` is proportional to the split's loss
            reduction.
    """

    features: tuple[str, ...]
    settings: ModelSettings
    base_value: float
    nodes: pa.Table

    @classmethod
    def from_description(cls, metadata: Mapping, nodes: pa.Table) -> Ensemble:
        """Rebuild a model from the metadata returned by ``description`` and its node table."""
        settings = ModelSettings(**metadata["settings"])
        return cls(tuple(metadata["features"]), settings, metadata["base_value"], nodes)

    def description(self) -> dict:
        """Return the model metadata (every field except ``nodes``) as plain Python values."""
        return {
            "features": self.features,
            "settings": asdict(self.settings),
            "base_value": self.base_value,
        }

    def trees(self) -> list[Tree]:
        """Convert the node table to array-backed trees for scoring."""
        depth = self.settings.max_depth
        feature_index = {name: i for i, name in enumerate(self.features)}
        trees = [
            Tree.bare(depth, np.float64(np.inf)) for _ in range(self.settings.num_trees)
        ]
        for row in self.nodes.to_pylist():
            tree, node = trees[row["tree"]], row["node"]
            if row["feature"] is None:
                tree.value[node << (depth + 1 - node.bit_length())] = row["leaf_value"]
            else:
                tree.feature[node], tree.threshold[node] = (
                    feature_index[row["feature"]],
                    row["threshold"],
                )
        return trees

    def tree_features(self) -> list[tuple[int, str]]:
        """Return a (tree index, feature name) pair for every feature sampled for each tree."""
        samples = (
            self.settings.drawn_features(tree, len(self.features))
            for tree in range(self.settings.num_trees)
        )
        return [
            (tree, self.features[i])
            for tree, indices in enumerate(samples)
            for i in indices
        ]

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain, or all zeros if there are no splits."""
        gains = dict.fromkeys(self.features, 0.0)
        for split in self.nodes.select(["feature", "gain"]).drop_null().to_pylist():
            gains[split["feature"]] += split["gain"]
        total_gain = sum(gains.values()) or 1.0
        return {name: gain / total_gain for name, gain in gains.items()}
