"""Run and model configuration, with the defaults used by the built-in jobs."""

from __future__ import annotations

import random
import tomllib
from dataclasses import dataclass, field
from pathlib import Path

from tabweave.functions.columns import TARGET
from tabweave.functions.graph_measures import GRAPH_FEATURES, NODE_FEATURES
from tabweave.functions.trees import LOGISTIC, OBJECTIVES, SQUARED_ERROR
from tabweave.operators.profiling import PROFILE_STATISTICS


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters and cross-validation settings for gradient-boosted trees.

    Attributes:
        label: The column to predict.
        objective: 'squared_error' for regression, or 'logistic' for binary classification probabilities.
        row_sampling: The fraction of rows sampled to train each tree.
        column_sampling: The fraction of features that each tree may split on.
        l2_penalty: L2 regularisation added to each leaf's Hessian sum, which shrinks the values of small leaves.
            Defaults to 1 for the logistic objective, whose Hessian can approach zero, and 0 otherwise.
        max_bins: The maximum number of bins per feature; splits fall on bin boundaries.
    """

    max_depth: int = 6
    learning_rate: float = 0.1
    num_trees: int = 100
    row_sampling: float = 0.8
    column_sampling: float = 0.8
    min_leaf_rows: int = 1
    seed: int = 42
    folds: int = 5
    label: str = TARGET
    objective: str = SQUARED_ERROR
    l2_penalty: float | None = None
    max_bins: int = 64

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError(
                f"Cross-validation needs at least two folds, not {self.folds}."
            )
        if self.objective not in OBJECTIVES:
            raise ValueError(
                f"Unknown objective '{self.objective}'; choose from {list(OBJECTIVES)}."
            )
        if min(self.num_trees, self.min_leaf_rows) < 1 or not (
            1 <= self.max_depth <= 12 and 2 <= self.max_bins <= 256
        ):
            raise ValueError(
                "A model needs a tree, a depth of 1 to 12, 2 to 256 bins, and a row in each leaf."
            )
        if not (0 < self.row_sampling <= 1 and 0 < self.column_sampling <= 1):
            raise ValueError(
                "The sampled shares of rows and columns must be above 0 and at most 1."
            )

    @property
    def penalty(self) -> float:
        """The effective L2 penalty: ``l2_penalty`` if set, otherwise the objective's default."""
        return (
            float(self.objective == LOGISTIC)
            if self.l2_penalty is None
            else self.l2_penalty
        )

    def drawn_features(self, tree_index: int, num_features: int) -> list[int]:
        """Deterministically sample the indices of the features that a tree may split on."""
        sample_size = max(1, round(self.column_sampling * num_features))
        return sorted(
            random.Random(f"{self.seed}:{tree_index}").sample(
                range(num_features), sample_size
            )
        )


@dataclass(frozen=True)
class RunSettings:
    """Settings for I/O, sampling, graph construction, feature extraction, visualization and training.

    Attributes:
        input: The input folder, used if neither the command line nor the caller specifies one.
        output: The output folder, used if neither the command line nor the caller specifies one.
        vertex_table: The path to a stored graph's Parquet vertex table, absolute or relative to the input folder.
        edge_table: The path to the Parquet edge table, resolved like ``vertex_table``.
        sample_size: The number of input rows to sample before any processing; None uses all rows.
        correlation_threshold: The minimum absolute correlation required to create an edge.
        mutual_info_threshold: The minimum mutual information, in nats, required to create an edge.
        pagerank: If False, exclude the ``pagerank`` feature even if it is requested.
        connected_components: If False, exclude features that depend on connected components.
        triangle_count: If False, exclude features that depend on triangle counts.
        node_features: The per-vertex features to output.
        graph_features: The graph-level features to output.
        statistical_features: The column statistics to output.
        max_nodes: The maximum number of vertices in the display graph.
        node_size: The node feature or vertex column that sets vertex size in the display graph.
        edge_width: The edge column that sets edge width in the display graph. Defaults to ``correlation`` for feature
            graphs and ``weight`` otherwise.
    """

    input: str | None = None
    output: str | None = None
    vertex_table: str | None = None
    edge_table: str | None = None
    sample_size: int | None = None
    correlation_threshold: float = 0.7
    mutual_info_threshold: float = 0.3
    pagerank: bool = True
    pagerank_iterations: int = 20
    reset_probability: float = 0.15
    connected_components: bool = True
    triangle_count: bool = True
    node_features: tuple[str, ...] = (
        "degree",
        "in_degree",
        "out_degree",
        "pagerank",
        "clustering_coefficient",
    )
    graph_features: tuple[str, ...] = ("num_components", "num_triangles", "density")
    statistical_features: tuple[str, ...] = ("mean", "std", "skewness", "kurtosis")
    max_nodes: int = 1000
    node_size: str = "degree"
    edge_width: str | None = None
    model: ModelSettings = field(default_factory=ModelSettings)

    def __post_init__(self) -> None:
        for requested, supported in (
            (self.node_features, NODE_FEATURES),
            (self.graph_features, GRAPH_FEATURES),
            (self.statistical_features, PROFILE_STATISTICS),
        ):
            if unknown := [name for name in requested if name not in supported]:
                raise ValueError(
                    f"Unknown features {unknown}; choose from {list(supported)}."
                )

    @classmethod
    def from_file(cls, path: str | Path) -> RunSettings:
        """Load settings from a TOML file keyed by attribute name, with model settings in a ``[model]`` table."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        config = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in config.items()
        }
        try:
            return cls(**{**config, "model": ModelSettings(**config.get("model", {}))})
        except TypeError as exc:
            raise ValueError(f"Invalid settings in {path}: {exc}") from exc

    def enabled(self, features: tuple[str, ...]) -> list[str]:
        """Return the given features, excluding any whose algorithm is disabled."""
        enabled_by_feature = {
            "pagerank": self.pagerank,
            "num_components": self.connected_components,
            "connectivity": self.connected_components,
            "num_triangles": self.triangle_count,
            "clustering_coefficient": self.triangle_count,
        }
        return [name for name in features if enabled_by_feature.get(name, True)]
