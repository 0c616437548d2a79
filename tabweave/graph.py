"""The property graph used by all graph operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Graph:
    """A directed multigraph stored as two DataFrames.

    Attributes:
        vertices: One row per vertex, with a unique ``id`` (a number or a string) and any other columns.
        edges: One row per edge, with ``src``, ``dst`` and any other columns. Duplicates and self-loops are allowed.
        is_simple: True if the graph is known to have no self-loops, dangling edges or duplicate edges (in either
            direction). Operators then skip the joins and shuffles needed to remove them.
    """

    vertices: DataFrame
    edges: DataFrame
    is_simple: bool = False

    def __post_init__(self) -> None:
        if self.vertices is None or "id" not in self.vertices.columns:
            raise ValueError("A graph needs a vertex table with an 'id' column.")
        if self.edges is None or not {"src", "dst"} <= set(self.edges.columns):
            raise ValueError(
                "A graph needs an edge table with 'src' and 'dst' columns."
            )


class ConvergenceError(RuntimeError):
    """Raised when a graph algorithm does not converge within its iteration limit."""


def require_graph(graph: Graph | None) -> Graph:
    """Return the graph, or raise ``ValueError`` if it is None."""
    if graph is None:
        raise ValueError("No graph was given. Build or load one first.")
    return graph
