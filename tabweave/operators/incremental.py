"""Incremental updates to stored instance graphs, at a cost that scales with the batch rather than the history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame

from tabweave.execution import checkpoint_with_count
from tabweave.functions.columns import KEY, select_columns, quoted
from tabweave.graph import Graph
from tabweave.operators.grid import Grid, on_curve
from tabweave.operators.instance_graph import (
    MergeResult,
    compute_graph_delta,
    drop_incident_edges,
    build_incremental_graph,
    format_instance_id,
)
from tabweave.operators.similarity import (
    MIN_SIMILARITY,
    Points,
    fit_grid,
    similarity_to_radius,
)
from tabweave.sources.output import LayeredTables, OutputFolder
from tabweave.sources.sorted_tables import (
    SORT_KEY,
    has_integral_key,
    look_up,
    add_sort_key,
)

# Rebuild the index once it has grown by this factor, which keeps the amortised rebuild cost per row constant.
MAX_GROWTH = 4


@dataclass(frozen=True)
class RowIndex:
    """An index of stored rows: keys and features Z-ordered by grid cell, plus a sorted table of keys.

    Nearby rows mostly share Parquet pages, so a batch from one region reads little data outside that region. The grid
    and row count are stored as index metadata. Lookups read a snapshot from ``before`` a given version, so a replayed
    batch gets the same results as its first attempt.
    """

    output: OutputFolder
    features: Sequence[str]
    key: str = KEY
    min_similarity: float = MIN_SIMILARITY

    def near(self, points: Points, before: int) -> Points:
        """Materialise the result of ``rows_near`` for the points, so it is read only once."""
        return Points.store(
            self.rows_near(points.rows, before), self.features, self.key
        )

    def rows_near(self, rows: DataFrame, before: int) -> DataFrame:
        """Return the stored rows in the cells that ``rows`` map to, a superset of the rows similar to any of them."""
        if not (metadata := self._tables.notes(before)):
            return self._narrow(rows).limit(0)
        probes = self._grid(metadata).assign(
            self._narrow(rows), self._coordinates, name=on_curve
        )
        return self._narrow(
            look_up(
                self._tables.read("cells", before),
                probes.withColumnRenamed("_cell", SORT_KEY),
            )
        )

    def known_keys(self, rows: DataFrame, before: int) -> tuple[DataFrame, int]:
        """Return the keys of ``rows`` that are already indexed, and their count."""
        if not self._tables.notes(before):
            return rows.select(self.key).limit(0), 0
        matches = look_up(
            self._tables.read("keys", before), add_sort_key(rows, self.key)
        ).select(self.key)
        is_exact = has_integral_key(matches, self.key) and has_integral_key(
            rows, self.key
        )
        return checkpoint_with_count(
            matches if is_exact else matches.join(rows, self.key, "left_semi")
        )

    def unknown(self, rows: DataFrame, before: int) -> Points:
        """Return the valid rows whose keys are not yet indexed."""
        points = Points.of(rows, self.features, self.key)
        return points.without(*self.known_keys(points.rows, before))

    def build(
        self, points: Points, version: int, keys: DataFrame | None = None
    ) -> None:
        """Overwrite the index with the points, using a grid fitted to them.

        ``keys`` may be a Parquet table of the same rows, so the key column can be read without scanning the features.
        """
        grid = fit_grid(points, self._reach)
        metadata = {
            "grid": astuple(grid),
            "rows": points.num_rows,
            "fitted": points.num_rows,
        }
        self._tables.replace(
            self._entries(points.rows, metadata, keys), version, **metadata
        )

    def add(
        self, points: Points, version: int, removed: DataFrame | None = None
    ) -> None:
        """Delete the rows with the ``removed`` keys, then insert the points."""
        if not (metadata := self._tables.notes(version)):
            return self.build(points, version)
        metadata["rows"] += points.num_rows
        tombstones = {"removed": removed} if removed else {}
        self._tables.add(
            {**self._entries(points.rows, metadata), **tombstones}, version, **metadata
        )
        if metadata["rows"] > MAX_GROWTH * metadata["fitted"]:
            rows = self._narrow(self._tables.read("cells", version + 1))
            self.build(Points(rows, rows.count(), self.features, self.key), version)

    @property
    def _tables(self) -> LayeredTables:
        id_columns = {"cells": [self.key], "keys": [self.key]}
        return LayeredTables(
            self.output.spark, f"{self.output.path}/row_index", id_columns
        )

    @property
    def _reach(self) -> float:
        return 2 * similarity_to_radius(self.min_similarity)

    @property
    def _coordinates(self) -> list[str]:
        return list(map(quoted, self.features))

    def _narrow(self, rows: DataFrame) -> DataFrame:
        return select_columns(rows, [self.key, *self.features])

    def _grid(self, metadata: dict) -> Grid:
        if (grid := Grid(*metadata["grid"])).reach != self._reach:
            raise ValueError(
                f"The rows in {self.output.path} were linked at another similarity. Use a new folder."
            )
        return grid

    def _entries(
        self, rows: DataFrame, metadata: dict, keys: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        cells = self._grid(metadata).home(
            self._narrow(rows), self._coordinates, name=on_curve
        )
        keys = (keys or rows)[[self.key]]
        return {
            "cells": cells.withColumnRenamed("_cell", SORT_KEY),
            "keys": add_sort_key(keys, self.key),
        }


@dataclass(frozen=True)
class IncrementalGraph:
    """The graph stored as ``instance_graph`` in an output folder, whose vertices retain their key and features.

    Each update is appended as a layer of added vertices, added edges and removed ids; earlier layers are never
    rewritten. The index is written first and the graph last, so an interrupted update can safely be retried.
    """

    index: RowIndex

    NAME = "instance_graph"

    def exists(self) -> bool:
        """Return whether a graph has been stored."""
        return self._tables.exists()

    def read(self) -> Graph:
        """Read the current graph."""
        return self.index.output.read_graph(self.NAME)

    def build(self, points: Points) -> Graph:
        """Overwrite the graph with one built from the points. The index is built lazily on the first merge."""
        graph = build_incremental_graph(points, self.index.min_similarity)
        return self.index.output.write_graph(
            self.NAME, graph, min_similarity=self.index.min_similarity
        )

    def append(self, rows: DataFrame, version: int) -> Graph:
        """Insert the valid rows with new keys, as for a streaming micro-batch. Returns the added vertices and edges."""
        new_points = self.index.unknown(rows, version)
        delta = compute_graph_delta(
            self.index.near(new_points, version), new_points, self.index.min_similarity
        )
        self.index.add(new_points, version)
        return self._add_layer(delta, {}, version)

    def merge(self, rows: DataFrame, built_from: Points | None = None) -> MergeResult:
        """Upsert rows so that the graph matches a full rebuild. Returns the added vertices and edges.

        A row replaces the vertex with the same key, or deletes it if any feature is not finite. The merge is
        idempotent. If the points the graph was built from are still available, pass them as ``built_from`` to build
        the index without counting and sampling the vertices again.
        """
        index = self.index
        version = self._tables.next_version()
        metadata = self._tables.notes()
        previous = self.read()
        if metadata.get("min_similarity") != index.min_similarity:
            raise ValueError(
                f"The stored graph was built with the least similarity {metadata.get('min_similarity')}."
            )
        if not metadata.get("indexed"):
            points = built_from or Points(
                previous.vertices, previous.vertices.count(), index.features, index.key
            )
            index.build(points, version - 1, keys=previous.vertices)

        new_points = Points.of(rows, index.features, index.key)
        replaced, num_replaced = index.known_keys(rows, version)
        delta = compute_graph_delta(
            index.near(new_points, version).without(replaced, num_replaced),
            new_points,
            index.min_similarity,
        )
        index.add(new_points, version, replaced if num_replaced else None)
        tombstones = (
            {"removed": replaced.select(format_instance_id(index.key).alias("id"))}
            if num_replaced
            else {}
        )
        delta = self._add_layer(delta, tombstones, version)
        kept_edges = (
            drop_incident_edges(previous.edges, tombstones["removed"], num_replaced)
            if tombstones
            else previous.edges
        )
        return MergeResult(delta.vertices, delta.edges, kept_edges=kept_edges)

    @property
    def _tables(self) -> LayeredTables:
        return self.index.output.graph(self.NAME)

    def _add_layer(
        self, delta: Graph, tombstones: dict[str, DataFrame], version: int
    ) -> Graph:
        tables = {"vertices": delta.vertices, "edges": delta.edges, **tombstones}
        return Graph(
            *self._tables.add(
                tables, version, min_similarity=self.index.min_similarity, indexed=True
            )
        )
