"""Incremental connected components, backed by a persisted union-find forest.

The ``forwarding`` table is append-only and sorted by id. Each vertex either points to a ``parent`` or is a root, which
holds its component's label, size and totals. A batch looks up only its own vertices and resolves them to their roots,
and a merge writes one row per merged component, regardless of component size. Union by size attaches the smaller
component to the larger, which bounds path length at log2(size) (Tarjan and van Leeuwen, *Worst-case Analysis of Set
Union Algorithms*, 1984).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tabweave.execution import broadcast_if_small, checkpoint, checkpoint_with_count
from tabweave.graph import Graph
from tabweave.operators.components import connected_components, label_components
from tabweave.sources.output import LayeredTables, OutputFolder
from tabweave.sources.sorted_tables import look_up, add_sort_key


@dataclass(frozen=True)
class StoredComponents:
    """Persisted connected components, with per-component sums of the vertex columns listed in ``totals``.

    Each update reads the forest as it was before its ``version``, so replaying a batch is idempotent.
    """

    output: OutputFolder
    totals: Sequence[str] = ()

    def exists(self) -> bool:
        """Whether anything has been stored."""
        return self._tables.exists()

    def start(self, vertices: DataFrame) -> None:
        """Initialise the forest at version 0, with each ``id`` as a singleton component."""
        self._store(
            self._alone(vertices).withColumn(
                "parent", F.when(F.lit(False), F.col("id"))
            ),
            0,
        )

    def find(self, ids: DataFrame, before: int | None = None) -> DataFrame:
        """Return the ``root``, ``component``, ``size`` and totals of each stored id. ``ids`` must be distinct."""
        pending = ids.select("id", F.col("id").alias("root"))
        resolved = []
        while True:
            pending_metrics = Observation()
            step = pending.join(
                broadcast_if_small(*self._current_rows(pending, before)), "root"
            )
            step = checkpoint(
                step.observe(pending_metrics, F.count("parent").alias("rows"))
            )
            resolved.append(
                step.filter("parent IS NULL").select("id", "root", *self._summary)
            )
            if not pending_metrics.get["rows"]:
                return reduce(DataFrame.union, resolved)
            pending = step.filter("parent IS NOT NULL").selectExpr(
                "id", "parent AS root"
            )

    def add(
        self, edges: DataFrame, version: int, vertices: DataFrame | None = None
    ) -> DataFrame:
        """Add new vertices, then edges. Edges with an unknown endpoint are ignored.

        Returns the ``component``, ``size`` and totals of each new or updated component, plus a tombstone row with size
        0 for each label that is no longer in use.
        """
        edges = checkpoint(edges.select("src", "dst").filter("src != dst"))
        members, num_members = checkpoint_with_count(
            self._members(edges, vertices, version)
        )
        for endpoint in ("src", "dst"):
            roots = broadcast_if_small(
                members.select("id", "root").toDF(endpoint, f"{endpoint}_root"),
                num_members,
            )
            edges = edges.join(roots, endpoint)
        groups = label_components(
            edges.selectExpr("src_root AS src", "dst_root AS dst")
        ).toDF("root", "group")
        components = (
            members.drop("id").dropDuplicates(["root"]).join(groups, "root", "left")
        )
        components = checkpoint(
            components.withColumn("group", F.coalesce("group", "root"))
        )
        merged, num_merged = checkpoint_with_count(
            components.groupBy("group")
            .agg(
                F.max_by("root", F.struct("size", "root")).alias("id"),
                F.min("component").alias("component"),
                *(F.sum(name).alias(name) for name in ("size", *self.totals)),
                F.expr("count(*) > 1 OR any(is_new) AS has_changed"),
            )
            .filter("has_changed")
        )
        new_roots = merged.selectExpr("group", "id AS parent", "component AS label")
        components = components.join(broadcast_if_small(new_roots, num_merged), "group")
        parent_links = components.filter("root != parent").selectExpr(
            "root AS id", "parent"
        )
        self._store(parent_links.unionByName(merged, allowMissingColumns=True), version)
        tombstones = components.filter("NOT is_new AND component != label").selectExpr(
            "component", "0L AS size"
        )
        return merged.select(self._summary).unionByName(
            tombstones, allowMissingColumns=True
        )

    def labels(self) -> DataFrame:
        """Return the ``id`` and ``component`` of every vertex. Unlike a batch update, this scans the whole forest."""
        rows = self._tables.read("rows")
        forest = rows.filter("parent IS NOT NULL").selectExpr(
            "id AS src", "parent AS dst"
        )
        return connected_components(
            Graph(rows.select("id").distinct(), forest, is_simple=True)
        )

    @property
    def _tables(self) -> LayeredTables:
        return LayeredTables(
            self.output.spark, f"{self.output.path}/forwarding", {"rows": []}
        )

    @property
    def _summary(self) -> list[str]:
        return ["component", "size", *self.totals]

    def _alone(self, vertices: DataFrame) -> DataFrame:
        return vertices.selectExpr(
            "id", "id AS root", "id AS component", "1L AS size", *self.totals
        )

    def _members(
        self, edges: DataFrame, vertices: DataFrame | None, version: int
    ) -> DataFrame:
        endpoints = edges.selectExpr("explode(array(src, dst)) AS id").distinct()
        members = []
        if vertices is not None:
            members.append(self._alone(vertices).withColumn("is_new", F.lit(True)))
            endpoints = endpoints.join(vertices, "id", "left_anti")
        if vertices is None or self._tables.notes(version):
            members.append(
                self.find(checkpoint(endpoints), version).withColumn(
                    "is_new", F.lit(False)
                )
            )
        return reduce(DataFrame.union, members)

    def _current_rows(
        self, lookup_keys: DataFrame, before: int | None
    ) -> tuple[DataFrame, int]:
        """Return the latest row per key and the row count. A root only grows, and is final once it has a parent."""
        rows = look_up(
            self._tables.read("rows", before), add_sort_key(lookup_keys, "root")
        )
        latest = F.max_by(
            F.struct("parent", *self._summary),
            F.struct(F.col("parent").isNotNull(), "size"),
        )
        return checkpoint_with_count(
            rows.groupBy("id")
            .agg(latest.alias("row"))
            .selectExpr("id AS root", "row.*")
        )

    def _store(self, rows: DataFrame, version: int) -> None:
        self._tables.add(
            {"rows": add_sort_key(rows.select("id", "parent", *self._summary), "id")},
            version,
        )
