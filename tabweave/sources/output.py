"""Versioned storage for job output, with one subfolder per job.

Each write goes to a new numbered subfolder of its table and becomes visible only once a commit marker is created next
to it. As a result, an interrupted run never exposes partial data, a retry supersedes the failed attempt, the previous
version stays readable in the meantime, and nothing has to be deleted::

    <output>/<job>/edges/0000000000-000-full/            uncommitted attempt, ignored
    <output>/<job>/edges/0000000000-001-full/            the retry
    <output>/<job>/edges/0000000000-001-full.done
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabweave.ensemble import Ensemble
from tabweave.execution import run_concurrently, new_shared_path
from tabweave.functions.columns import select_columns, quoted
from tabweave.graph import Graph
from tabweave.sources import files
from tabweave.sources.sorted_tables import SMALL_PAGE_OPTIONS, SORT_KEY, sort_for_write
from tabweave.sources.tables import create_small_table

log = logging.getLogger(__name__)

MAX_PENDING_UPSERTS = 32
LAYERS_PER_FOLD = 8

GRAPH_ID_COLUMNS = {"vertices": ["id"], "edges": ["src", "dst"]}

_COMMIT_MARKER_PATTERN = re.compile(
    r"(?P<folder>(?P<version>\d+)-\d+-(?:(?P<full>full)|part(?P<since>\d*)))\.done"
)
_METADATA_FILE = "_notes.json"


class _Commit(NamedTuple):
    """A committed write that covers all versions from ``since`` through ``version``."""

    version: int
    since: int
    path: str


class CommitLog:
    """Tracks the committed writes of one dataset.

    Streams pass their batch id as the ``version``. Rewriting a version replaces it, so replaying a batch is
    idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current_writes())

    def location(self) -> str:
        """Return the single folder that holds the full current dataset, for use by external tools."""
        *earlier, latest = self._required_writes()
        if earlier:
            raise ValueError(
                f"{self.path} is spread over several writes. Export what is read from it to get one."
            )
        return latest.path

    def is_partial(self, folder: str) -> bool:
        """Return whether a subfolder is an uncommitted write, a delta, or a snapshot with later deltas."""
        if not (marker := _COMMIT_MARKER_PATTERN.fullmatch(f"{folder}.done")):
            return False
        earlier_paths = [commit.path for commit in self._current_writes()[:-1]]
        return (
            not marker["full"]
            or marker.string not in self._names()
            or f"{self.path}/{folder}" in earlier_paths
        )

    def next_version(self) -> int:
        """Return the version that follows the latest commit."""
        return max((commit.version + 1 for commit in self._current_writes()), default=0)

    def notes(self, before: int | None = None) -> dict:
        """Return the metadata of the latest commit, or of the latest one before the given version."""
        commits = self._current_writes(before)
        return (
            commits
            and files.read_json(self.spark, f"{commits[-1].path}/{_METADATA_FILE}")
        ) or {}

    def publish(
        self,
        write_fn: Callable[[str], object],
        version: int | None = None,
        since: int = 0,
        notes: Mapping | None = None,
    ) -> str:
        """Call ``write_fn`` on a new subfolder, commit it and return its path."""
        prefix = f"{self.next_version() if version is None else version:010d}-"
        attempts = [
            int(name.split("-")[1]) for name in self._names() if name.startswith(prefix)
        ]
        folder = f"{self.path}/{prefix}{max(attempts, default=-1) + 1:03d}-{f'part{since}' if since else 'full'}"
        write_fn(folder)
        if notes:
            files.write_json(self.spark, f"{folder}/{_METADATA_FILE}", notes)
        files.create_marker(self.spark, f"{folder}.done")
        return folder

    def _names(self) -> list[str]:
        return files.children(self.spark, self.path)

    def _current_writes(self, before: int | None = None) -> list[_Commit]:
        latest_attempts, active_commits = {}, []
        for marker in filter(
            None, map(_COMMIT_MARKER_PATTERN.fullmatch, self._names())
        ):
            version = int(marker["version"])
            if before is None or version < before:
                since = 0 if marker["full"] else int(marker["since"] or version)
                latest_attempts[version] = _Commit(
                    version, since, f"{self.path}/{marker['folder']}"
                )
        for commit in sorted(latest_attempts.values(), reverse=True):
            if not active_commits or commit.version < active_commits[-1].since:
                active_commits.append(commit)
        return active_commits[::-1]

    def _required_writes(self, before: int | None = None) -> list[_Commit]:
        if commits := self._current_writes(before):
            return commits
        raise FileNotFoundError(f"Nothing has been stored in {self.path} yet.")


class StoredTable(CommitLog):
    """A table stored as its latest full snapshot plus the deltas written since.

    With a ``key``, a later row replaces an earlier one with the same key. A row for which the SQL condition ``live``
    is false is a tombstone for its key. Both settings are saved in the table metadata, so readers need not pass them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None,
        key: Sequence[str],
        live: str | None,
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self.key = list(key)
        self.live = live

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as they were before the given version."""
        if self.schema and not self._current_writes(before):
            return create_small_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        paths = [commit.path for commit in self._required_writes(before)]
        if len(paths) == 1 or not (key := (notes := self.notes(before)).get("key")):
            return reader.parquet(*paths)
        # Only the deltas are aggregated; the base snapshot just needs an anti join on their keys.
        base_df = reader.parquet(paths[0])
        delta_df = reader.parquet(*paths[1:])
        latest_row = F.max_by(
            F.struct(*map(quoted, base_df.columns)), F.col("_metadata.file_path")
        ).alias("_row")
        unchanged_df = select_columns(
            base_df.join(delta_df, key, "left_anti"), base_df.columns
        )
        return unchanged_df.union(
            delta_df.groupBy(*key)
            .agg(latest_row)
            .select("_row.*")
            .filter(notes["live"] or "true")
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table and return the rows read back from storage."""
        return self._write_rows(rows, version, since=0)

    def append(self, rows: DataFrame, version: int) -> DataFrame:
        """Append rows to the table and return them read back from storage."""
        return self._write_rows(rows, version, since=version)

    def upsert(self, updates: DataFrame, version: int) -> None:
        """Write only the changed rows, periodically compacting them into a full snapshot to keep reads fast."""
        self.append(updates, version)
        if len(self._current_writes()) > MAX_PENDING_UPSERTS:
            self.replace(self.read(), version)

    def _write_rows(
        self, rows: DataFrame, version: int | None, since: int
    ) -> DataFrame:
        """Commit the rows. A table owned by a stream rejects schema changes, key changes and batch job writes."""
        notes = (
            {}
            if version is None
            else {
                "columns": rows.schema.simpleString(),
                "key": self.key,
                "live": self.live,
            }
        )
        if self.exists() and self.notes() != notes:
            raise ValueError(
                f"{self.path} holds the table of another writer. Choose another name or folder."
            )
        if self.live and not since:
            rows = rows.filter(self.live)
        folder = self.publish(
            partial(_write_and_log_count, rows), version, since, notes
        )
        return self.spark.read.schema(rows.schema).parquet(folder)


class LayeredTables(CommitLog):
    """Tables that are committed together. Each commit is a layer that adds rows and may delete earlier ones by id.

    ``ids`` maps each table to the columns that are matched against deleted ids. A table with a ``SORT_KEY`` column
    is sorted by it.
    """

    def __init__(
        self, spark: SparkSession, path: str, ids: Mapping[str, Sequence[str]]
    ):
        super().__init__(spark, path)
        self.ids = ids

    def read(self, name: str, before: int | None = None, since: int = 0) -> DataFrame:
        """Read a table from version ``since`` (inclusive) to ``before`` (exclusive), with deletes applied."""
        layers = [
            commit
            for commit in self._required_writes(before)
            if commit.version >= since
        ]
        rows = self._stacked(layers, name)
        if tombstones := self._stacked(layers[1:], "removed"):
            tombstones = tombstones.toDF("_id", "_removed_in")
            for column in self.ids[name]:
                rows = rows.join(
                    tombstones,
                    F.expr(f"{quoted(column)} = _id AND _layer < _removed_in"),
                    "left_anti",
                )
        return rows.drop("_layer")

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        version: int | None = None,
        **notes: object,
    ) -> list[DataFrame]:
        """Overwrite all tables and return them read back from storage."""
        return self._write_layer(tables, version, 0, notes)

    def add(
        self, tables: Mapping[str, DataFrame], version: int, **notes: object
    ) -> list[DataFrame]:
        """Append a layer and return its stored tables. A table named ``removed`` lists the ids to delete first.

        Compaction is tiered: every ``LAYERS_PER_FOLD`` layers of one tier are merged into one layer of the next. Each
        row is thus rewritten a logarithmic number of times, and a read opens a logarithmic number of folders.
        """
        stored_tables, span = self._write_layer(tables, version, version, notes), 1
        while version and version % (span * LAYERS_PER_FOLD) == 0:
            span *= LAYERS_PER_FOLD
        recent_layers = [
            commit
            for commit in self._current_writes(version + 1)
            if commit.since > version - span
        ]
        if len(recent_layers) > 1:
            compacted = {
                name: self.read(name, version + 1, recent_layers[0].since)
                for name in self.ids
            }
            if tombstones := self._stacked(recent_layers, "removed"):
                compacted["removed"] = tombstones.drop("_layer").distinct()
            self._write_layer(compacted, version, recent_layers[0].since, notes)
        return stored_tables

    def _write_layer(
        self,
        tables: Mapping[str, DataFrame],
        version: int | None,
        since: int,
        notes: Mapping,
    ) -> list[DataFrame]:
        def write_tables(path: str) -> None:
            run_concurrently(
                self.spark,
                [
                    partial(_write_and_log_count, rows, f"{path}/{name}")
                    for name, rows in tables.items()
                ],
            )

        schemas = {name: rows.schema.jsonValue() for name, rows in tables.items()}
        folder = self.publish(
            write_tables, version, since, {**notes, "schemas": schemas}
        )
        return [
            self.spark.read.schema(tables[name].schema).parquet(f"{folder}/{name}")
            for name in self.ids
        ]

    def _stacked(self, layers: Sequence[_Commit], name: str) -> DataFrame | None:
        layer_dfs = [
            self.spark.read.schema(StructType.fromJson(schema))
            .parquet(f"{layer.path}/{name}")
            .withColumn("_layer", F.lit(layer.version))
            for layer in layers
            if (
                schema := files.read_json(self.spark, f"{layer.path}/{_METADATA_FILE}")[
                    "schemas"
                ].get(name)
            )
        ]
        return reduce(DataFrame.unionByName, layer_dfs) if layer_dfs else None


class OutputFolder:
    """Named tables, graphs and models under one path; by default a new one under ``spark.checkpoint.dir``.

    A ``job`` works in its own subfolder, so any jobs can share a path. Readers name a result as ``<job>/<name>``.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, job: str | None = None
    ):
        root = str(path).rstrip("/") if path else new_shared_path(spark, "output")
        self.spark = spark
        self.path = f"{root}/{job}" if job else root

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        key: Sequence[str] = (),
        live: str | None = None,
    ) -> StoredTable:
        """Return a handle to the named table. With a schema, it reads as empty until the first write."""
        return StoredTable(self.spark, f"{self.path}/{name}", schema, key, live)

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table, log its size and return the stored rows."""
        return self.table(name).replace(rows)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def export(
        self, name: str, rows: DataFrame, file_format: str, **options: str
    ) -> str:
        """Export rows for external tools in any Spark format (csv, json, orc, ...) and return the folder path."""
        return self.table(name).publish(
            rows.write.format(file_format).options(**options).save
        )

    def graph(self, name: str) -> LayeredTables:
        """Return a handle to a stored graph's vertex and edge tables. Deleting a vertex also deletes its edges."""
        return LayeredTables(self.spark, f"{self.path}/{name}", GRAPH_ID_COLUMNS)

    def write_graph(self, name: str, graph: Graph, **notes: object) -> Graph:
        """Atomically overwrite a graph's vertex and edge tables, log their sizes and return the stored graph."""
        tables = self.graph(name).replace(
            {"vertices": graph.vertices, "edges": graph.edges}, **notes
        )
        return Graph(*tables, graph.is_simple)

    def read_graph(self, name: str) -> Graph:
        """Read the current version of a stored graph."""
        return Graph(self.graph(name).read("vertices"), self.graph(name).read("edges"))

    def write_model(
        self,
        name: str,
        model: Ensemble | None,
        skip_reason: str = "there was nothing to learn from",
    ) -> None:
        """Overwrite a saved model, storing its nodes as a table and its features and settings as metadata.

        If ``model`` is None, ``skip_reason`` is recorded so that a stale model is not mistaken for this run's output.
        """
        if model is None:
            log.warning("No model was saved in %s: %s", self.path, skip_reason)
            self.table(name).publish(
                lambda folder: None, notes={"withdrawn": skip_reason}
            )
        else:
            nodes = self.spark.createDataFrame(model.nodes).coalesce(1)
            log.info(
                "Saved a model to %s",
                self.table(name).publish(
                    nodes.write.parquet, notes=model.description()
                ),
            )

    def read_model(self, name: str) -> Ensemble:
        """Load the current version of a saved model."""
        if skip_reason := (notes := self.table(name).notes()).get("withdrawn"):
            raise FileNotFoundError(
                f"The latest run saved no model in {self.path}/{name}: {skip_reason}"
            )
        return Ensemble.from_description(notes, self.read(name).toArrow())


def _write_and_log_count(rows: DataFrame, path: str) -> None:
    observation, (rows, options) = Observation(), (
        (sort_for_write(rows), SMALL_PAGE_OPTIONS)
        if SORT_KEY in rows.columns
        else (rows, {})
    )
    rows.observe(observation, F.count("*").alias("rows")).write.options(
        **options
    ).parquet(path)
    log.info(
        "Wrote %d rows, %d columns, to %s",
        observation.get["rows"],
        len(rows.columns),
        path,
    )
