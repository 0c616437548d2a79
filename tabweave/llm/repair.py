"""Repair conversations to match the expected structure: an optional system turn, then user/assistant pairs.

Turns are range-partitioned and sorted, so a long conversation can span many tasks. Fault detection runs on those
partitions. Edit planning collects only one byte per turn for each conversation, about the size of its audit string.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabweave.execution import materialize
from tabweave.llm.audit_steps import expand_audit_steps
from tabweave.llm.joins import materialize_lookup
from tabweave.llm.role_edits import (
    BLANK,
    DUPLICATE,
    FAULTS,
    INITIALS,
    OTHER,
    SOUND,
    TRUNCATED,
    EditCosts,
    EditPlanner,
    TurnSymbol,
)
from tabweave.llm.tasks import with_computed_columns
from tabweave.llm.texts import WHITESPACE, Texts

SENTENCE_ENDS = (".", "!", "?")
VALID_ROLE_PAIRS = ("su", "ua", "au")
COUNT_COLUMNS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")

TURNS_PER_SEGMENT = 1024

# Spark collects sampled range keys on the driver, so limit the text prefix used in the partition key.
RANGE_KEY_BYTES = 32

_SYMBOLS = dict(
    zip(
        "ABCDEFGHIJKLMNOP",
        (TurnSymbol(initial, fault) for initial in INITIALS for fault in FAULTS),
    )
)


@dataclass(frozen=True)
class RepairResult:
    """The result of ``repair_conversations``.

    Attributes:
        report: One row per ``conv_id`` with counts of ``gaps`` in turn numbers, ``blank``, ``duplicate`` and
            ``truncated`` turns and ``illegal`` adjacent role pairs, plus the edit ``cost`` and ``audit`` (edit codes).
        entries: The union of input turns and audit steps, keyed by ``conv_id`` and ``position``.
    """

    report: DataFrame
    entries: DataFrame

    @property
    def turns(self) -> DataFrame:
        """The repaired turns. A long conversation is distributed across many tasks.

        Each row has ``conv_id``, a zero-based ``turn``, ``role``, ``text``, the ``edit`` that produced it, and
        ``original_turn``, which is null for inserted turns.
        """
        return _apply_edits(self.entries)

    def digests(self, conversations: DataFrame | None = None) -> DataFrame:
        """Return the report with ``repaired_sha256``, the digest of the repaired turns as ``role:text`` lines.

        ``conversations`` supplies extra ``conv_id`` values to include; those without turns get zero counts and an empty
        audit. Hashing is sequential, so each conversation is streamed through a single task, one batch at a time.
        """
        id_field = self.report.select("conv_id").schema.toDDL()
        turns = _apply_edits(self.entries.repartition("conv_id"))
        line_expr = (
            "CAST(concat(IF(turn = 0, '', chr(10)), role, ':', text) AS BINARY) AS line"
        )
        lines = turns.selectExpr("conv_id", "turn", line_expr).sortWithinPartitions(
            "conv_id", "turn"
        )
        combined = self.report.unionByName(
            lines.mapInArrow(_digest_conversations, f"{id_field}, digest string"), True
        )
        if conversations is not None:
            combined = combined.unionByName(
                conversations.select("conv_id").distinct(), True
            )
        return combined.groupBy("conv_id").agg(
            *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in COUNT_COLUMNS),
            F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
            F.coalesce(F.max("digest"), F.sha2(F.lit(""), 256)).alias(
                "repaired_sha256"
            ),
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Detect faults in (``conv_id``, ``turn``, ``role``, ``text``) rows and repair them with minimum-cost edits.

    Each turn gets the first fault that applies: *blank* if it has no words, *duplicate* if an earlier turn in the
    conversation has the same role and text, or *truncated* if it lacks sentence-ending punctuation. A turn can be kept
    (K), deleted (D) or reassigned to user or assistant (R), and an empty turn can be inserted anywhere (I). Blank and
    duplicate turns are always deleted. Roles are matched by initial. Cost ties go to the first audit in ASCII order.

    Rows are ordered by ``turn`` (nulls first), role and text, so a duplicate row follows its original. Null roles and
    texts are treated as empty strings, and null is a valid ``conv_id``. Texts are compared in full by SHA-256,
    regardless of length. Other columns are ignored, and empty input produces empty output.
    """
    ordered = materialize(_order_turns(turns))
    schema_ddl = (
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS[1:]) + ", audit string"
    )
    plan_fn = partial(_plan_block, EditPlanner(costs))
    plans = with_computed_columns(
        _encode_conversations(_flag_duplicates(ordered)),
        plan_fn,
        schema_ddl,
        F.length("symbols"),
        F.col("symbols"),
    )
    plans = materialize(plans.drop("symbols"))

    steps = expand_audit_steps(plans)
    input_turns = (
        ordered.filter(F.col("fault") != BLANK)
        .drop("fault", "content")
        .withColumnRenamed("turn", "original_turn")
    )
    return RepairResult(
        plans.select("conv_id", *COUNT_COLUMNS, "audit"),
        input_turns.unionByName(steps, allowMissingColumns=True),
    )


def _apply_edits(entries: DataFrame) -> DataFrame:
    """Apply each audit step to its turn. Unlike a join, grouping needs no shuffle if partitioned by ``conv_id``."""
    agg_exprs = (
        F.max(name).alias(name)
        for name in ("turn", "new_role", "edit", "role", "text", "original_turn")
    )
    role_expr = "IF(edit = 'K', role, new_role) AS role"
    text_expr = "coalesce(text, '') AS text"
    return (
        entries.groupBy("conv_id", "position")
        .agg(*agg_exprs)
        .filter("edit IS NOT NULL")
        .selectExpr("conv_id", "turn", role_expr, text_expr, "edit", "original_turn")
    )


def _order_turns(turns: DataFrame) -> DataFrame:
    """Sort turns and add an increasing ``position`` (contiguous per partition), ``fault`` and a ``content`` hash."""
    normalized = turns.select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    sort_cols = ["conv_id", "turn", "role"]
    last_char = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", BLANK)
        .when(last_char.isin(*SENTENCE_ENDS), SOUND)
        .otherwise(TRUNCATED)
    )
    content_hash = F.unhex(
        F.sha2(F.concat(F.to_json(F.struct("conv_id", "role")), "text"), 256)
    )
    return (
        normalized.repartitionByRange(
            *sort_cols, F.substring(F.col("text").cast("binary"), 1, RANGE_KEY_BYTES)
        )
        .sortWithinPartitions(*sort_cols, "text")
        .withColumns(
            {
                "position": F.monotonically_increasing_id(),
                "fault": fault,
                "content": content_hash,
            }
        )
    )


def _flag_duplicates(ordered: DataFrame) -> DataFrame:
    by_content = ordered.filter(F.col("fault") != BLANK).groupBy("content")
    duplicates = by_content.agg(
        F.min("position").alias("first"), F.count("*").alias("copies")
    ).filter("copies > 1")
    return ordered.join(
        materialize_lookup(duplicates.drop("copies")), "content", "left"
    ).withColumn(
        "fault",
        F.when(F.col("position") > F.col("first"), DUPLICATE).otherwise(F.col("fault")),
    )


def _encode_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate each ``conv_id`` into ``gaps``, ``symbols`` (one letter per turn) and position ``segments``."""
    segments = turns.groupBy(
        "conv_id", F.expr(f"position DIV {TURNS_PER_SEGMENT}")
    ).agg(
        F.struct(
            F.min("position").alias("start"),
            F.count("*").alias("size"),
            F.min("turn").alias("low"),
            F.max("turn").alias("high"),
            F.size(F.collect_set("turn")).alias("numbers"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("position", _symbol_code())))[
                    "letter"
                ],
                "",
            ).alias("symbols"),
        ).alias("segment")
    )
    # Avoid double-counting a turn number shared by two adjacent segments.
    distinct_turns_expr = """
        aggregate(transform(parts, (part, at) -> part.numbers - IF(part.low = get(parts, at - 1).high, 1, 0)), 0L,
            (total, more) -> total + more)
    """
    span_expr = "CAST(array_max(parts.high) AS DECIMAL(20)) - array_min(parts.low) + 1"
    return (
        segments.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("segment")).alias("parts"))
        .selectExpr(
            "conv_id",
            f"try_cast(coalesce({span_expr} - {distinct_turns_expr}, 0) AS BIGINT) AS gaps",
            "array_join(parts.symbols, '') AS symbols",
            "transform(parts, part -> array(part.start, part.start + part.size)) AS segments",
        )
    )


def _symbol_code() -> Column:
    initial = F.substring("role", 1, 1)
    symbol_keys = [symbol.initial + symbol.fault for symbol in _SYMBOLS.values()]
    lookup_key = F.concat(
        F.when(initial.isin(*INITIALS), initial).otherwise(OTHER), "fault"
    )
    return F.map_from_arrays(F.lit(symbol_keys), F.lit(list(_SYMBOLS)))[
        lookup_key
    ].alias("letter")


def _plan_block(planner: EditPlanner, spelled: pa.Array) -> Iterator[tuple]:
    conversations = spelled.to_pylist()
    plans = {codes: _plan_repair(planner, codes) for codes in set(conversations)}
    return zip(*map(plans.get, conversations))


def _plan_repair(planner: EditPlanner, codes: str) -> tuple:
    # Intern equal runs so that a long conversation needs only about one pointer per run.
    interned, fault_counts = {}, Counter()
    encoded_runs = (
        (_SYMBOLS[code], sum(1 for _ in group)) for code, group in groupby(codes)
    )
    runs = [interned.setdefault(run, run) for run in encoded_runs]
    for symbol, length in runs:
        fault_counts[symbol.fault] += length
    num_valid_pairs = sum(
        prev.initial + curr.initial in VALID_ROLE_PAIRS
        for (prev, _), (curr, _) in pairwise(runs)
    )
    return (
        fault_counts[BLANK],
        fault_counts[DUPLICATE],
        fault_counts[TRUNCATED],
        len(codes) - 1 - num_valid_pairs,
        *planner.repair(runs),
    )


def _digest_conversations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash each conversation. The last one in a batch may continue in the next, so its hash state is carried over."""
    pending_ids, pending_digests = [], []
    for batch in batches:
        lines = Texts(batch["line"])
        conv_starts = np.flatnonzero(batch["turn"].to_numpy() == 0)
        continuation, *new_conversations = np.split(
            lines.data, lines.offsets[conv_starts]
        )
        if pending_digests:
            pending_digests[0].update(continuation)
        if new_conversations:
            conv_ids = pa.concat_arrays(
                [*pending_ids, batch["conv_id"].take(conv_starts)]
            )
            *completed, last = *pending_digests, *map(hashlib.sha256, new_conversations)
            yield _hex_digests(conv_ids[:-1], completed)
            pending_ids = [conv_ids[-1:]]
            pending_digests = [last]
    if pending_digests:
        yield _hex_digests(pending_ids[0], pending_digests)


def _hex_digests(ids: pa.Array, digests: Iterable) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "conv_id": ids,
            "digest": pa.array([digest.hexdigest() for digest in digests], pa.string()),
        }
    )
