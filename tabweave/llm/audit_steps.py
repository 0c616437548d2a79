"""Expand conversation repair audits (strings of edit codes) into one row per repaired turn.

Each audit is first split into bounded-length chunks, so the steps of a long conversation are spread across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabweave.llm.tasks import map_partition_rows
from tabweave.llm.texts import Texts, block_slices, lengths_to_offsets

STEPS_PER_BATCH = 1 << 16


def expand_audit_steps(audits: DataFrame) -> DataFrame:
    """Return one row per repaired turn, with ``conv_id``, ``turn``, ``new_role``, ``edit`` and source ``position``.

    Each input row holds a ``conv_id``, its ``audit`` and its ``segments``, which are (start, end) position ranges.
    Inserted turns have a negative position.
    """
    id_field = audits.select("conv_id").schema.toDDL()
    schema = (
        f"{id_field}, start bigint, first_turn bigint, num_turns bigint, letters string"
    )
    chunks = map_partition_rows(
        audits.select("conv_id", "audit", "segments"), _split_audits_by_segment, schema
    )
    # Chunks are small in bytes but expand to many rows, so their partitions must not be coalesced by size.
    num_partitions = int(audits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = chunks.repartition(num_partitions, "start").mapInArrow(
        _steps,
        f"{id_field}, turn bigint, num_turns bigint, letter int, position bigint",
    )
    role_expr = "IF((num_turns - turn) % 2 = 1, 'assistant', 'user') AS new_role"
    return steps.selectExpr(
        "conv_id", "turn", role_expr, "chr(letter) AS edit", "position"
    )


def _split_audits_by_segment(conversations: Iterator[dict]) -> Iterator[dict]:
    """Yield each segment's edit codes. Insertions belong to the next turn's segment, or to the last if none follows."""
    for conversation in conversations:
        audit = conversation["audit"]
        segments = conversation["segments"]
        offset = 0
        turn = 0
        base_row = {
            "conv_id": conversation["conv_id"],
            "num_turns": len(audit) - audit.count("D"),
        }
        for i, (start, end) in enumerate(segments, 1):
            next_offset = (
                len(audit)
                if i == len(segments)
                else _audit_offset_after_turns(audit, offset, end - start)
            )
            yield base_row | {
                "start": start,
                "first_turn": turn,
                "letters": audit[offset:next_offset],
            }
            offset, turn = next_offset, turn + next_offset - offset - audit.count(
                "D", offset, next_offset
            )


def _audit_offset_after_turns(audit: str, offset: int, num_turns: int) -> int:
    """Advance ``offset`` past ``num_turns`` input turns. Each insertion among them adds one extra edit code."""
    while num_turns:
        offset, num_turns = offset + num_turns, audit.count(
            "I", offset, offset + num_turns
        )
    return offset


def _steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in block_slices(
            np.diff(Texts(batch["letters"]).offsets), STEPS_PER_BATCH
        ):
            yield _build_steps_batch(batch[block])


def _build_steps_batch(chunks: pa.RecordBatch) -> pa.RecordBatch:
    edits = Texts(chunks["letters"])
    chunk_idx = np.repeat(np.arange(len(edits)), np.diff(edits.offsets))
    in_input = edits.data != ord("I")
    in_output = edits.data != ord("D")

    def running_index(mask: np.ndarray, start_col: str) -> np.ndarray:
        prefix_sums = lengths_to_offsets(mask)
        return (
            prefix_sums[:-1]
            + (chunks[start_col].to_numpy() - prefix_sums[edits.offsets[:-1]])[
                chunk_idx
            ]
        )

    turn = running_index(in_output, "first_turn")
    columns = {
        "conv_id": chunks["conv_id"].take(chunk_idx),
        "turn": turn,
        "num_turns": chunks["num_turns"].take(chunk_idx),
        "letter": edits.data.astype(np.int32),
        "position": np.where(in_input, running_index(in_input, "start"), -1 - turn),
    }
    return pa.record_batch(columns).filter(in_output)
