"""Format conversations for training, with loss masks, attachment references and token counts.

Turns are formatted and their tokens counted map-side. They are then shuffled once, sorted and concatenated in a
streaming pass, so a task never holds more than one segment of a conversation in memory.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabweave.llm.bpe import Tokenizer
from tabweave.llm.chat_template import (
    AttachmentTokenCosts,
    TurnRenderer,
    parse_turns,
    parse_part,
    unescape,
)
from tabweave.llm.tasks import map_partition_rows, batch_by_size, with_computed_columns
from tabweave.llm.texts import Texts, lengths_to_offsets

TURNS_PER_SECTION = 1024
MAX_SEGMENT_CHARS = 1 << 20

_FORMATTED_SCHEMA = (
    "formatted string, loss_spans array<struct<start: bigint, stop: bigint>>,"
    " attachments array<struct<kind: string, uri: string, start: bigint, tokens: bigint>>, n_tokens bigint"
)
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,"
    " n_tokens bigint, n_attachments bigint"
)

# In addition to its header and content, each turn has a start marker, an end marker and a trailing newline.
_TEMPLATE_TOKENS_PER_TURN = 3


def text_parts(text: Column) -> Column:
    """Wrap plain text in a single-element array of content parts."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text")))


def format_turns(
    turns: DataFrame,
    tokenizer: Tokenizer,
    expansion: AttachmentTokenCosts = AttachmentTokenCosts(),
    loss_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Add ``formatted``, ``loss_spans``, ``attachments`` and ``n_tokens`` to every turn, without a shuffle.

    Each turn has a ``role`` and an array of ``parts``: structs with a ``type`` and, depending on the type, ``text``,
    ``uri``, ``width``, ``height``, ``seconds`` and ``pages``. Loss spans are the code point ranges of text written by
    the ``loss_roles``. ``n_tokens`` includes each attachment's token cost. A null role, text or parts array is treated
    as empty, and existing columns with the same name as an output column are overwritten.
    """
    format_fn = partial(_format_block, tokenizer, expansion, frozenset(loss_roles))
    size = F.octet_length(F.to_json("parts"))
    return with_computed_columns(
        turns,
        format_fn,
        _FORMATTED_SCHEMA,
        size,
        F.col("role").cast("string"),
        F.col("parts"),
    )


def concat_turns(
    turns: DataFrame,
    turns_per_section: int | None = TURNS_PER_SECTION,
    max_segment_chars: int = MAX_SEGMENT_CHARS,
) -> DataFrame:
    """Concatenate formatted turns per ``conv_id`` in ``turn`` order, shifting span and attachment offsets to match.

    A typical conversation produces one row. A very large one produces several, ordered by ``section`` and ``segment``:
    each range of ``turns_per_section`` turn numbers is partitioned separately, and a segment ends with the turn that
    fills it. If ``turns_per_section`` is None, a single task emits all segments of a conversation in order.

    Null turn numbers sort last, ties are broken by formatted text, and duplicate rows count as separate turns. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input produces no rows.
    """
    section = F.expr(
        f"coalesce(turn DIV {turns_per_section}, {2**63 - 1})"
        if turns_per_section
        else "0L"
    )
    sorted_turns = (
        turns.select(
            "conv_id",
            section.alias("section"),
            "turn",
            "formatted",
            "loss_spans",
            "attachments",
            "n_tokens",
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "formatted", "attachments"
        )
    )
    schema = f"{_conv_id_field(turns)}, section bigint, segment int, n_turns bigint, {_FORMATTED_SCHEMA}"
    return map_partition_rows(
        sorted_turns, partial(_build_segments, max_segment_chars), schema
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Concatenate formatted turns, parse the result, and return digests and counts for each conversation.

    ``turns_sha256`` hashes every role and content, each followed by a newline. ``loss_chars`` and ``loss_sha256`` are
    the length and digest of the unescaped text within the loss spans. Partial digests cannot be merged, so all
    segments of a conversation are streamed through a single task, one at a time.
    """
    return map_partition_rows(
        concat_turns(turns, None),
        _compute_digests,
        f"{_conv_id_field(turns)}, {_DIGEST_SCHEMA}",
    )


def _conv_id_field(turns: DataFrame) -> str:
    return f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"


def _format_block(
    tokenizer: Tokenizer,
    expansion: AttachmentTokenCosts,
    loss_roles: frozenset[str],
    roles: pa.Array,
    parts: pa.Array,
) -> list:
    renderers = [TurnRenderer(role or "", expansion) for role in roles.to_pylist()]
    formatted, plain_texts = [], []
    for renderer, records in zip(renderers, parts.to_pylist()):
        for record in records or ():
            parse_part(record).accept(renderer)
        formatted.append(text := renderer.finish())
        plain_texts += [
            renderer.header,
            *(text[start:stop] for start, stop in renderer.text_spans),
        ]
    _, offsets = tokenizer.encode(Texts(pa.array(plain_texts, pa.large_string())))
    text_tokens = np.diff(
        offsets[lengths_to_offsets([1 + len(r.text_spans) for r in renderers])]
    )
    return [
        formatted,
        [r.text_spans if r.role in loss_roles else [] for r in renderers],
        [r.attachments for r in renderers],
        text_tokens
        + [
            _TEMPLATE_TOKENS_PER_TURN + sum(att.tokens for att in r.attachments)
            for r in renderers
        ],
    ]


def _build_segments(max_chars: int, turns: Iterable[dict]) -> Iterator[dict]:
    for (conv_id, section), section_turns in groupby(
        turns, itemgetter("conv_id", "section")
    ):
        for segment, batch in enumerate(
            batch_by_size(section_turns, lambda turn: len(turn["formatted"]), max_chars)
        ):
            turn_offsets = list(
                zip(
                    batch,
                    accumulate((len(turn["formatted"]) for turn in batch), initial=0),
                )
            )
            yield {
                "conv_id": conv_id,
                "section": section,
                "segment": segment,
                "n_turns": len(batch),
                "formatted": "".join(turn["formatted"] for turn in batch),
                "loss_spans": [
                    (offset + span["start"], offset + span["stop"])
                    for turn, offset in turn_offsets
                    for span in turn["loss_spans"]
                ],
                "attachments": [
                    {**att, "start": offset + att["start"]}
                    for turn, offset in turn_offsets
                    for att in turn["attachments"]
                ],
                "n_tokens": sum(turn["n_tokens"] for turn in batch),
            }


def _compute_digests(segments: Iterable[dict]) -> Iterator[dict]:
    for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
        turns_sha = hashlib.sha256()
        loss_sha = hashlib.sha256()
        totals = Counter()
        for segment in conv_segments:
            text = segment["formatted"]
            parsed_turns = [
                f"{role}\n{content}\n" for role, content in parse_turns(text)
            ]
            loss_text = "".join(
                unescape(text[span["start"] : span["stop"]])
                for span in segment["loss_spans"]
            )
            turns_sha.update("".join(parsed_turns).encode())
            loss_sha.update(loss_text.encode())
            totals.update(
                n_turns=len(parsed_turns),
                loss_chars=len(loss_text),
                formatted_chars=len(text),
            )
            totals.update(
                n_tokens=segment["n_tokens"], n_attachments=len(segment["attachments"])
            )
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_sha.hexdigest(),
            "loss_sha256": loss_sha.hexdigest(),
            **totals,
        }
