"""Find and remove repeated passages using a word-level sparse suffix array.

Each window of ``min_words`` words selects its minimizer as an anchor: the position of the seed (a short word n-gram)
with the smallest hash (Grabowski and Raniszewski, *Sampling the Suffix Array with Minimizers*, 2015). Equal windows
select the same relative position, so the anchored suffixes, about one in twenty, are enough to find every repeat. They
are sorted and compared with their neighbors, and matches are extended in both directions to the bounds of the windows
that selected them.

Text is attached only to suffixes whose seed is repeated. To limit skew, suffixes with a very common seed are salted
into slices that are sorted separately; each slice emits fingerprints of its distinct windows, which are then matched
across slices. In periodic text, such as one word repeated a million times, two suffixes per pattern represent the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweave.execution import materialize
from tabweave.functions.columns import select_columns
from tabweave.llm.joins import materialize_lookup
from tabweave.llm.tasks import map_groups, with_text_columns
from tabweave.llm.texts import (
    Texts,
    WordBlock,
    run_start_mask,
    binary_array,
    dense_ids,
    doubling_steps,
    list_array,
    mix64,
    lengths_to_offsets,
    positions_within_runs,
    window_hashes,
)

SUFFIXES_PER_SLICE = 512
SUFFIXES_PER_BATCH = 4096

# The windows that selected an anchor start between ``reach`` and ``least_reach`` words before its position.
# Overlapping repeats of those windows continue for another ``echo`` words.
_ANCHOR_SCHEMA = "anchors array<struct<seed: bigint, position: int, reach: int, least_reach: int, echo: int>>"
_SUFFIX_SCHEMA = (
    "doc_id bigint, position int, reach int, least_reach int, echo int, seed bigint, slices bigint,"
    " lead_in binary, suffix binary"
)
_RUN_SCHEMA = "doc_id bigint, start int, stop int, is_copy boolean"
_WINDOW_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("echo", "<i4")]
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching repeated passages. Words are compared exactly, ignoring the whitespace between them.

    Attributes:
        min_words: Minimum passage length in words.
        seed_words: Number of words hashed to select anchors. Affects performance but never the result.
        within_documents: Whether to match repeats within a single document. If false, the first document containing a
            passage keeps all its occurrences.
    """

    min_words: int = 50
    seed_words: int = 12
    within_documents: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError(
                "A seed needs at least one word and cannot be longer than the shortest passage."
            )


def find_repeated_passages(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id`` and the zero-based word ranges [``start``, ``stop``) covered by repeated windows.

    ``is_copy`` is true if the windows also occur earlier, ordered by id and position. Ranges may overlap. Null or short
    texts and null ids produce no rows. Rows sharing an id count as one document and are not duplicates of each other.
    """
    docs = docs.select("doc_id", "text")
    anchors = materialize(
        with_text_columns(
            docs.filter("doc_id IS NOT NULL"),
            lambda texts: _select_anchors(texts, config),
            _ANCHOR_SCHEMA,
        ).select("doc_id", F.inline("anchors"))
    )
    seeds = anchors.groupBy("seed").agg(
        F.ceil(F.count("*") / SUFFIXES_PER_SLICE).alias("slices"),
        F.expr(
            "count(*) > 1" if config.within_documents else "min(doc_id) != max(doc_id)"
        ).alias("recurs"),
    )
    candidate_anchors = (
        anchors.join(materialize_lookup(seeds.filter("recurs").drop("recurs")), "seed")
        .groupBy("doc_id")
        .agg(
            F.expr(
                "collect_set(struct(position, reach, least_reach, echo, seed, slices)) AS anchors"
            )
        )
    )
    # An outer join shuffles the same rows as the join that removes the passages, so Spark can reuse the exchange.
    texts = docs.join(candidate_anchors.hint("merge"), "doc_id", "left")
    suffixes = (
        texts.selectExpr(
            "CAST(doc_id AS BIGINT)",
            "CAST(IF(anchors IS NULL, '', text) AS BINARY) AS text",
            "anchors",
        )
        .mapInArrow(partial(_with_contexts, config.min_words), _SUFFIX_SCHEMA)
        .filter("length(suffix) > 0")
        .withColumn(
            "slice", F.expr("xxhash64(seed, pmod(xxhash64(doc_id, position), slices))")
        )
    )
    slice_matches = map_groups(
        suffixes,
        "slice",
        lambda rows: _match_within_slices(rows, config),
        f"bucket bigint, {_RUN_SCHEMA}, windows binary",
        ["suffix"],
    )
    return map_groups(
        slice_matches,
        "bucket",
        lambda rows: _match_across_slices(rows, config),
        _RUN_SCHEMA,
    )


def remove_repeated_passages(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping the first occurrence of each. No rows are dropped.

    Adds ``n_words``, ``repeated_words`` (including first occurrences), ``removed_words`` and ``removed_spans`` (the
    word ranges removed, each along with its trailing whitespace). All other data is unchanged, including null texts.
    Texts are searched in full regardless of length, empty input produces empty output, and existing columns with an
    output column's name are overwritten. See ``find_repeated_passages`` for the handling of null and duplicate ids.
    """
    runs = find_repeated_passages(docs, config).groupBy("doc_id")
    runs = runs.agg(
        F.collect_list(F.struct("start", "stop", "is_copy")).alias("removed_spans")
    )
    docs = docs.drop("removed_spans")
    docs_with_spans = select_columns(
        docs.join(runs.hint("merge"), "doc_id", "left"),
        [*docs.columns, "removed_spans"],
    )
    schema_ddl = (
        "n_words bigint, repeated_words bigint, removed_words bigint,"
        " removed_spans array<struct<start: bigint, stop: bigint>>, text string"
    )
    return with_text_columns(
        docs_with_spans,
        _remove_duplicate_spans,
        schema_ddl,
        "text",
        F.col("removed_spans"),
        F.isnull("text"),
    )


def _select_anchors(texts: Texts, config: MatchConfig) -> list[pa.Array]:
    words = WordBlock(texts)
    seeds = window_hashes(hashes := words.hashes(), config.seed_words)
    min_hashes = seeds
    minimizers = np.arange(len(seeds), dtype=np.int32)
    for step in doubling_steps(config.min_words - config.seed_words + 1):
        minimizers = np.where(
            min_hashes[step:] < min_hashes[:-step],
            minimizers[step:],
            minimizers[:-step],
        )
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    starts = np.flatnonzero(
        words.owner[: len(minimizers)] == words.owner[config.min_words - 1 :]
    )
    is_first = run_start_mask(minimizers[starts])
    first_starts = starts[is_first]
    last_starts = starts[np.roll(is_first, -1)]
    positions = minimizers[first_starts]
    keep_mask, repeat_extents = _collapse_periodic_anchors(
        hashes,
        words.owner[positions],
        seeds[positions],
        positions,
        first_starts,
        last_starts,
        config.min_words,
    )
    distances = [
        positions - words.offsets[words.owner[positions]],
        positions - first_starts,
        positions - last_starts,
        repeat_extents,
    ]
    anchors = pa.StructArray.from_arrays(
        [
            seeds[positions].view(np.int64),
            *(distance.astype(np.int32) for distance in distances),
        ],
        ["seed", "position", "reach", "least_reach", "echo"],
    )
    return [
        list_array(
            anchors.filter(keep_mask),
            np.searchsorted(positions[keep_mask], words.offsets),
        )
    ]


def _collapse_periodic_anchors(
    hashes: np.ndarray,
    doc_indices: np.ndarray,
    seeds: np.ndarray,
    positions: np.ndarray,
    first_starts: np.ndarray,
    last_starts: np.ndarray,
    min_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse chains of equal, overlapping anchors, returning a keep mask and each anchor's ``echo`` value.

    The second anchor in a chain represents all later ones. The first is kept separate as only it can be an original.
    """
    keep_mask = np.ones(len(positions), bool)
    repeat_extents = np.zeros(len(positions), np.int32)

    def find_chains(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys, kind="stable")
        return order, run_start_mask(keys[order], doc_indices[order]) | (
            np.diff(positions[order], prepend=0) > min_words
        )

    if not find_chains(seeds)[1].all():
        windows = window_hashes(hashes, min_words)
        packed_offsets = (
            (positions - first_starts) * min_words + positions - last_starts
        )
        order, is_chain_start = find_chains(
            mix64(
                mix64(windows[first_starts] + packed_offsets.astype(np.uint64))
                + windows[last_starts]
            )
        )
        lengths = np.diff(np.flatnonzero(is_chain_start), append=len(order))
        rank = positions_within_runs(lengths)
        chain_ends = np.repeat(positions[order][np.roll(is_chain_start, -1)], lengths)
        keep_mask[order], repeat_extents[order] = rank < 2, (rank == 1) * (
            chain_ends - positions[order]
        )
    return keep_mask, repeat_extents


def _with_contexts(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Attach each anchor's left context and suffix. Words are space-terminated so byte order follows word order."""
    for batch in batches:
        doc_indices = pc.list_parent_indices(batch["anchors"])
        current_doc_idx = None
        words = []
        anchors = pa.RecordBatch.from_struct_array(batch["anchors"].flatten())
        anchors = anchors.add_column(0, "doc_id", batch["doc_id"].take(doc_indices))
        for offset in range(0, len(anchors), SUFFIXES_PER_BATCH):
            rows = anchors[offset : offset + SUFFIXES_PER_BATCH]
            left_contexts = []
            suffixes = []
            columns = (
                doc_indices[offset : offset + len(rows)],
                rows["position"],
                rows["reach"],
                rows["least_reach"],
            )
            for doc_idx, position, max_lookback, min_lookback in zip(
                *(column.to_numpy().tolist() for column in columns)
            ):
                if doc_idx != current_doc_idx:
                    current_doc_idx = doc_idx
                    words = (batch["text"][doc_idx].as_py() or b"").split()
                stop = position - min_lookback + min_words
                left_contexts.append(
                    b" ".join([*words[position - max_lookback : position], b""])
                )
                # An anchor can be out of bounds only if it came from another text with the same id.
                suffixes.append(
                    b" ".join([*words[position:stop], b""])
                    if stop <= len(words)
                    else b""
                )
            yield rows.append_column("lead_in", pa.array(left_contexts)).append_column(
                "suffix", pa.array(suffixes)
            )


def _match_within_slices(rows: pa.Table, config: MatchConfig) -> pa.Table:
    """Return the repeats within each slice of sorted suffixes, plus the windows still to be matched across slices."""
    words = WordBlock(
        Texts(pc.binary_join_element_wise(rows["lead_in"], rows["suffix"], b""))
    )
    row_idx, offset, keys = _group_equal_windows(rows, words, config.min_words)
    windows = np.empty(len(row_idx), _WINDOW_DTYPE)
    windows["key"], windows["doc_id"] = keys, rows["doc_id"].to_numpy()[row_idx]
    windows["start"], windows["echo"] = (
        rows["position"].to_numpy()[row_idx] - offset,
        rows["echo"].to_numpy()[row_idx],
    )
    runs, representative_idx = _find_repeated_runs(windows, config)
    runs = runs.append_column("bucket", runs["doc_id"]).append_column(
        "windows", pa.nulls(len(runs), pa.binary())
    )

    num_slices = rows["slices"].to_numpy()[row_idx]
    cross_slice_idx = representative_idx[num_slices[representative_idx] > 1]
    if not len(cross_slice_idx):
        return runs
    row_idx = row_idx[cross_slice_idx]
    offset = offset[cross_slice_idx]
    windows = windows[cross_slice_idx]
    positions = words.offsets[row_idx] + rows["reach"].to_numpy()[row_idx] - offset
    windows["key"] = window_hashes(words.hashes(), config.min_words)[positions]
    buckets = (
        rows["seed"].to_numpy()[row_idx]
        + windows["key"].view(np.int64) % num_slices[cross_slice_idx]
    )
    order = np.argsort(buckets)
    bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
    packed = binary_array(
        windows[order].view(np.uint8),
        np.append(bucket_starts, len(order)) * _WINDOW_DTYPE.itemsize,
    )
    cross_slice_windows = pa.table(
        {"bucket": buckets[order[bucket_starts]], "windows": packed.cast(pa.binary())}
    )
    return pa.concat_tables([runs, cross_slice_windows], promote_options="default")


def _group_equal_windows(
    rows: pa.Table, words: WordBlock, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return each window's suffix row index, its start offset before the suffix, and a key shared by equal windows."""
    max_lookback = rows["reach"].to_numpy()
    min_lookback = rows["least_reach"].to_numpy()
    word_ids = words.ids()
    anchor_pos = words.offsets[:-1] + max_lookback
    suffix_len = min_words - min_lookback
    size = len(max_lookback)

    # Extend right: compute each suffix's longest common prefix (LCP) with the previous suffix, in words.
    suffix_words = word_ids.take(
        anchor_pos[:, None] + np.arange(min_words + 1), mode="clip"
    )
    is_match = (suffix_words[1:] == suffix_words[:-1]) & (
        np.arange(min_words + 1) < np.minimum(suffix_len[1:], suffix_len[:-1])[:, None]
    )
    lcp = np.where(
        run_start_mask(rows["slice"].to_numpy()),
        0,
        np.append(0, is_match.argmin(axis=1)),
    )

    # Extend left, word by word. Grouping equal left contexts finds matches even if another suffix sorts between them.
    row_idx = np.arange(size)
    left_class = np.zeros(size, np.int64)
    results = []
    for offset in range(max_lookback.max() + 1):
        right_class = np.cumsum(lcp < min_words - offset) - 1
        selected = min_lookback[row_idx] <= offset
        keys = (offset * size + left_class[selected]) * size + right_class[
            row_idx[selected]
        ]
        results.append((row_idx[selected], np.full(len(keys), offset), keys))
        can_extend = max_lookback[row_idx] > offset
        row_idx = row_idx[can_extend]
        left_class = dense_ids(
            left_class[can_extend] * len(word_ids)
            + word_ids[anchor_pos[row_idx] - offset - 1]
        )
    return tuple(map(np.concatenate, zip(*results)))


def _match_across_slices(rows: pa.Table, config: MatchConfig) -> pa.Table:
    runs, _ = _find_repeated_runs(
        Texts(rows["windows"]).data.view(_WINDOW_DTYPE), config
    )
    return pa.concat_tables(
        [rows.filter(pc.is_null(rows["windows"])).select(runs.column_names), runs]
    )


def _find_repeated_runs(
    windows: np.ndarray, config: MatchConfig
) -> tuple[pa.Table, np.ndarray]:
    """Return runs of adjacent windows with repeated keys, and the indices of each key's originals and one duplicate."""
    windows = windows[order := np.lexsort((windows["start"], windows["doc_id"]))]
    doc_id = windows["doc_id"]
    start = windows["start"]
    group = dense_ids(np.ascontiguousarray(windows["key"]))
    first_idx = np.flatnonzero(run_start_mask(np.maximum.accumulate(group)))
    is_copy = doc_id != doc_id[first_idx][group]
    if config.within_documents:
        is_copy |= start != start[first_idx][group]
    first_copy_idx = np.flatnonzero(is_copy)[
        np.unique(group[is_copy], return_index=True)[1]
    ]
    representative_idx = np.append(order[~is_copy], order[first_copy_idx])
    is_repeated = np.bincount(group[is_copy], minlength=len(first_idx))[group] > 0
    doc_id = doc_id[is_repeated]
    start = start[is_repeated]
    is_copy = is_copy[is_repeated]
    is_run_start = run_start_mask(doc_id, start - np.arange(len(start)), is_copy)
    stop = (
        np.maximum.reduceat(
            start + windows["echo"][is_repeated], np.flatnonzero(is_run_start)
        )
        + config.min_words
    )
    runs = pa.table(
        {
            "doc_id": doc_id[is_run_start],
            "start": start[is_run_start],
            "stop": stop,
            "is_copy": is_copy[is_run_start],
        }
    )
    return runs, representative_idx


def _remove_duplicate_spans(
    texts: Texts, runs: pa.Array, is_null: pa.Array
) -> list[np.ndarray | pa.Array]:
    words = WordBlock(texts)
    offsets, run_fields = _flatten_struct_lists(runs)
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    starts, stops = (
        words.offsets[doc_indices]
        + np.minimum(run_fields[name], words.counts[doc_indices])
        for name in ("start", "stop")
    )
    repeated_mask = _coverage_mask(starts, stops, len(words))
    removed_mask = _coverage_mask(
        starts[run_fields["is_copy"]], stops[run_fields["is_copy"]], len(words)
    )

    removed_idx = np.flatnonzero(removed_mask)
    is_span_start = run_start_mask(
        words.owner[removed_idx], removed_idx - np.arange(len(removed_idx))
    )
    starts = removed_idx[is_span_start]
    stops = removed_idx[np.roll(is_span_start, -1)] + 1
    doc_indices = words.owner[starts]
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[doc_indices], stops - words.offsets[doc_indices]],
        ["start", "stop"],
    )
    span_offsets = np.searchsorted(starts, words.offsets)

    start_bytes = words.starts[starts]
    end_bytes = np.minimum(
        np.append(words.starts, len(texts.data))[stops], texts.offsets[doc_indices + 1]
    )
    retained_data = texts.data[~_coverage_mask(start_bytes, end_bytes, len(texts.data))]
    cleaned = binary_array(
        retained_data,
        texts.offsets - lengths_to_offsets(end_bytes - start_bytes)[span_offsets],
    ).cast(pa.string())
    counts = [words.counts, words.count(repeated_mask), words.count(removed_mask)]
    return [
        *counts,
        list_array(spans, span_offsets),
        pc.if_else(is_null, None, cleaned),
    ]


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    covered = np.zeros(size, bool)
    for start, stop in zip(starts.tolist(), stops.tolist()):
        covered[start:stop] = True
    return covered


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten an array-of-structs column into list offsets and one array per field. Null lists are treated as empty."""
    flat = lists.flatten()
    fields = {
        field.name: flat.field(field.name).to_numpy(zero_copy_only=False)
        for field in flat.type
    }
    return (
        lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        fields,
    )
