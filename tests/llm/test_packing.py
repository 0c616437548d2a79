import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tabweave.llm import jobs, packing
from tabweave.llm.best_fit import best_fit_decreasing
from tabweave.llm.texts import Texts
from tabweave.llm.tokenizer_json import DEFAULT_MODEL_FILE, JsonTokenizer
from tabweave.sources.tables import read_table, create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    add_conflicting_columns,
)
from tests.support import no_slow_steps, disable_partition_coalescing


@pytest.fixture(scope="module")
def model():
    return JsonTokenizer.from_file()


@pytest.fixture(scope="module")
def library_ids():
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def encode_texts(model, texts):
    ids, offsets = model.encode(Texts(pa.array(texts, pa.string())))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def reference_window_fills(lengths, window_size):
    """Return the sorted token counts per window from a naive best-fit decreasing packing."""
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fills if fill + length <= window_size), default=None
        )
        if best_fill is None:
            fills.append(length)
        else:
            fills[fills.index(best_fill)] += length
    return sorted(fills)


def assert_valid_packing(pieces, rows, library_ids, window_size):
    expected = []
    for doc_id, text in rows:
        ids = [*library_ids(text), 0]
        for start in range(0, len(ids), window_size):
            piece = ids[start : start + window_size]
            expected.append(
                (
                    doc_id,
                    start,
                    len(piece),
                    zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
                    len(ids),
                )
            )
    assert Counter(piece[:5] for piece in pieces) == Counter(expected)
    fills = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == fills[piece.sequence_id]
        fills[piece.sequence_id] += piece.length
    assert sorted(fills) == list(range(len(fills)))
    assert sorted(fills.values()) == reference_window_fills(
        [piece.length for piece in pieces], window_size
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                ["<|endoftext|>", "<|end", "oftext|>", " ", "\n", "'s", "é7"]
            )
        ),
        min_size=1,
    )
)
def test_added_token_encoding_matches_reference_tokenizer(model, library_ids, parts):
    texts = list(map("".join, parts))
    assert encode_texts(model, texts) == list(map(library_ids, texts))


def test_pretokenizer_matches_reference_across_assigned_unicode_planes(model):
    reference_pretokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    for start in (*range(0, 0x40000, 4096), 0xE0000, 0x10F000):
        text = "".join(
            f"a{chr(code_point)}1."
            for code_point in range(start, start + 4096)
            if not 0xD800 <= code_point < 0xE000
        )
        boundaries = model.pretokenizer.boundaries(Texts(pa.array([text])))
        assert (boundaries[1:] - boundaries[:-1]).tolist() == [
            len(piece) for piece, _ in reference_pretokenizer.pre_tokenize_str(text)
        ]


def test_rejects_unsupported_models_and_can_disable_added_token_matching(
    library_encoding,
):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        JsonTokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
    text = "a<|endoftext|>"
    assert encode_texts(JsonTokenizer.from_file(match_added=False), [text]) == [
        library_encoding.encode_ordinary(text)
    ]


@settings(max_examples=300, deadline=None)
@given(st.data(), st.integers(1, 40))
def test_plan_matches_naive_best_fit_decreasing(data, window_size):
    counts = data.draw(st.dictionaries(st.integers(1, window_size), st.integers(1, 25)))
    fills, ranks = defaultdict(int), defaultdict(list)
    for placement in best_fit_decreasing(counts, window_size):
        ranks[placement.length] += range(placement.first_rank, placement.end_rank)
        for piece_index in range(placement.end_rank - placement.first_rank):
            window_index, slot = divmod(piece_index, placement.per_window)
            assert (
                fills[placement.first_window + window_index]
                == placement.first_offset + slot * placement.length
            )
            fills[placement.first_window + window_index] += placement.length
    assert ranks == {length: list(range(count)) for length, count in counts.items()}
    assert sorted(fills.values()) == reference_window_fills(
        Counter(counts).elements(), window_size
    )


def test_plan_for_trillions_of_pieces_is_small():
    rng = random.Random(0)
    assert (
        len(
            list(
                best_fit_decreasing(
                    {length: rng.randrange(10**10) for length in range(1, 1025)}, 1024
                )
            )
        )
        < 10_240
    )


def test_edge_case_packing_is_lossless_and_independent_of_partitioning(
    spark, model, library_ids, without_broadcasts
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        "x<|endoftext|>y",
        " ".join(random_words(rng, 20_000)),
    ]
    texts += [" ".join(random_words(rng, rng.randrange(40))) for _ in range(300)] + [
        "the same"
    ] * 150
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    results = []
    for num_partitions in (1, 7):
        docs = add_conflicting_columns(
            documents(spark, rows, num_partitions), "start", "length", "token_ids"
        )
        with disable_partition_coalescing(spark), no_slow_steps(spark):
            pieces = add_conflicting_columns(
                packing.split_into_pieces(docs, model, 64),
                "offset",
                "rank",
                "bucket",
                "piece",
            )
            results.append(packing.pack_pieces(pieces.drop("token_ids"), 64).collect())
    assert_valid_packing(results[0], rows, library_ids, 64)
    assert Counter(results[0]) == Counter(results[1]) and {
        piece.rank for piece in results[0]
    } == {"mine"}


def test_sequences_are_padded_unless_length_is_power_of_two(spark, model, library_ids):
    docs = documents(spark, [(1, " a" * 7), (2, " b" * 22)])
    packed_df = packing.pack_pieces(packing.split_into_pieces(docs, model, 12), 12)
    a, b = library_ids(" a b")
    assert sorted(packing.build_sequences(packed_df, 12, pad_id=-1).collect()) == [
        (0, 12, [b] * 12, [(2, 0, 0, 12)]),
        (1, 11, [b] * 10 + [0, -1], [(2, 12, 0, 11)]),
        (2, 8, [a] * 7 + [0], [(1, 0, 0, 8)]),
    ]


def test_summary_counts_splits_and_actual_padding(spark, model):
    docs = documents(
        spark,
        [
            (1, " a" * 7),
            (1, " a" * 7),
            (2, " b" * 18),
            (3, " c" * 6),
            (None, " d" * 11),
        ],
    )
    packed_df = add_conflicting_columns(
        packing.pack_pieces(packing.split_into_pieces(docs, model, 12), 12),
        "n_tokens",
        "n_sequences",
    )
    assert packing.summarise_packing(packed_df, 12).collect() == [(5, 1, 54, 10, 6, 5)]
    assert (
        sum(
            len(row.token_ids)
            for row in packing.build_sequences(packed_df, 12).collect()
        )
        == 54 + 10
    )
    assert packing.summarise_packing(packed_df.limit(0), 12).collect() == [(0,) * 6]


def test_handles_empty_input_and_rejects_oversized_pieces(spark, model):
    assert (
        packing.build_sequences(
            packing.pack_pieces(packing.split_into_pieces(documents(spark, []), model))
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        packing.pack_pieces(
            create_small_table(
                spark, [(1, 0, 9)], "doc_id bigint, start bigint, length int"
            ),
            8,
        )


def test_jobs_pack_every_token_once_with_low_padding(spark, tiny_data_dir, library_ids):
    rows = (
        read_table(spark, tiny_data_dir, "documents").select("doc_id", "text").collect()
    )
    assert_valid_packing(
        jobs.packed_pieces(spark, tiny_data_dir).collect(), rows, library_ids, 1024
    )
    sequences = jobs.packed_sequences(spark, tiny_data_dir).collect()
    ids_by_doc = defaultdict(list)
    for piece, ids in sorted(
        (piece, row.token_ids) for row in sequences for piece in row.pieces
    ):
        ids_by_doc[piece.doc_id] += ids[piece.offset : piece.offset + piece.length]
    assert ids_by_doc == {doc_id: [*library_ids(text), 0] for doc_id, text in rows}
    assert sum(row.n_tokens for row in sequences) > 0.97 * 1024 * len(sequences)
    summary = jobs.packing_summary(spark, tiny_data_dir).first()
    assert (summary.n_documents, summary.n_sequences) == (len(rows), len(sequences))


def test_attention_ids_match_piece_boundaries_and_unpacking_restores_documents(spark):
    rows = [
        (1, 0, [1, 2, 3, 4, 5, 6, 7]),
        (1, 7, [8, 9, 0]),
        (None, 0, [4, 0]),
        *[(2, 0, [5, 5, 5, 5, 5, 0])] * 2,
    ]
    pieces = create_small_table(
        spark, rows, "doc_id bigint, start bigint, token_ids array<int>"
    )
    packed_df = packing.build_sequences(
        packing.pack_pieces(pieces.selectExpr("*", "size(token_ids) AS length"), 7), 7
    )

    attention_df = packing.with_attention_ids(
        packed_df.selectExpr("*", "'old' AS segment_ids")
    ).orderBy("sequence_id")

    assert attention_df.select(
        "token_ids", "segment_ids", "position_ids"
    ).collect() == [
        ([1, 2, 3, 4, 5, 6, 7], [1] * 7, [0, 1, 2, 3, 4, 5, 6]),
        *[([5, 5, 5, 5, 5, 0, 0], [1, 1, 1, 1, 1, 1, 0], [0, 1, 2, 3, 4, 5, 0])] * 2,
        ([8, 9, 0, 4, 0, 0, 0], [1, 1, 1, 2, 2, 0, 0], [0, 1, 2, 0, 1, 0, 0]),
    ]
    assert dict(packing.unpack_sequences(packed_df).collect()) == {
        1: [*range(1, 10), 0],
        None: [4, 0],
        2: [5, 5, 5, 5, 5, 0],
    }
    assert (
        packing.unpack_sequences(
            packing.with_attention_ids(packed_df.limit(0))
        ).collect()
        == []
    )
