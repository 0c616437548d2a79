"""Byte-level BPE encoding and decoding with a given vocabulary. No operation requires a shuffle."""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweave.functions.columns import quoted
from tabweave.llm.pair_merging import PairMerger
from tabweave.llm.pretokenizer import Pretokenizer
from tabweave.llm.tasks import with_computed_columns, with_text_columns
from tabweave.llm.texts import Texts, binary_array, list_array, lengths_to_offsets

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_CACHE_BYTES = 64 << 20
CACHE_ENTRY_OVERHEAD = 120


class Tokenizer:
    """A byte-level BPE tokenizer in which each token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = dict(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self.token_lengths = np.diff(Texts(self.tokens).offsets)
        self.pretokenizer = Pretokenizer()
        self.merger = PairMerger(self.ranks)
        self._cache: dict[bytes, bytes] = {}
        self._cache_bytes = 0

    @classmethod
    def from_file(cls, path: str | None = None) -> Tokenizer:
        """Load a file with one base64 token and its rank per line, by default the 50k vocabulary in ``$TOKENIZER_DIR``.

        The file is only needed on the driver, since the vocabulary is serialized with the tasks.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
        ) as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode a block of texts into a flat array of token ids and the offsets that delimit each text's ids."""
        boundaries = self.pretokenizer.boundaries(texts)
        pieces = binary_array(texts.data, boundaries).dictionary_encode()
        packed_ids = Texts(self._packed_ids(pieces.dictionary).take(pieces.indices))
        return (
            packed_ids.data.view(np.int32),
            packed_ids.offsets[np.searchsorted(boundaries, texts.offsets)] // 4,
        )

    def decode(self, ids: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
        """Decode the ids and offsets returned by ``encode`` into the bytes of each text."""
        tokens = self.tokens.take(ids)
        if tokens.null_count:
            raise IndexError("A token id is null or not in the vocabulary.")
        token_bytes = Texts(tokens)
        return binary_array(token_bytes.data, token_bytes.offsets[offsets])

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return the packed 32-bit token ids of distinct pieces. Cache misses are encoded in one batch and cached."""
        cached = pa.array(list(map(self._cache.get, Texts(pieces))), pa.large_binary())
        if not cached.null_count:
            return cached
        cache_misses = pieces.filter(cached.is_null())
        merged = self.merger.merge(keys := list(Texts(cache_misses)))
        new_ids = pa.array(list(map(merged.get, keys)), pa.large_binary())
        self._cache.update(merged)
        self._cache_bytes += (
            cache_misses.nbytes + new_ids.nbytes + len(merged) * CACHE_ENTRY_OVERHEAD
        )
        if self._cache_bytes > MAX_CACHE_BYTES:
            self._cache, self._cache_bytes = {}, 0
        return pc.replace_with_mask(cached, cached.is_null(), new_ids)


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    and_decode: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the starting byte offset of each token in the UTF-8 text.

    Texts are encoded in full, and special tokens are treated as ordinary text. Null or empty text yields no tokens.
    ``and_decode`` also adds the output of ``decode``, computed in the same pass. All rows are preserved, including
    duplicates, and existing columns with the same name as an output column are overwritten.
    """
    schema = "token_ids array<int>, token_offsets array<int>" + (
        ", decoded binary" if and_decode else ""
    )
    return with_text_columns(
        docs, partial(_encode_block, tokenizer, and_decode), schema, text_col
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, token_ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the bytes that the token ids decode to. A truncated sequence may end mid-character.

    A null or empty array decodes to empty bytes. A null or out-of-vocabulary id fails the job.
    """
    ids = F.col(quoted(token_ids))
    return with_computed_columns(
        df,
        partial(_decode_block, tokenizer),
        "decoded binary",
        4 * F.array_size(ids),
        ids,
    )


def token_digests(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, the token count and SHA-256 digests of the decimal ids and decoded bytes."""
    return encode(docs.select("doc_id", "text"), tokenizer, and_decode=True).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS BIGINT) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def _encode_block(
    tokenizer: Tokenizer, and_decode: bool, texts: Texts
) -> list[pa.Array]:
    ids, offsets = tokenizer.encode(texts)
    starts = lengths_to_offsets(tokenizer.token_lengths[ids])[:-1] - np.repeat(
        texts.offsets[:-1], np.diff(offsets)
    )
    columns = [list_array(ids, offsets), list_array(starts.astype(np.int32), offsets)]
    return [*columns, tokenizer.decode(ids, offsets)] if and_decode else columns


def _decode_block(tokenizer: Tokenizer, sequences: pa.Array) -> list[pa.Array]:
    lengths = pc.list_value_length(sequences).fill_null(0).to_numpy()
    return [tokenizer.decode(sequences.flatten(), lengths_to_offsets(lengths))]
