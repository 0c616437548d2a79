"""Load a byte-level BPE model from the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from tabweave.llm.bpe import Tokenizer
from tabweave.llm.texts import Texts, lengths_to_offsets

DEFAULT_MODEL_FILE = "byte_bpe_50k.json"

# Bytes that the format maps to their own code point. The rest map, in order, to code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class JsonTokenizer(Tokenizer):
    """Produces the same ids as ``tokenizers`` with ``add_special_tokens=False``, several times faster.

    As in that library, an added token that appears literally in a text is encoded as that token.
    """

    def __init__(self, ranks: Mapping[bytes, int], added_tokens: Mapping[bytes, int]):
        super().__init__(ranks)
        self.added = dict(added_tokens)
        self._spellings = re.compile(
            b"(%s)"
            % b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
        )

    @classmethod
    def from_file(
        cls, path: str | None = None, match_added: bool = True
    ) -> JsonTokenizer:
        """Load a model, by default the 50k model in ``$TOKENIZER_DIR``.

        If ``match_added`` is false, added tokens are encoded as ordinary text.

        Raises:
            ValueError: If the model is not plain byte-level BPE with token ids that increase in merge order.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE),
            encoding="utf-8",
        ) as file:
            spec = json.load(file)
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{file.name} is not a plain byte-level BPE model.")
        unprintable_bytes = (
            value for value in range(256) if value not in PRINTABLE_BYTES
        )
        byte_decoder = dict(enumerate(unprintable_bytes, start=256))
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        base_vocab = (
            entry
            for entry in spec["model"]["vocab"].items()
            if entry[0] not in added_tokens
        )
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in base_vocab
        }
        return cls(
            ranks,
            {
                token.encode(): rank
                for token, rank in added_tokens.items()
                if match_added
            },
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of a block of texts and the offsets that delimit each text's ids."""
        if not self.added or not self._spellings.search(texts.data.data):
            return super().encode(texts)
        # Each split alternates between ordinary text segments (even indices) and added tokens (odd indices).
        splits = [self._spellings.split(text) for text in texts]
        ids, offsets = super().encode(
            Texts(pa.array([part for split in splits for part in split[::2]]))
        )
        num_added = np.array([len(split) // 2 for split in splits])
        segment_offsets = lengths_to_offsets(num_added + 1)
        added_ids = [self.added[part] for split in splits for part in split[1::2]]
        ids = np.insert(ids, np.delete(offsets, segment_offsets), added_ids)
        return ids, offsets[segment_offsets] + lengths_to_offsets(num_added)


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    options = [spec[name] for name in ("normalizer", "truncation", "padding")] + [
        pre_tokenizer.get("add_prefix_space")
    ]
    options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if any(options) or (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    ) != ("BPE", "ByteLevel", True):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merge_ids == sorted(set(merge_ids))
