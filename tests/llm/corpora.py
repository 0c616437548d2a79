"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabweave.sources.tables import create_small_table

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE ",
    "no\xa0break here\x1c \x00nul",
    "Grüße, 世界 🙂🙂 <a|b> ２½",
    "line\nline\n \n \nline\r\nline",
    "a " * 7,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def documents(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return create_small_table(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant columns with the given names, plus one whose name requires quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "odd. name")})
