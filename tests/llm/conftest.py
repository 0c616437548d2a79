"""Fixtures for the corpus operator tests."""

import pytest
import tiktoken

from tabweave.execution import session_options
from tabweave.llm.bpe import Tokenizer
from tests.llm.corpora import SPLIT_PATTERN


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="session")
def library_encoding(tokenizer):
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that every join shuffles, as it would on a large corpus."""
    monkeypatch.setattr("tabweave.llm.joins.MAX_BROADCAST_ROWS", -1)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
