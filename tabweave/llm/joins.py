"""Helpers for joins on skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweave.execution import materialize_with_count

MAX_BROADCAST_ROWS = 250_000


def with_join_hint(df: DataFrame, num_rows: int) -> DataFrame:
    """Broadcast a narrow, materialized DataFrame if its row count allows, otherwise hint a sort-merge join."""
    return F.broadcast(df) if num_rows <= MAX_BROADCAST_ROWS else df.hint("merge")


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize and count a narrow DataFrame, then apply ``with_join_hint``.

    Adaptive query execution only splits a skewed join key if both sides read directly from a shuffle, which is not
    true of an aggregate until it has been materialized.
    """
    return with_join_hint(*materialize_with_count(df))
