"""Counting a row once, however often and however late it is delivered."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tabweave.functions.batches import first_occurrence_indices


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """The first row of each key.

    There is no watermark on purpose, since it would drop late rows; the price is one state entry per key. A stream
    has no partial deduplication of its own, so repeats are thinned out within each task first. A key that is
    delivered in a flood then does not swamp the task that holds its state.
    """

    def thin_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.take(first_occurrence_indices(batch, [key])) for batch in batches)

    return stream.mapInArrow(thin_out, stream.schema).dropDuplicates([key])
