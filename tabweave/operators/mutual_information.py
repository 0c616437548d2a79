"""Pairwise mutual information between features, which captures nonlinear dependence that correlation misses."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweave.functions.batches import as_matrix, blocks
from tabweave.functions.columns import (
    all_finite,
    double_sql,
    double_array_sql,
    resolve_feature_columns,
    name_array,
)

THRESHOLD = 0.3

_COUNT_SCHEMA = "a bigint, b bigint, bin_a bigint, bin_b bigint, n bigint"


def compute_mutual_information(
    table: DataFrame, features: Sequence[str] | None = None, bins: int = 10
) -> DataFrame:
    """Return one row per pair: ``feature_a`` (first in feature order), ``feature_b`` and ``mutual_info`` in nats.

    Uses only rows whose features are all finite, with equal-width bins over each feature's range. One scan computes the
    ranges and a second counts the bin pairs; each task shuffles at most ``pairs x bins x bins`` counts.
    """
    if bins < 1:
        raise ValueError(f"At least one bin is needed, not {bins}.")
    features = resolve_feature_columns(table, features)
    rows = table.filter(all_finite(features))
    bounds = rows.selectExpr(
        *(f"{agg}({double_sql(name)})" for agg in ("min", "max") for name in features)
    ).first()
    lowest, highest = np.array(bounds, dtype=float).reshape(2, -1)

    names = name_array(features)
    return (
        rows.selectExpr(f"{double_array_sql(features)} AS vector")
        .mapInArrow(partial(_count_bin_pairs, lowest, highest, bins), _COUNT_SCHEMA)
        .groupBy("a", "b", "bin_a", "bin_b")
        .agg(F.sum("n").cast("double").alias("joint"))
        .repartition("a", "b")
        .selectExpr(
            "a",
            "b",
            "joint",
            "sum(joint) OVER (PARTITION BY a, b) AS total",
            "sum(joint) OVER (PARTITION BY a, b, bin_a) AS in_bin_a",
            "sum(joint) OVER (PARTITION BY a, b, bin_b) AS in_bin_b",
        )
        .groupBy("a", "b")
        .agg(
            F.expr(
                "sum(joint / total * ln(joint * total / (in_bin_a * in_bin_b))) AS mutual_info"
            )
        )
        .select(
            names[F.col("a")].alias("feature_a"),
            names[F.col("b")].alias("feature_b"),
            "mutual_info",
        )
    )


def _count_bin_pairs(
    lowest: np.ndarray,
    highest: np.ndarray,
    bins: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    a_indices, b_indices = np.triu_indices(len(lowest), 1)
    ranges = np.where(highest > lowest, highest - lowest, 1.0)
    counts = np.zeros((len(a_indices), bins * bins), dtype=np.int64)
    for block in blocks(batches):
        binned = (
            np.fmin(bins - 1, bins * (as_matrix(block["vector"]) - lowest) / ranges)
            .astype(np.int64)
            .T
        )
        for pair, (a, b) in enumerate(zip(a_indices, b_indices)):
            counts[pair] += np.bincount(
                binned[a] * bins + binned[b], minlength=bins * bins
            )
    pair, bin_a, bin_b = np.nonzero(counts.reshape(-1, bins, bins))
    key_columns = {
        "a": a_indices[pair],
        "b": b_indices[pair],
        "bin_a": bin_a,
        "bin_b": bin_b,
    }
    yield pa.record_batch({**key_columns, "n": counts[counts > 0]})
