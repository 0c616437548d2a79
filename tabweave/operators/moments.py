"""Numerically stable merging of partial means and centred sums of products."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabweave.functions.columns import quoted


def merge_moments(
    partials: DataFrame,
    keys: Sequence[str],
    products: Mapping[str, tuple[str, str]],
    totals: Sequence[str] = (),
) -> DataFrame:
    """Merge the partial moments of each key into one row with the same columns.

    Means are merged as offsets from the mean of the largest partial aggregate. This preserves precision for values
    with a large mean and a tiny variance, and keeps the variance of a constant column at exactly zero.

    Args:
        partials: Partial aggregates, roughly one row per key and task, with the value count in ``n``.
        keys: The grouping columns that identify a statistic.
        products: Maps each column holding a centred sum of products to the two mean columns it is centred on.
        totals: Additive columns, merged by summing.
    """
    means = list(dict.fromkeys(mean for pair in products.values() for mean in pair))
    key_window = f"OVER (PARTITION BY {', '.join(map(quoted, keys))})"
    anchored = partials.selectExpr(
        "*", *(f"max_by({mean}, n) {key_window} AS {mean}_anchor" for mean in means)
    )

    def offset(mean: str) -> str:
        return f"({mean} - {mean}_anchor)"

    def mean_offset(mean: str) -> str:
        return f"(sum(n * {offset(mean)}) / greatest(sum(n), 1))"

    agg_exprs = {
        **{name: f"sum({name})" for name in (*totals, "n")},
        **{mean: f"max({mean}_anchor) + {mean_offset(mean)}" for mean in means},
        **{
            name: f"sum({name} + n * {offset(a)} * {offset(b)}) - sum(n * {offset(a)}) * {mean_offset(b)}"
            for name, (a, b) in products.items()
        },
    }
    return anchored.groupBy(*map(quoted, keys)).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
