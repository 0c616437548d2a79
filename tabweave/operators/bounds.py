"""Learning outlier bounds of the form mean ± a number of standard deviations.

*Sequential* bounds take the features in turn, each over the rows that survived the earlier ones. Done literally that
is one scan per feature. Here it normally takes two scans in all, and the result is still exact:

1. Every task screens its own rows. The pooled statistics give a close guess of the bounds.
2. A row that is not within a margin of any guessed bound has the same fate under the true bounds, so it is folded
   into the statistics of the steps that it reaches. The few *borderline* rows are set aside.
3. The steps are replayed over the borderline rows alone.

If a true bound turns out to lie beyond the margin, it becomes the new guess and step 2 is repeated. Each repeat
settles at least one more feature.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabweave.execution import cached
from tabweave.functions.batches import VALUES_PER_SMALL_BLOCK, as_matrix, blocks
from tabweave.functions.columns import (
    all_present,
    double_sql,
    double_array_sql,
    finite_or_null,
    double_literal_sql,
)
from tabweave.operators.moments import merge_moments
from tabweave.operators.profiling import MEAN_SQL, STD_SQL

SIGMAS = 3.0
MARGIN_IN_SIGMAS = 0.08
MAX_COLLECTED_VALUES = 2_000_000

# Separate conditions reach the scan, but hundreds of them take longer to plan than they save.
MAX_PUSHED_BOUNDS = 32

BOUND_SCHEMA = (
    "feature string, step int, rows_in bigint, mean double, std double, "
    "lower_bound double, upper_bound double, rows_removed bigint"
)

_STEP_STATS_SCHEMA = "step bigint, rows bigint, n bigint, mean double, m2 double, borderline array<double>"
_BORDERLINE_ROWS, _INPUT_ROWS = -1, -2


class Bound(NamedTuple):
    """The bounds of one feature. All four numbers are None if it has no finite value."""

    feature: str
    step: int
    rows_in: int
    mean: float | None
    std: float | None
    lower_bound: float | None
    upper_bound: float | None
    rows_removed: int | None

    def accepts_sql(self) -> str:
        """SQL that is true for a value within the bounds, both included."""
        if self.mean is None:
            return "false"
        value = double_sql(self.feature)
        return f"({value} >= {double_literal_sql(self.lower_bound)} AND {value} <= {double_literal_sql(self.upper_bound)})"


@dataclass(frozen=True)
class LearnedBounds:
    """The bounds of all features, with the row counts that came to light while learning them."""

    bounds: list[Bound]
    rows_before: int

    @property
    def rows_missing(self) -> int:
        """Rows that were left out for a null or NaN."""
        return self.rows_before - self.bounds[0].rows_in

    def accepts(self) -> Column:
        """True for a row whose features all lie within their bounds."""
        if len(self.bounds) > MAX_PUSHED_BOUNDS:
            return self.num_outliers() == 0
        return F.expr(" AND ".join(bound.accepts_sql() for bound in self.bounds))

    def num_outliers(self) -> Column:
        """How many of a row's features do not lie within their bounds."""
        return F.expr(
            f"size(array_remove(array({', '.join(bound.accepts_sql() for bound in self.bounds)}), true))"
        )


class _StepStats(NamedTuple):
    """The rows that reach a step, and the count, mean and centred sum of squares of their finite values."""

    rows: int = 0
    n: int = 0
    mean: float = 0.0
    m2: float = 0.0

    @property
    def std(self) -> float:
        return math.sqrt(max(self.m2, 0.0) / (self.n - 1)) if self.n > 1 else 0.0

    def limits(self, sigmas: float) -> tuple[float, float]:
        """Finite bounds, so that infinities always fall outside; without values NaN, which accepts nothing."""
        if not self.n:
            return math.nan, math.nan
        reach = sigmas * self.std
        return max(-sys.float_info.max, self.mean - reach), min(
            sys.float_info.max, self.mean + reach
        )

    def plus(self, other: _StepStats) -> _StepStats:
        rows, n = self.rows + other.rows, self.n + other.n
        if not self.n or not other.n:
            return (self if self.n else other)._replace(rows=rows)
        gap = other.mean - self.mean
        return _StepStats(
            rows,
            n,
            self.mean + gap * other.n / n,
            self.m2 + other.m2 + gap * gap * self.n * other.n / n,
        )


# Tallies a step's feature over the rows that lie within the given limits of all earlier steps.
_StepReader = Callable[[int, Sequence[tuple[float, float]]], _StepStats]


def fit_sequential_bounds(
    table: DataFrame,
    features: Sequence[str],
    required: Sequence[str],
    sigmas: float = SIGMAS,
) -> LearnedBounds:
    """Bounds that each come from the rows that have all ``required`` values and survived the earlier features."""
    values = _select_feature_vectors(table, features, required)
    steps = range(len(features) + 1)
    first = _merge_step_stats(
        values.mapInArrow(partial(_screen_blocks, sigmas), _STEP_STATS_SCHEMA)
    )
    guess = [first.get(step, _StepStats()) for step in steps]
    for _ in steps:
        inner, outer = _compute_margins(guess[:-1], sigmas)
        with cached(
            values.mapInArrow(partial(_split_blocks, inner, outer), _STEP_STATS_SCHEMA)
        ) as split:
            clear = _merge_step_stats(split)
            borderline = _make_borderline_reader(
                split, clear.get(_BORDERLINE_ROWS, _StepStats()).rows, len(features)
            )
            exact = _run_screening_steps(
                borderline, [clear.get(step, _StepStats()) for step in steps], sigmas
            )
        if _within_margins(exact[:-1], sigmas, inner, outer):
            bounds = [
                _build_bound(
                    feature,
                    step,
                    exact[step],
                    sigmas,
                    exact[step].rows - exact[step + 1].rows,
                )
                for step, feature in enumerate(features)
            ]
            return LearnedBounds(bounds, first.get(_INPUT_ROWS, _StepStats()).rows)
        guess = exact
    raise RuntimeError(
        "The outlier bounds did not settle. Is the input changing while it is read?"
    )


def fit_joint_bounds(
    table: DataFrame,
    features: Sequence[str],
    required: Sequence[str],
    sigmas: float = SIGMAS,
) -> LearnedBounds:
    """Bounds that all come from the same rows, those that have all ``required`` values, in one scan."""
    tallies = _merge_step_stats(
        _select_feature_vectors(table, features, required).mapInArrow(
            _compute_block_stats, _STEP_STATS_SCHEMA
        )
    )
    bounds = [
        _build_bound(feature, step, tallies.get(step, _StepStats()), sigmas)
        for step, feature in enumerate(features)
    ]
    return LearnedBounds(bounds, tallies.get(_INPUT_ROWS, _StepStats()).rows)


def compute_inlier_mask(values: np.ndarray, sigmas: float) -> np.ndarray:
    """Which rows of a small, complete table survive sequential screening."""
    tallies = _run_screening_steps(
        _make_matrix_reader(values), [_StepStats()] * values.shape[1], sigmas
    )
    return _inside(values, np.array([tally.limits(sigmas) for tally in tallies])).all(
        axis=1
    )


def _select_feature_vectors(
    table: DataFrame, features: Sequence[str], required: Sequence[str]
) -> DataFrame:
    vector = F.expr(double_array_sql(features))
    return table.select(
        all_present(table, required).alias("has_required"), vector.alias("vector")
    )


def _merge_step_stats(tallies: DataFrame) -> dict[int, _StepStats]:
    merged = merge_moments(
        tallies.drop("borderline"), ["step"], {"m2": ("mean", "mean")}, totals=["rows"]
    )
    return {
        row.step: _StepStats(row.rows, row.n, row.mean, row.m2)
        for row in merged.collect()
    }


def _build_bound(
    feature: str,
    step: int,
    tally: _StepStats,
    sigmas: float,
    rows_removed: int | None = None,
) -> Bound:
    numbers = (tally.mean, tally.std, *tally.limits(sigmas)) if tally.n else (None,) * 4
    return Bound(feature, step + 1, tally.rows, *numbers, rows_removed)


def _run_screening_steps(
    read_step: _StepReader, known: Sequence[_StepStats], sigmas: float
) -> list[_StepStats]:
    """Run the steps in turn over some rows, given what all other rows contribute to each step."""
    tallies, limits = [], []
    for step, others in enumerate(known):
        tallies.append(others.plus(read_step(step, limits)))
        limits.append(tallies[-1].limits(sigmas))
    return tallies


def _make_borderline_reader(
    split: DataFrame, num_rows: int, num_features: int
) -> _StepReader:
    """Fetch the borderline rows if they are few; else leave them on the cluster, at one small job per step."""
    rows = split.filter(F.col("step") == _BORDERLINE_ROWS).select("borderline")
    if num_rows * num_features > MAX_COLLECTED_VALUES:
        return partial(_read_step_distributed, rows)
    values = (
        rows.toArrow()[0].combine_chunks().flatten().to_numpy()
        if num_rows
        else np.empty(0)
    )
    return _make_matrix_reader(values.reshape(-1, num_features))


def _read_step_distributed(
    rows: DataFrame, step: int, limits: Sequence[tuple[float, float]]
) -> _StepStats:
    if np.isnan(limits).any():
        return _StepStats()
    tests = (
        f"borderline[{index}] BETWEEN {double_literal_sql(lower)} AND {double_literal_sql(upper)}"
        for index, (lower, upper) in enumerate(limits)
    )
    tally = (
        rows.filter(" AND ".join(tests) or "true")
        .select(F.get("borderline", step).alias("value"))
        .select(finite_or_null("value").alias("value"))
        .selectExpr(
            "count(*)",
            "count(value)",
            f"coalesce({MEAN_SQL}, 0D)",
            f"coalesce(pow({STD_SQL}, 2) * (count(value) - 1), 0D)",
        )
    )
    return _StepStats(*tally.first())


def _make_matrix_reader(values: np.ndarray) -> _StepReader:
    alive = np.ones(len(values), dtype=bool)

    def read_step(step: int, limits: Sequence[tuple[float, float]]) -> _StepStats:
        if step:
            (lower, upper), previous = limits[-1], values[:, step - 1]
            np.logical_and(alive, (previous >= lower) & (previous <= upper), out=alive)
        return (
            _compute_step_stats(values[:, step][alive])
            if step < values.shape[1]
            else _StepStats(int(alive.sum()))
        )

    return read_step


def _compute_margins(
    guess: Sequence[_StepStats], sigmas: float
) -> tuple[np.ndarray, np.ndarray]:
    """The guessed limits moved inward and outward by the margin, each as a features-by-2 array."""
    limits = np.array([tally.limits(sigmas) for tally in guess])
    margins = [
        (
            max(MARGIN_IN_SIGMAS * tally.std, 16 * math.ulp(tally.mean))
            if 0 < tally.std < math.inf
            else 0.0
        )
        for tally in guess
    ]
    inward = np.outer(margins, [1, -1])
    return limits + inward, limits - inward


def _within_margins(
    tallies: Sequence[_StepStats], sigmas: float, inner: np.ndarray, outer: np.ndarray
) -> bool:
    limits = np.array([tally.limits(sigmas) for tally in tallies])
    between = (np.minimum(inner, outer) <= limits) & (
        limits <= np.maximum(inner, outer)
    )
    return bool((between | (np.isnan(limits) & np.isnan(inner))).all())


def _compute_block_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for num_rows, values in _iter_complete_blocks(batches):
        yield _build_stats_batch(
            num_rows, [_compute_step_stats(column) for column in values.T]
        )


def _screen_blocks(
    sigmas: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for num_rows, values in _iter_complete_blocks(batches):
        yield _build_stats_batch(
            num_rows,
            _run_screening_steps(
                _make_matrix_reader(values), [_StepStats()] * values.shape[1], sigmas
            ),
        )


def _split_blocks(
    inner: np.ndarray, outer: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for num_rows, values in _iter_complete_blocks(batches):
        last_step = values.shape[1]
        first_doubt, first_failure = (
            _first_false_index(_inside(values, limits)) for limits in (inner, outer)
        )
        reaches = np.where(first_doubt == first_failure, first_failure, -1)
        tallies = [
            _compute_step_stats(values[:, step][reaches >= step])
            for step in range(last_step)
        ]
        yield _build_stats_batch(
            num_rows, [*tallies, _StepStats(int((reaches == last_step).sum()))]
        )
        yield _build_borderline_batch(values[reaches < 0])


def _iter_complete_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Per block, its number of rows and the features of those that miss nothing."""
    for block in blocks(batches, VALUES_PER_SMALL_BLOCK):
        values = as_matrix(block["vector"])
        complete = block["has_required"].to_numpy() & ~np.isnan(values).any(axis=1)
        yield block.num_rows, np.asfortranarray(values[complete])


def _compute_step_stats(values: np.ndarray) -> _StepStats:
    finite = values[np.isfinite(values)]
    if not len(finite):
        return _StepStats(len(values))
    offsets = finite - finite[0]
    shift = offsets.sum() / len(offsets)
    offsets -= shift
    return _StepStats(
        len(values), len(finite), float(finite[0] + shift), float(offsets @ offsets)
    )


def _inside(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    return (values >= limits[:, 0]) & (values <= limits[:, 1])


def _first_false_index(flags: np.ndarray) -> np.ndarray:
    return np.where(flags.all(axis=1), flags.shape[1], flags.argmin(axis=1))


def _build_stats_batch(num_rows: int, tallies: Sequence[_StepStats]) -> pa.RecordBatch:
    steps = [_INPUT_ROWS, *range(len(tallies))]
    columns = dict(zip(_StepStats._fields, zip(_StepStats(num_rows), *tallies)))
    return pa.record_batch(
        {
            "step": steps,
            **columns,
            "borderline": pa.nulls(len(steps), pa.list_(pa.float64())),
        }
    )


def _build_borderline_batch(values: np.ndarray) -> pa.RecordBatch:
    constants = {"step": _BORDERLINE_ROWS, **_StepStats(rows=1)._asdict()}
    rows = pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1]).cast(
        pa.list_(pa.float64())
    )
    columns = {name: np.full(len(values), value) for name, value in constants.items()}
    return pa.record_batch({**columns, "borderline": rows})
