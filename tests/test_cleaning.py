import numpy as np
import pytest
from pyspark.sql import functions as F

from tabweave.execution import session_options
from tabweave.operators import bounds, cleaning
from tabweave.operators.bounds import Bound
from tabweave.plans import preparation
from tabweave.sources.tables import create_small_table
from tests import brute_force
from tests.support import INF, NAN, collect_as_dict, make_numeric_table, physical_plan

# The outlier in the second column is masked until the row with the first column's outlier is removed.
MASKED_OUTLIER = np.array(
    [(1.0, 1.0)] * 10 + [(-1.0, -1.0)] * 10 + [(100.0, 100.0), (0.0, 10.0)]
)


def make_dirty_values(num_rows, seed=0):
    rng = np.random.default_rng(seed)
    values = rng.standard_t(4, (num_rows, 5)) + rng.standard_t(4, (num_rows, 1))
    values[:, 2], values[:, 3] = 0.1, values[:, 3] + 1e9
    for non_finite_value in (NAN, INF, -INF):
        values[rng.random(values.shape) < 0.004] = non_finite_value
    return values


def collect_row_ids(df):
    return sorted(row.row_id for row in df.collect())


def test_drop_missing_keeps_infinities_and_non_null_strings(spark):
    rows = [
        (1, 1.0, ""),
        (2, NAN, "a"),
        (3, None, "a"),
        (4, INF, "NaN"),
        (5, 1.0, None),
    ]
    df = create_small_table(spark, rows, "row_id int, `a.b` float, note string")
    assert collect_row_ids(cleaning.drop_missing(df)) == [1, 4]
    assert collect_row_ids(cleaning.drop_missing(df, ["a.b"])) == [1, 4, 5]


def test_sequential_bounds_detect_outlier_missed_by_joint_bounds(spark):
    df = make_numeric_table(spark, MASKED_OUTLIER)
    assert collect_row_ids(cleaning.clean(df).rows) == list(range(20))
    outlier_counts_df = cleaning.count_joint_outliers(df)
    assert collect_as_dict(
        outlier_counts_df.filter("num_outliers > 0"), "row_id", "num_outliers"
    ) == {20: 2}


@pytest.mark.parametrize(
    "layout", ["mixed", "sorted", "borderline rows stay on the cluster"]
)
def test_clean_matches_brute_force(spark, monkeypatch, layout):
    values = make_dirty_values(6000)
    if layout == "sorted":
        # Sorting leaves no partition representative, so the initial estimate is far off and must be corrected.
        values = values[np.argsort(np.abs(values[:, 0]))]
    if layout == "borderline rows stay on the cluster":
        monkeypatch.setattr(bounds, "MAX_COLLECTED_VALUES", 0)

    result = cleaning.clean(make_numeric_table(spark, values, partitions=12))

    expected = brute_force.filter_outliers(values)
    assert collect_row_ids(result.rows) == expected
    num_missing = np.isnan(values).any(axis=1).sum()
    assert result.report == (
        6,
        6000,
        num_missing,
        6000 - num_missing - len(expected),
        6000 - len(expected),
        len(expected),
    )


@pytest.mark.parametrize(
    ("rows", "survivors"),
    [
        ([], []),
        ([(1, 3.0, 3.0)], [1]),
        ([(1, INF, 1.0), (2, -INF, 2.0)], []),
        ([(1, 1e300, 1.0), (2, -1e300, 1.0)], [1, 2]),
    ],
    ids=["no rows", "one row", "no finite value", "overflowing spread"],
)
def test_clean_degenerate_tables(spark, rows, survivors):
    result = cleaning.clean(
        create_small_table(spark, rows, "row_id int, a double, b double")
    )
    assert collect_row_ids(result.rows) == survivors
    assert (result.report.rows_before, result.report.rows_after) == (
        len(rows),
        len(survivors),
    )
    assert (result.bounds[0].mean is None) == (not survivors)


def test_target_is_checked_for_missing_values_but_not_outliers(spark):
    rows = [(key, 1.0, 0.0, "a") for key in range(30)] + [
        (30, 1.0, 1e9, "a"),
        (31, 1.0, INF, "a"),
        (32, 1.0, NAN, "a"),
    ]
    df = create_small_table(
        spark, rows, "row_id int, `odd.name` double, target double, note string"
    )
    assert collect_row_ids(cleaning.clean(df).rows) == list(range(32))


def test_clean_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="No input"):
        cleaning.clean(None)
    with pytest.raises(ValueError, match="No input"):
        preparation.clean_observations(spark, None)
    with pytest.raises(ValueError, match="must be numeric.*note"):
        cleaning.clean(
            create_small_table(spark, [], "x double, note string"),
            features=["x", "note"],
        )


def test_clean_handles_more_features_than_pushdown_limit(spark):
    values = np.hstack([make_dirty_values(400, seed) for seed in range(7)])
    assert values.shape[1] > bounds.MAX_PUSHED_BOUNDS
    assert collect_row_ids(
        cleaning.clean(make_numeric_table(spark, values)).rows
    ) == brute_force.filter_outliers(values)


def test_bounds_are_pushed_down_to_parquet_scan(spark, tiny_data_dir):
    plan = physical_plan(preparation.clean_mixed_table(spark, tiny_data_dir))
    assert "PushedFilters: [IsNotNull" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "max_values_per_task",
    [cleaning.MAX_VALUES_PER_TASK, 3000, 100],
    ids=["all small", "one large", "many large"],
)
def test_groups_are_cleaned_independently(spark, max_values_per_task):
    values = make_dirty_values(1500, seed=1)
    groups = np.array([0] * 900 + [1] * 300 + [2] * 219 + [3] + [4] * 30 + [NAN] * 50)
    values[groups == 1] *= 50
    values[groups == 4, 1] = INF
    df = make_numeric_table(
        spark, np.column_stack([groups, values]), ["dataset", *"abcde"]
    )
    df = df.withColumn("dataset", F.col("dataset").try_cast("bigint"))

    cleaned_df = cleaning.clean_by_group(
        df, "dataset", max_values_per_task=max_values_per_task
    )

    ids_by_group = [np.flatnonzero(groups == group) for group in range(5)]
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 200}):
        assert collect_row_ids(cleaned_df) == [
            row_id
            for ids in ids_by_group
            for row_id in ids[brute_force.filter_outliers(values[ids])]
        ]
    assert cleaned_df.columns == df.columns


@pytest.mark.parametrize(
    "max_values_per_task, singly",
    [(10**6, 3), (1, 3), (1, 0)],
    ids=["small", "singly", "shared"],
)
def test_all_group_cleaning_strategies_drop_infinities_despite_overflow(
    spark, monkeypatch, max_values_per_task, singly
):
    monkeypatch.setattr(cleaning, "MAX_GROUPS_CLEANED_SINGLY", singly)
    rows = [
        (0, 1, 1e200),
        (1, 1, -1e200),
        (2, 1, 0.0),
        (3, 1, INF),
        (4, 2, 1.7e308),
        (5, 2, 1.6e308),
        (6, 2, -INF),
    ]
    df = create_small_table(spark, rows, "row_id int, dataset int, x double")
    assert collect_row_ids(
        cleaning.clean_by_group(df, "dataset", max_values_per_task=max_values_per_task)
    ) == [0, 1, 2, 4, 5]


def test_apply_bounds_reports_first_rejection_reason(spark):
    fitted_bounds = [
        Bound("a", 1, 9, 0.0, 1.0, -3.0, 3.0, 0),
        Bound("b", 2, 0, None, None, None, None, 0),
    ]
    rows = [(1, 3.0, 1e9), (2, 3.1, INF), (3, 0.0, -INF), (4, 9.0, None), (5, NAN, NAN)]
    status_df = cleaning.apply_bounds(
        create_small_table(spark, rows, "row_id int, a double, b double"), fitted_bounds
    )
    assert [
        (row.status, row.feature) for row in status_df.orderBy("row_id").collect()
    ] == [
        ("kept", None),
        ("outlier", "a"),
        ("outlier", "b"),
        ("missing", "b"),
        ("missing", "a"),
    ]
