import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabweave.operators import sampling
from tabweave.operators.numbering import number_rows
from tabweave.plans import inputs, preparation
from tabweave.sources.synthetic import generate_demo_table
from tabweave.sources.tables import read_table, create_small_table
from tests.support import (
    assert_same_rows,
    collect_as_dict,
    physical_plan,
    disable_partition_coalescing,
)


def reference_sample(keys, size):
    return sorted(
        sorted(
            set(keys), key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest()
        )[:size]
    )


@pytest.mark.parametrize("size", [0, 10, 1500, 5000])
def test_sample_takes_first_keys_in_hash_order(spark, size):
    keys = [*range(-5, 2000), *reference_sample(range(2000), 1) * 1000]
    table = create_small_table(
        spark, [(key / 2, key) for key in keys], "x double, row_id bigint"
    ).repartition(5)
    sample = sampling.sample_rows(table, size)
    assert sorted(sample.collect()) == [
        (key / 2, key) for key in reference_sample(keys, size)
    ]


def test_sample_returns_input_when_size_is_none(spark):
    table = create_small_table(spark, [(1,), (1,)], "row_id bigint")
    assert sampling.sample_rows(table, None) is table


def test_sample_if_requested_works_without_key_column(spark):
    sample = inputs.sample_if_requested(
        create_small_table(spark, [(1.0,)] * 30, "x double"), 12
    )
    assert sample.collect() == [(1.0,)] * 12


@pytest.mark.parametrize(
    "largest", [25, 1200], ids=["top rows per task", "distributed sort"]
)
def test_sample_respects_per_group_sizes(spark, largest):
    keys_by_group = {
        group: range(3000 * group, 3000 * group + (2000 if group == 1 else 30))
        for group in range(1, 8)
    }
    rows = [
        (key, group) for group, keys in keys_by_group.items() for key in keys
    ] * 2 + [(0, None)]
    sizes = {1: largest, 2: 3, 3: 0, 4: -1, 5: None, 6: largest, 99: 4}

    with disable_partition_coalescing(spark):
        sample = sampling.sample_to_sizes(
            create_small_table(spark, rows, "row_id bigint, dataset bigint"),
            "dataset",
            create_small_table(spark, sizes.items(), "dataset bigint, sample_size int"),
        ).collect()

    expected_sizes = {1: largest, 2: 3, 5: 30, 6: largest, 7: 30}
    assert sorted(sample) == [
        (key, group)
        for group, size in expected_sizes.items()
        for key in reference_sample(keys_by_group[group], size)
    ]


def test_group_limit_is_applied_before_shuffle(spark, tiny_data_dir):
    plan = physical_plan(
        sampling.sample_by_group(
            read_table(spark, tiny_data_dir, "observations"), "dataset_id", 100
        )
    )
    assert "row_number(), 100, Partial" in plan


def test_numbering_has_no_gaps_across_partitions(spark):
    with disable_partition_coalescing(spark):
        numbered = number_rows(
            spark.range(1000).repartition(5), [F.desc("id")], "position"
        )
    assert collect_as_dict(numbered, "id", "position") == {
        key: 1000 - key for key in range(1000)
    }
    assert number_rows(spark.range(0), ["id"], "position").collect() == []


def test_demo_table_is_independent_of_partitioning(spark):
    assert_same_rows(
        generate_demo_table(spark, 300, num_partitions=1),
        generate_demo_table(spark, 300, num_partitions=7),
    )
    assert (
        generate_demo_table(spark, 1, seed=1).first()
        != generate_demo_table(spark, 1, seed=2).first()
    )


def test_demo_table_is_derived_from_independent_standard_normals(spark, data_dir):
    table = preparation.synthetic_features(spark, data_dir).toPandas()
    features = {i: table[f"feature_{i}"] for i in range(1, 16)}
    z1 = features[1]
    z2 = features[3]
    z3 = features[5]
    z4 = features[7]
    noise = [
        (features[2] - 0.8 * z1) / 0.2,
        (features[4] - 0.7 * z2 - 0.3 * z1) / 0.1,
        (features[6] - 0.9 * z3) / 0.1,
        features[9],
        features[10],
        (features[12] - np.sin(z1)) / 0.1,
        (features[13] - np.exp(0.1 * z3)) / 0.1,
        (features[14] - z4**2) / 0.1,
        (table.target - 0.3 * z1 - 0.2 * z2 - 0.25 * z3 - 0.25 * z4) / 0.1,
    ]
    normals = np.array([z1, z2, z3, z4, *noise])
    tolerance = 5 / len(table) ** 0.5

    assert sorted(table.row_id) == list(
        range(read_table(spark, data_dir, "observations").count())
    )
    np.testing.assert_allclose(
        [features[8], features[11], features[15]],
        [0.6 * z4 + 0.4 * z3, z1 * z2, (z1 + z2 + z3) / 3],
        atol=1e-9,
    )
    np.testing.assert_allclose(normals.mean(axis=1), 0, atol=tolerance)
    np.testing.assert_allclose(normals.std(axis=1), 1, atol=tolerance)
    np.testing.assert_allclose(np.corrcoef(normals), np.eye(13), atol=tolerance)
