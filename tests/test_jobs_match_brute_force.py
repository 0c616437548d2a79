"""Compare job results and output tables with brute-force implementations on the sample tables."""

import hashlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tabweave.plans import (
    datasets,
    feature_graphs,
    instance_graphs,
    preparation,
    stored_graph,
)
from tabweave.sources.tables import FEATURES, VALUE_COLUMNS, read_table
from tests import brute_force
from tests.support import assert_same_rows

FEATURE_NAMES = list(FEATURES)


def assert_rows(df, expected):
    assert sorted(df.collect()) == [pytest.approx(row) for row in sorted(expected)]


@pytest.fixture(scope="module")
def table(tiny_data_dir):
    return lambda name: pd.read_parquet(f"{tiny_data_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def finite(table):
    return table("observations").loc[
        lambda rows: np.isfinite(rows[FEATURE_NAMES]).all(axis=1)
    ]


@pytest.fixture(scope="module")
def by_dataset(finite):
    return {
        dataset: rows[FEATURE_NAMES].to_numpy()
        for dataset, rows in finite.groupby("dataset_id")
    }


def test_edge_stability(spark, tiny_data_dir, by_dataset):
    correlations = defaultdict(list)
    for values in by_dataset.values():
        for (a, b), r in brute_force.compute_correlations(values).items():
            correlations[FEATURE_NAMES[a], FEATURE_NAMES[b]].append(r)
    edge_masks = {
        pair: np.abs(coefficients) >= 0.5 for pair, coefficients in correlations.items()
    }
    expected = [
        (*pair, len(mask), mask.sum(), mask.mean(), np.mean(correlations[pair]))
        for pair, mask in edge_masks.items()
    ]
    assert_rows(datasets.edge_stability(spark, tiny_data_dir), expected)


def test_dataset_feature_graphs(spark, tiny_data_dir, table, by_dataset):
    thresholds = (
        table("datasets").set_index("dataset_id").correlation_threshold.dropna()
    )
    edges = [
        (dataset, FEATURE_NAMES[a], FEATURE_NAMES[b])
        for dataset, values in by_dataset.items()
        for a, b in brute_force.find_correlation_edges(
            values, thresholds.get(dataset, 0.5)
        )
    ]
    assert_rows(
        datasets.dataset_feature_graphs(spark, tiny_data_dir).select(
            "dataset_id", "src", "dst"
        ),
        edges,
    )
    features = [
        (
            dataset,
            *brute_force.graph_features(
                range(16), brute_force.find_correlation_edges(values, 0.5)
            ),
        )
        for dataset, values in by_dataset.items()
    ]
    assert_rows(datasets.dataset_graph_features(spark, tiny_data_dir), features)


def test_dataset_instance_graphs(spark, tiny_data_dir, finite):
    sorted_by_hash = finite.drop_duplicates("row_id").sort_values(
        "row_id",
        key=lambda keys: keys.map(
            lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest()
        ),
    )
    expected = []
    for dataset, rows in (
        sorted_by_hash.groupby("dataset_id").head(30).groupby("dataset_id")
    ):
        edges = list(brute_force.close_pairs(rows[FEATURE_NAMES].to_numpy(), None, 1.0))
        expected.append(
            (dataset, *brute_force.graph_features(range(len(rows)), edges)[:4])
        )
    assert_rows(
        datasets.dataset_instance_graphs(spark, tiny_data_dir, sample_size=30), expected
    )


def test_dataset_column_profiles(spark, tiny_data_dir, table):
    profiles = {
        row[:2]: row
        for row in datasets.dataset_column_profiles(spark, tiny_data_dir).collect()
    }
    for dataset, rows in table("observations").groupby("dataset_id"):
        for name in FEATURE_NAMES:
            values = rows[name][np.isfinite(rows[name])].to_numpy()
            if len(set(values)) > 1:
                row, z_scores = (
                    profiles[dataset, name],
                    (values - values.mean()) / values.std(),
                )
                assert (
                    row.mean,
                    row.std,
                    row.range,
                    row.skewness,
                    row.kurtosis,
                ) == pytest.approx(
                    (
                        values.mean(),
                        values.std(ddof=1),
                        np.ptp(values),
                        np.mean(z_scores**3),
                        np.mean(z_scores**4) - 3,
                    ),
                    abs=1e-8,
                )


def test_cluster_summaries(spark, tiny_data_dir, finite):
    rows = finite.drop_duplicates("row_id").sort_values("row_id", ignore_index=True)
    edges = list(brute_force.close_pairs(rows[FEATURE_NAMES].to_numpy(), None, 1.0))
    labels = brute_force.find_components(rows.index, edges)
    expected = []
    num_edges = Counter(labels[src] for src, _ in edges)
    for component, members in rows.groupby(labels):
        finite_targets = members.target[np.isfinite(members.target)]
        mean = finite_targets.mean() if len(finite_targets) else None
        expected.append(
            (
                rows.row_id[component],
                len(members),
                num_edges[component],
                len(finite_targets),
                mean,
            )
        )
    assert_rows(instance_graphs.instance_clusters(spark, tiny_data_dir), expected)


def test_dependency_groups(spark, tiny_data_dir, table):
    values = (
        table("observations")
        .dropna(subset=list(VALUE_COLUMNS))[FEATURE_NAMES]
        .to_numpy()
    )
    values = values[brute_force.filter_outliers(values)]

    def compute_mutual_info(a, b):
        joint = np.histogram2d(values[:, a], values[:, b], bins=10)[0] / len(values)
        marginal_product = np.outer(joint.sum(axis=1), joint.sum(axis=0))
        return (
            joint[joint > 0] * np.log(joint[joint > 0] / marginal_product[joint > 0])
        ).sum()

    linear_edges = [
        (FEATURE_NAMES[a], FEATURE_NAMES[b])
        for a, b in brute_force.find_correlation_edges(values, 0.7)
    ]
    edges = linear_edges + [
        (FEATURE_NAMES[a], FEATURE_NAMES[b])
        for a, b in combinations(range(15), 2)
        if compute_mutual_info(a, b) >= 0.3
    ]
    linear_adjacency = brute_force.build_adjacency(linear_edges)
    adjacency = brute_force.build_adjacency(edges)
    groups = brute_force.find_components(FEATURE_NAMES, edges)
    expected = [
        (
            name,
            len(linear_adjacency[name]),
            len(adjacency[name] - linear_adjacency[name]),
            groups[name],
        )
        for name in FEATURE_NAMES
    ]
    assert_rows(feature_graphs.dependency_groups(spark, tiny_data_dir), expected)


def test_correlation_threshold_sweep(spark, tiny_data_dir, table):
    values = table("wide_readings").filter(like="ch_").to_numpy()
    values = values[np.isfinite(values).all(axis=1)]
    graphs = {
        threshold: brute_force.find_correlation_edges(values, threshold)
        for threshold in (0.5, 0.9)
    }
    expected = [
        (threshold, *brute_force.graph_features(range(201), edges))
        for threshold, edges in graphs.items()
    ]
    assert_rows(
        feature_graphs.correlation_threshold_sweep(spark, tiny_data_dir, (0.5, 0.9)),
        expected,
    )


def test_component_metrics(spark, tiny_data_dir, table):
    ids = set(table("graph_vertices").id)
    edges = [
        edge
        for edge in zip(table("graph_edges").src, table("graph_edges").dst)
        if ids.issuperset(edge)
    ]
    labels = brute_force.find_components(ids, edges)
    expected = []
    for component in set(labels.values()):
        members = [vertex for vertex in ids if labels[vertex] == component]
        size, num_edges, density, avg_degree, _, num_triangles, *_ = (
            brute_force.graph_features(
                members, [edge for edge in edges if labels[edge[0]] == component]
            )
        )
        expected.append(
            (
                component,
                size,
                num_edges,
                density if size > 1 else 0,
                avg_degree,
                num_triangles,
            )
        )
    assert_rows(stored_graph.component_metrics(spark, tiny_data_dir), expected)


def test_induced_subgraph_returns_edges_and_writes_vertices(
    spark, tiny_data_dir, table, output
):
    ids = set(table("graph_vertices").query("type == 'feature'").id)
    edges = table("graph_edges")
    induced_edges = stored_graph.induced_subgraph(
        spark, tiny_data_dir, output.path
    ).select("src", "dst")
    assert_rows(
        induced_edges,
        [edge for edge in zip(edges.src, edges.dst) if ids.issuperset(edge)],
    )
    vertices = read_table(spark, tiny_data_dir, "graph_vertices")
    assert_same_rows(
        output.read_graph("induced_subgraph/subgraph").vertices,
        vertices.where(vertices.id.isin(ids)),
    )


def test_filtered_and_sampled_outputs_preserve_input_values(
    spark, tiny_data_dir, output
):
    readings, observations = (
        read_table(spark, tiny_data_dir, name)
        for name in ("wide_readings", "observations")
    )

    inliers = preparation.outlier_filter_joint(spark, tiny_data_dir, output.path).where(
        "kept"
    )
    assert_same_rows(
        output.read("outlier_filter_joint/kept"),
        readings.join(inliers, "reading_id", "left_semi"),
    )

    groups = feature_graphs.redundant_feature_groups(spark, tiny_data_dir, output.path)
    columns = [
        "reading_id",
        *sorted(row.feature for row in groups.where("selected").collect()),
        "target",
    ]
    assert_same_rows(
        output.read("redundant_feature_groups/reduced"), readings.select(columns)
    )

    samples = datasets.dataset_samples(spark, tiny_data_dir, output.path)
    expected = observations.join(
        samples.select("row_id"), "row_id", "left_semi"
    ).dropDuplicates(["row_id"])
    assert_same_rows(
        output.read("dataset_samples/samples").dropDuplicates(["row_id"]), expected
    )
