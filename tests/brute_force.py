"""Brute-force reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

import csv
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def filter_outliers(values: np.ndarray) -> list[int]:
    """Return the indices of rows that pass a three-sigma filter applied to each column in sequence."""
    valid_mask = ~np.isnan(values).any(axis=1)
    for column in values.T:
        valid_mask &= np.isfinite(column)
        valid_values = column[valid_mask]
        if len(valid_values) > 1 and valid_values.min() < valid_values.max():
            valid_mask &= np.abs(column - valid_values.mean()) <= 3 * valid_values.std(
                ddof=1
            )
    return np.flatnonzero(valid_mask).tolist()


def close_pairs(
    left: np.ndarray, right: np.ndarray | None, radius: float
) -> dict[tuple[int, int], float]:
    """Return the Euclidean distance of each pair of rows closer than ``radius``.

    If ``right`` is None, self-join ``left`` and return each unordered pair once.
    """
    pairs = {}
    for src, row in enumerate(left):
        distances = np.sqrt(
            np.square((left if right is None else right) - row).sum(axis=1)
        )
        for dst in np.flatnonzero(distances < radius).tolist():
            if right is not None or src < dst:
                pairs[src, dst] = distances[dst]
    return pairs


def pagerank(ids, edges, iterations: int) -> dict:
    ranks = dict.fromkeys(ids, 1.0)
    edges = [(src, dst) for src, dst in edges if src in ranks and dst in ranks]
    out_degrees = Counter(src for src, _ in edges)
    for _ in range(iterations):
        prev_ranks, ranks = ranks, dict.fromkeys(ranks, 0.15)
        for src, dst in edges:
            ranks[dst] += 0.85 * prev_ranks[src] / out_degrees[src]
    mean_rank = sum(ranks.values()) / len(ranks)
    return {vertex: rank / mean_rank for vertex, rank in ranks.items()}


def build_adjacency(edges) -> dict:
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return adjacency


def find_components(ids, edges) -> dict:
    adjacency, labels = build_adjacency(edges), {}
    for start in sorted(ids):
        stack = [start]
        while stack:
            vertex = stack.pop()
            if vertex not in labels:
                labels[vertex] = start
                stack.extend(adjacency[vertex])
    return labels


def count_triangles(ids, edges) -> dict:
    adjacency = build_adjacency(edges)
    return {
        vertex: sum(b in adjacency[a] for a, b in combinations(adjacency[vertex], 2))
        for vertex in ids
    }


def compute_correlations(values: np.ndarray) -> dict[tuple[int, int], float]:
    """Return the Pearson correlation of each pair of non-constant columns, keyed by (a, b) with a < b."""
    non_constant_cols = [
        index for index, column in enumerate(values.T) if len(set(column)) > 1
    ]
    return {
        (a, b): np.corrcoef(values[:, a], values[:, b])[0, 1]
        for a, b in combinations(non_constant_cols, 2)
    }


def find_correlation_edges(
    values: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    """Return edges in both directions for column pairs whose absolute correlation is at least ``threshold``."""
    return [
        edge
        for (a, b), r in compute_correlations(values).items()
        if abs(r) >= threshold
        for edge in ((a, b), (b, a))
    ]


def graph_features(ids, edges) -> tuple:
    n_vertices = len(ids)
    avg_degree = 2 * len(edges) / len(ids)
    n_components = len(set(find_components(ids, edges).values()))
    n_triangles = sum(count_triangles(ids, edges).values()) / 3
    clustering = (
        3 * n_triangles / (len(edges) * (avg_degree - 1)) if avg_degree > 1 else 0
    )
    return (
        n_vertices,
        len(edges),
        avg_degree / max(n_vertices - 1, 1),
        avg_degree,
        n_components,
        n_triangles,
        clustering,
        1 - n_components / n_vertices,
    )


def compute_csv_importance(has_header: bool, lines: list[str]) -> list[tuple]:
    """Return (index, name, valid row count, degree, importance) for each numeric column of a CSV file."""
    records = [next(csv.reader([line])) for line in lines if line.strip(" ")]
    if not records:
        return []
    names = records.pop(0) if has_header else [f"_c{i}" for i in range(len(records[0]))]
    rows = [
        [field.strip(" ") for field in record + [""] * len(names)] for record in records
    ]
    non_empty_cols = [i for i in range(len(names)) if any(row[i] for row in rows)]
    number_pattern = re.compile(
        r"|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Inf"
    )
    numeric_cols = [
        i
        for i in non_empty_cols
        if all(number_pattern.fullmatch(row[i]) for row in rows)
    ]
    feature_cols = [i for i in numeric_cols if names[i] != "target"]
    rows = [
        row
        for row in rows
        if all(row[i] for i in non_empty_cols)
        and all(row[i] != "NaN" for i in numeric_cols)
    ]
    values = np.array([[float(row[i]) for i in feature_cols] for row in rows]).reshape(
        len(rows), len(feature_cols)
    )
    values = values[filter_outliers(values)]
    edges = [
        (feature_cols[a], feature_cols[b])
        for a, b in find_correlation_edges(values, 0.5)
    ]
    ranks = pagerank(numeric_cols, edges, 10) if numeric_cols else {}
    adjacency = build_adjacency(edges)
    return [
        (i, names[i], len(values), len(adjacency[i]), ranks[i] / max(ranks.values()))
        for i in numeric_cols
    ]
