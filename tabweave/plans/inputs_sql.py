"""Building blocks for the jobs' DuckDB reference queries, written to be straightforward rather than fast.

Most functions return common table expressions (CTEs). Graph CTEs include a column ``g`` that identifies the graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from tabweave.sources.tables import FEATURES, VALUE_COLUMNS

CHANNELS = tuple(f"ch_{number:03d}" for number in range(1, 201))
INSPECTION_FEATURES = (
    "grade",
    "defects",
    "fee",
    "mean",
    "stddev",
    "humidity",
    "clock_hz",
    "revision",
)
INSPECTION_NON_FEATURES = ("site", "inspected_on", "logged_at", "passed", "remarks")

MEAN = "IF(min(x) < max(x), avg(x), min(x))"
STD = "IF(min(x) < max(x), stddev_samp(x), 0)"
DENSITY = "IF(num_vertices > 1, 2 * num_edges / (num_vertices * (num_vertices - 1)), 0)::DOUBLE"
AVG_DEGREE = "IF(num_vertices > 0, 2 * num_edges / num_vertices, 0)::DOUBLE"


def query(*parts: str) -> str:
    """Combine CTEs and a final SELECT into a single query."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def all_finite(columns: Sequence[str]) -> str:
    """Return a predicate that checks that all columns are finite."""
    return " AND ".join(f"isfinite({name})" for name in columns)


def all_present(numeric_cols: Sequence[str], other_cols: Sequence[str] = ()) -> str:
    """Return a predicate that checks that no column is null and no numeric column is NaN."""
    null_checks = [f"{name} IS NOT NULL" for name in (*numeric_cols, *other_cols)]
    return " AND ".join(
        null_checks
        + [
            f"(isfinite({name}::DOUBLE) OR isinf({name}::DOUBLE))"
            for name in numeric_cols
        ]
    )


def cleaning(
    source: str,
    features: Sequence[str] = FEATURES,
    completeness_filter: str = all_present(VALUE_COLUMNS),
    g: str = "0",
) -> str:
    """Build the ``cleaned`` CTE, with intermediate ``limits_<k>`` and ``step_<k>`` CTEs for each feature."""
    ctes = [
        f"step_0 AS MATERIALIZED (SELECT *, {g} AS g FROM {source} WHERE {completeness_filter})"
    ]
    for step, feature in enumerate(features, 1):
        ctes.append(
            f"""
            limits_{step} AS MATERIALIZED (
                SELECT g, {MEAN} AS centre, {STD} AS spread
                FROM (SELECT g, {feature}::DOUBLE AS x FROM step_{step - 1}) WHERE isfinite(x) GROUP BY g),
            step_{step} AS MATERIALIZED (
                SELECT r.* FROM step_{step - 1} r JOIN limits_{step} l ON r.g = l.g
                WHERE r.{feature}::DOUBLE BETWEEN centre - 3 * spread AND centre + 3 * spread)"""
        )
    return ",".join(
        [*ctes, f"cleaned AS (SELECT * EXCLUDE (g) FROM step_{len(features)})"]
    )


def unpivot(source: str, columns: Sequence[str], g: str = "0") -> str:
    """Build a long-format subquery of ``g``, ``row_no``, ``place``, ``feature`` and ``x`` (null if not finite)."""
    return f"""(
        SELECT * REPLACE (IF(isfinite(x), x, NULL) AS x) FROM (
            SELECT {g} AS g, row_no, unnest(range({len(columns)})) AS place, unnest({list(columns)}) AS feature,
                   unnest([{", ".join(f"{name}::DOUBLE" for name in columns)}]) AS x
            FROM (SELECT *, row_number() OVER () AS row_no FROM {source})))"""


def pad_if_empty(source: str) -> str:
    """Pad an empty source with one row of nulls so that statistics are still produced for every column."""
    return f"(FROM {source} RIGHT JOIN (SELECT 1 AS filler) ON true)"


def profiles(source: str, columns: Sequence[str], g: str = "0") -> str:
    """Build the ``profiles`` CTE with the count and eight summary statistics per ``g`` and ``feature``."""
    source = pad_if_empty(source) if g == "0" else source
    return f"""
        profiles AS (
            SELECT g, feature, count(x) AS count, coalesce({MEAN}, 0) AS mean, {STD} AS std,
                   coalesce(min(x), 0) AS min, coalesce(max(x), 0) AS max, coalesce(max(x) - min(x), 0) AS range,
                   IF(min(x) < max(x), avg(d ** 3) / avg(d * d) ** 1.5, 0) AS skewness,
                   IF(min(x) < max(x), avg(d ** 4) / avg(d * d) ** 2 - 3, 0) AS kurtosis,
                   coalesce({STD} / nullif(abs({MEAN}), 0), 0) AS cv
            FROM (SELECT *, x - favg(x) OVER (PARTITION BY g, feature) AS d FROM {unpivot(source, columns, g)})
            GROUP BY g, feature)"""


def correlations(source: str, features: Sequence[str] = FEATURES, g: str = "0") -> str:
    """Build the ``pairs`` CTE of pairwise correlations per ``g``, omitting undefined ones.

    Each correlation uses only the rows in which both values are finite.
    """
    return f"""
        finite_cells AS MATERIALIZED (SELECT * FROM {unpivot(source, features, g)} WHERE x IS NOT NULL),
        pairs AS MATERIALIZED (
            SELECT a.g, a.feature AS feature_a, b.feature AS feature_b, corr(a.x, b.x) AS correlation,
                   count(*) AS num_rows
            FROM finite_cells a JOIN finite_cells b ON a.row_no = b.row_no AND a.place < b.place
            GROUP BY a.g, a.feature, b.feature HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x))"""


def feature_graph(
    edge_pairs: str,
    vertex_ids: Sequence[str] = VALUE_COLUMNS,
    graphs: str = "SELECT 0 AS g",
) -> str:
    """Build the ``vertices`` and bidirectional ``edges`` CTEs from a subset of ``pairs``."""
    return f"""
        vertices AS (SELECT g, unnest({list(vertex_ids)}) AS id FROM ({graphs})),
        edges AS MATERIALIZED (
            SELECT g, unnest([feature_a, feature_b]) AS src, unnest([feature_b, feature_a]) AS dst,
                   'correlation' AS relationship, abs(correlation) AS weight, correlation
            FROM {edge_pairs})"""


def close_pairs(
    left: str,
    right: str,
    condition: str,
    features: Sequence[str] = FEATURES,
    radius: float = 1,
) -> str:
    """Build a similarity join of two vertex sets, matching pairs closer than ``radius`` that satisfy ``condition``.

    The SELECT includes ``g``, ``src``, ``dst``, ``distance`` and ``weight``.
    """
    squared_distance = " + ".join(
        f"(a.{name}::DOUBLE - b.{name}::DOUBLE) ** 2" for name in features
    )
    return f"""
        SELECT *, 1 / (1 + distance) AS weight FROM (
            SELECT a.g, a.id AS src, b.id AS dst, sqrt({squared_distance}) AS distance, {condition} AS wanted
            FROM {left} a JOIN {right} b
            ON b.{features[1]} BETWEEN a.{features[1]} - {radius} AND a.{features[1]} + {radius})
        WHERE IF(wanted, distance < {radius}, false)"""


def instance_graph(
    source: str,
    features: Sequence[str] = FEATURES,
    key_col: str = "row_id",
    radius: float = 1,
    g: str = "0",
) -> str:
    """Build the ``vertices`` and ``edges`` CTEs from the distinct rows whose features are all finite.

    Edges connect rows closer than ``radius`` and point from the smaller key to the larger.
    """
    return f"""
        vertices AS MATERIALIZED (SELECT DISTINCT {g} AS g, {key_col} AS id, * FROM {source} WHERE {all_finite(features)}),
        edges AS MATERIALIZED ({close_pairs("vertices", "vertices", "a.g = b.g AND a.id < b.id", features, radius)})"""


def degrees(edges: str = "edges") -> str:
    """Build the ``degrees`` CTE for the vertices that appear in ``edges``."""
    return f"""
        degrees AS (
            SELECT g, id, sum(incoming)::BIGINT AS in_degree, sum(1 - incoming)::BIGINT AS out_degree,
                   count(*) AS degree
            FROM (SELECT g, unnest([src, dst]) AS id, unnest([0, 1]) AS incoming FROM {edges}) GROUP BY g, id)"""


def pagerank(iterations: int, weight: str = "1") -> str:
    """Build the ``ranks`` CTE of PageRank scores from ``vertices`` and ``edges``."""
    ctes = [
        f"shares AS MATERIALIZED (SELECT *, {weight} / sum({weight}) OVER (PARTITION BY g, src) AS part FROM edges)",
        "ranks_0 AS (SELECT g, id, 1::DOUBLE AS r FROM vertices)",
    ]
    for iteration in range(1, iterations + 1):
        ctes.append(
            f"""
            ranks_{iteration} AS MATERIALIZED (
                SELECT v.g, v.id, 0.15 + 0.85 * coalesce(sum(s.part * p.r), 0) AS r
                FROM vertices v LEFT JOIN shares s ON s.g = v.g AND s.dst = v.id
                LEFT JOIN ranks_{iteration - 1} p ON p.g = s.g AND p.id = s.src GROUP BY v.g, v.id)"""
        )
    normalised_cte = f"ranks AS (SELECT g, id, r / avg(r) OVER (PARTITION BY g) AS pagerank FROM ranks_{iterations})"
    return ",".join([*ctes, normalised_cte])


NEIGHBOURS = """
    neighbours AS MATERIALIZED (
        SELECT DISTINCT g, unnest([src, dst]) AS id, unnest([dst, src]) AS other FROM edges WHERE src <> dst)"""

COMPONENTS = """
    reach(g, id, origin) AS (
        SELECT g, id, id FROM vertices v
        WHERE NOT EXISTS (FROM neighbours n WHERE n.g = v.g AND n.id = v.id AND n.other < v.id)
        UNION
        SELECT r.g, n.other, r.origin FROM reach r JOIN neighbours n ON n.g = r.g AND n.id = r.id
        WHERE n.other > r.origin),
    components AS MATERIALIZED (SELECT g, id, min(origin) AS component FROM reach GROUP BY g, id)"""

TRIANGLES = """
    upward AS MATERIALIZED (SELECT * FROM neighbours WHERE id < other),
    corners AS (
        SELECT a.g, unnest([a.id, b.id, b.other]) AS id
        FROM upward a JOIN upward b ON b.g = a.g AND b.id = a.other
        SEMI JOIN upward c ON c.g = a.g AND c.id = a.id AND c.other = b.other),
    triangles AS (
        SELECT g, id, coalesce(t, 0) AS triangle_count, coalesce(d, 0) AS num_neighbours,
               IF(d > 1, 2 * coalesce(t, 0) / (d * (d - 1)), 0)::DOUBLE AS clustering_coefficient
        FROM vertices
        LEFT JOIN (SELECT g, id, count(*) AS t FROM corners GROUP BY g, id) USING (g, id)
        LEFT JOIN (SELECT g, id, count(*) AS d FROM neighbours GROUP BY g, id) USING (g, id))"""


def graph_features(edges: str = "edges") -> str:
    """Build the ``summaries`` CTE of eight graph-level features per ``g``, counting ``num_edges`` from ``edges``."""
    return f"""{NEIGHBOURS}, {COMPONENTS}, {TRIANGLES},
        summaries AS (
            SELECT g, num_vertices, num_edges, {DENSITY} AS density, {AVG_DEGREE} AS avg_degree, num_components,
                   num_triangles,
                   IF(avg_degree > 1, 3 * num_triangles / (num_edges * (avg_degree - 1)), 0) AS clustering_coefficient,
                   1 - num_components / num_vertices AS connectivity
            FROM (
                SELECT c.g, count(*)::DOUBLE AS num_vertices, count(DISTINCT component)::DOUBLE AS num_components,
                       (SELECT count(*) FROM {edges} e WHERE e.g = c.g)::DOUBLE AS num_edges,
                       sum(triangle_count) / 3 AS num_triangles
                FROM components c JOIN triangles t ON t.g = c.g AND t.id = c.id GROUP BY c.g))"""


SINGLE_GRAPH_SUMMARY = f"SELECT coalesce(COLUMNS(* EXCLUDE (g, filler)), 0) FROM {pad_if_empty('summaries')}"

NODE_FEATURES = """
    SELECT id, degree, in_degree, out_degree, coalesce(pagerank, 0) AS pagerank,
           degree / nullif(count(*) OVER () - 1, 0) AS degree_centrality,
           IF(out_degree > 0, in_degree / out_degree, in_degree) AS in_out_ratio
    FROM degrees LEFT JOIN ranks USING (g, id)"""

CLEANED_OBSERVATIONS = cleaning("observations")
CLEANED_INSPECTIONS = cleaning(
    "inspections",
    INSPECTION_FEATURES,
    all_present(INSPECTION_FEATURES, INSPECTION_NON_FEATURES),
)
FINITE_OBSERVATIONS = f"(FROM observations WHERE {all_finite(FEATURES)})"
FINITE_READINGS = f"(FROM wide_readings WHERE {all_finite(CHANNELS)})"
