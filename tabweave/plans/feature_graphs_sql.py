"""DuckDB reference queries for the feature graph jobs."""

from tabweave.functions.graph_measures import GRAPH_FEATURES
from tabweave.operators.profiling import PROFILE_STATISTICS
from tabweave.plans import inputs_sql as sql
from tabweave.plans.statistics_sql import MUTUAL_INFORMATION_CTES
from tabweave.sources.tables import FEATURES

_PAIRS = f"{sql.CLEANED_OBSERVATIONS}, {sql.correlations('cleaned')}"
_GRAPH = f"{_PAIRS}, {sql.feature_graph('pairs WHERE abs(correlation) >= 0.5')}"
_CHANNEL_PAIRS = sql.correlations(sql.FINITE_READINGS, sql.CHANNELS)
_STRONG_PAIRS = "pairs WHERE abs(correlation) >= 0.7"

FEATURE_VERTICES = sql.query(
    sql.profiles("inspections", sql.INSPECTION_FEATURES),
    "SELECT feature AS id, feature AS name, 'feature' AS type, mean, std, abs(mean) + std AS importance FROM profiles",
)

EDGES_WITH_IMPORTANCE = sql.query(
    _GRAPH,
    sql.profiles("cleaned", FEATURES),
    """SELECT e.* EXCLUDE (g), abs(a.mean) + a.std AS src_importance, abs(b.mean) + b.std AS dst_importance
       FROM edges e JOIN profiles a ON a.feature = src JOIN profiles b ON b.feature = dst""",
)

IMPORTANCE_BY_DEGREE = sql.query(
    _GRAPH,
    sql.degrees(),
    """SELECT id AS feature, degree, degree / max(degree) OVER () AS importance,
              row_number() OVER (ORDER BY degree DESC, id) AS position
       FROM degrees""",
)

IMPORTANCE_BY_PAGERANK = sql.query(
    _GRAPH,
    sql.pagerank(10),
    """SELECT id AS feature, pagerank AS score, pagerank / max(pagerank) OVER () AS importance,
              row_number() OVER (ORDER BY round(pagerank, 6) DESC, id) AS position
       FROM ranks""",
)

_GRAPH_COLUMNS = ", ".join(f"{name} AS graph_{name}" for name in GRAPH_FEATURES)
_STATISTIC_COLUMNS = ", ".join(
    f"max({statistic}) FILTER (feature = '{name}') AS {name}_{statistic}"
    for name in FEATURES
    for statistic in PROFILE_STATISTICS
)

FEATURE_MATRIX = sql.query(
    _GRAPH,
    sql.graph_features(),
    sql.profiles("cleaned", FEATURES),
    f"""SELECT * EXCLUDE (dataset_id, observed_at, loaded_at)
        FROM cleaned, (SELECT {_GRAPH_COLUMNS} FROM summaries), (SELECT {_STATISTIC_COLUMNS} FROM profiles)""",
)

SELECTED_FEATURES = sql.query(
    _PAIRS,
    sql.feature_graph(_STRONG_PAIRS),
    sql.degrees(),
    sql.pagerank(20),
    sql.graph_features(),
    sql.profiles("cleaned", FEATURES),
    """SELECT id, coalesce(degree, 0) AS degree, coalesce(in_degree, 0) AS in_degree,
              coalesce(out_degree, 0) AS out_degree, pagerank, triangles.clustering_coefficient,
              mean, std, skewness, kurtosis,
              num_components::BIGINT AS num_components, num_triangles::BIGINT AS num_triangles, density
       FROM ranks JOIN triangles USING (g, id) LEFT JOIN degrees USING (g, id) JOIN summaries USING (g)
       LEFT JOIN profiles ON feature = id""",
)

DEPENDENCY_GROUPS = sql.query(
    _PAIRS,
    MUTUAL_INFORMATION_CTES,
    """links AS (
        SELECT 0 AS g, feature_a, feature_b, coalesce(correlation, 0) AS correlation
        FROM information LEFT JOIN pairs USING (feature_a, feature_b)
        WHERE abs(pairs.correlation) >= 0.7 OR mutual_info >= 0.3)""",
    sql.feature_graph("links", FEATURES),
    sql.NEIGHBOURS,
    sql.COMPONENTS,
    """SELECT id AS feature, count(*) FILTER (weight >= 0.7) AS linear_links,
              count(*) FILTER (weight < 0.7) AS nonlinear_links, component
       FROM components LEFT JOIN edges ON src = id GROUP BY id, component""",
)

DRAWING = sql.query(
    _CHANNEL_PAIRS,
    sql.feature_graph(_STRONG_PAIRS, [*sql.CHANNELS, "target"]),
    sql.degrees(),
    """SELECT 'vertex' AS kind, id AS src, id AS dst, coalesce(degree, 0) AS node_size, NULL::DOUBLE AS edge_width
       FROM vertices LEFT JOIN degrees USING (g, id)
       UNION ALL SELECT 'edge', src, dst, NULL, correlation FROM edges""",
)

THRESHOLD_SWEEP = sql.query(
    _CHANNEL_PAIRS,
    "levels AS (SELECT unnest([0.3, 0.5, 0.7, 0.9])::DOUBLE AS g)",
    "links AS (SELECT l.g, p.* EXCLUDE (g) FROM pairs p JOIN levels l ON abs(correlation) >= l.g)",
    sql.feature_graph("links", [*sql.CHANNELS, "target"], "FROM levels"),
    sql.graph_features(),
    "SELECT g AS threshold, * EXCLUDE (g) FROM summaries",
)

REDUNDANCY_GROUPS = sql.query(
    _CHANNEL_PAIRS,
    sql.feature_graph(_STRONG_PAIRS, sql.CHANNELS),
    sql.degrees(),
    sql.NEIGHBOURS,
    sql.COMPONENTS,
    """SELECT id AS feature, component, count(*) OVER (PARTITION BY component) AS group_size,
              coalesce(out_degree, 0) AS num_links,
              row_number() OVER (PARTITION BY component ORDER BY num_links DESC, id) = 1 AS selected
       FROM components LEFT JOIN degrees USING (g, id)""",
)
