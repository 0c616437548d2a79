"""DuckDB reference queries for the per-dataset jobs."""

from tabweave.plans import inputs_sql as sql
from tabweave.sources.tables import FEATURES, VALUE_COLUMNS

_ROWS = "(FROM observations WHERE dataset_id IS NOT NULL)"
_FINITE_ROWS = f"(FROM {_ROWS} WHERE {sql.all_finite(FEATURES)})"
_PAIRS = sql.correlations(_FINITE_ROWS, g="dataset_id")
_GRAPHS = sql.feature_graph(
    "pairs WHERE abs(correlation) >= 0.5",
    graphs=f"SELECT DISTINCT dataset_id AS g FROM {_FINITE_ROWS}",
)
_SAMPLE_RANK = (
    "row_number() OVER (PARTITION BY dataset_id ORDER BY md5('42:' || row_id), row_id)"
)

CLEANING_COUNTS = sql.query(
    sql.cleaning(_ROWS, g="dataset_id"),
    f"""SELECT dataset_id, rows_before, rows_missing, rows_before - rows_missing - rows_after AS rows_outlying,
               rows_after
        FROM (
            SELECT dataset_id, count(*) AS rows_before,
                   count(*) FILTER (NOT ({sql.all_present(VALUE_COLUMNS)})) AS rows_missing,
                   (SELECT count(*) FROM cleaned c WHERE c.dataset_id = r.dataset_id) AS rows_after
            FROM {_ROWS} r GROUP BY dataset_id)""",
)

SAMPLES = f"""
    SELECT row_id, dataset_id
    FROM (SELECT DISTINCT row_id, dataset_id FROM {_ROWS}) LEFT JOIN datasets USING (dataset_id)
    QUALIFY sample_size IS NULL OR {_SAMPLE_RANK} <= sample_size"""

COLUMN_PROFILES = sql.query(
    sql.profiles(_ROWS, FEATURES, "dataset_id"),
    "SELECT g AS dataset_id, * EXCLUDE (g) FROM profiles",
)

FEATURE_EDGES = sql.query(
    _PAIRS,
    sql.feature_graph(
        """pairs LEFT JOIN datasets ON dataset_id = g
           WHERE abs(correlation) >= IF(NOT isnan(correlation_threshold), correlation_threshold, 0.5)"""
    ),
    "SELECT g AS dataset_id, * EXCLUDE (g) FROM edges",
)

GRAPH_FEATURES = sql.query(
    _PAIRS,
    _GRAPHS,
    sql.graph_features(),
    "SELECT g AS dataset_id, * EXCLUDE (g) FROM summaries",
)

FEATURE_IMPORTANCE = sql.query(
    _PAIRS,
    _GRAPHS,
    sql.degrees(),
    sql.pagerank(10),
    """scores AS (
        SELECT g, id, 'pagerank' AS method, pagerank AS score FROM ranks
        UNION ALL SELECT g, id, 'degree', degree FROM degrees)""",
    """SELECT g AS dataset_id, id AS feature, method, score / max(score) OVER (PARTITION BY g) AS importance
       FROM scores LEFT JOIN datasets d ON d.dataset_id = g WHERE method = coalesce(importance_method, 'pagerank')""",
)

INSTANCE_GRAPH_METRICS = sql.query(
    f"drawn AS (FROM (SELECT DISTINCT * FROM {_FINITE_ROWS}) QUALIFY {_SAMPLE_RANK} <= 100)",
    sql.instance_graph("drawn", g="dataset_id"),
    f"""SELECT *, {sql.DENSITY} AS density, {sql.AVG_DEGREE} AS avg_degree
        FROM (
            SELECT g AS dataset_id, count(*) AS num_vertices,
                   (SELECT count(*) FROM edges e WHERE e.g = v.g) AS num_edges
            FROM vertices v GROUP BY g)""",
)

EDGE_STABILITY = sql.query(
    _PAIRS,
    """SELECT feature_a, feature_b, count(*) AS num_datasets, count(*) FILTER (abs(correlation) >= 0.5) AS num_linked,
              num_linked / num_datasets AS linked_share, avg(correlation) AS avg_correlation
       FROM pairs GROUP BY feature_a, feature_b""",
)
