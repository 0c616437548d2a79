"""DuckDB reference queries for the stored-graph jobs."""

from tabweave.plans import inputs_sql as sql

_ENDPOINTS_EXIST = (
    "src IN (SELECT id FROM vertices) AND dst IN (SELECT id FROM vertices)"
)
_GRAPH_EDGES_SQL = "(SELECT 0 AS g, * EXCLUDE (loaded_at) FROM graph_edges)"


def _graph_ctes(vertex_clause: str = "", edge_condition: str = "true") -> str:
    return f"""
        vertices AS (SELECT 0 AS g, * FROM graph_vertices {vertex_clause}),
        edges AS MATERIALIZED (FROM {_GRAPH_EDGES_SQL} WHERE {_ENDPOINTS_EXIST} AND {edge_condition})"""


DEGREES = sql.query(sql.degrees(_GRAPH_EDGES_SQL), "SELECT * EXCLUDE (g) FROM degrees")

IN_DEGREES = "SELECT dst AS id, count(*) AS in_degree FROM graph_edges GROUP BY dst"

OUT_DEGREES = "SELECT src AS id, count(*) AS out_degree FROM graph_edges GROUP BY src"

PAGERANK = sql.query(_graph_ctes(), sql.pagerank(20), "SELECT id, pagerank FROM ranks")

WEIGHTED_PAGERANK = sql.query(
    _graph_ctes(edge_condition="isfinite(weight) AND weight > 0"),
    sql.pagerank(20, "weight"),
    "SELECT id, pagerank FROM ranks",
)

TRANSITIONS = sql.query(
    _graph_ctes(),
    "SELECT * EXCLUDE (g), 1 / count(*) OVER (PARTITION BY src) AS transition FROM edges",
)

COMPONENTS = sql.query(
    _graph_ctes(),
    sql.NEIGHBOURS,
    sql.COMPONENTS,
    "SELECT id, component FROM components",
)

TRIANGLE_COUNTS = sql.query(
    _graph_ctes(),
    sql.NEIGHBOURS,
    sql.TRIANGLES,
    "SELECT id, triangle_count FROM triangles",
)

COMPONENT_COUNT = (
    f"SELECT count(DISTINCT component) AS num_components FROM ({COMPONENTS})"
)

TRIANGLE_TOTAL = f"SELECT (coalesce(sum(triangle_count), 0) // 3)::BIGINT AS num_triangles FROM ({TRIANGLE_COUNTS})"

LOCAL_CLUSTERING = sql.query(
    _graph_ctes(),
    sql.NEIGHBOURS,
    sql.TRIANGLES,
    "SELECT id, num_neighbours, clustering_coefficient FROM triangles",
)

GRAPH_METRICS = f"""
    SELECT *, {sql.DENSITY} AS density, {sql.AVG_DEGREE} AS avg_degree
    FROM (SELECT count(*) AS num_vertices, (SELECT count(*) FROM graph_edges) AS num_edges FROM graph_vertices)"""

GRAPH_FEATURES = sql.query(
    _graph_ctes(), sql.graph_features(_GRAPH_EDGES_SQL), sql.SINGLE_GRAPH_SUMMARY
)

COMPONENT_METRICS = sql.query(
    _graph_ctes(),
    sql.degrees(),
    sql.NEIGHBOURS,
    sql.COMPONENTS,
    sql.TRIANGLES,
    f"""SELECT component, num_vertices, num_edges, {sql.DENSITY} AS density, {sql.AVG_DEGREE} AS avg_degree,
               num_triangles
        FROM (
            SELECT component, count(*) AS num_vertices, coalesce(sum(out_degree), 0)::BIGINT AS num_edges,
                   (sum(triangle_count) // 3)::BIGINT AS num_triangles
            FROM components JOIN triangles USING (g, id) LEFT JOIN degrees USING (g, id) GROUP BY component)""",
)

NODE_FEATURES = sql.query(
    _graph_ctes(), sql.degrees(_GRAPH_EDGES_SQL), sql.pagerank(10), sql.NODE_FEATURES
)

IMPORTANCE_BY_PAGERANK = sql.query(
    _graph_ctes(),
    sql.pagerank(10),
    """SELECT id, pagerank / max(pagerank) OVER () AS importance,
              row_number() OVER (ORDER BY round(pagerank, 6) DESC, id) AS position
       FROM ranks""",
)

IMPORTANCE_BY_DEGREE = f"""
    SELECT id, degree / max(degree) OVER () AS importance, row_number() OVER (ORDER BY degree DESC, id) AS position
    FROM ({DEGREES})"""

SUBGRAPH_EDGES = sql.query(
    _graph_ctes("WHERE type = 'feature'"), "SELECT * EXCLUDE (g) FROM edges"
)

SIMPLE_EDGES = sql.query(
    _graph_ctes(),
    """SELECT least(e.src, e.dst) AS src, greatest(e.src, e.dst) AS dst, count(*) AS edge_rows
       FROM edges e WHERE e.src <> e.dst GROUP BY 1, 2""",
)

EXPORT = sql.query(
    _graph_ctes("ORDER BY id LIMIT 100"),
    """SELECT 'vertex' AS kind, * EXCLUDE (g) FROM vertices
       UNION ALL BY NAME SELECT 'edge' AS kind, * EXCLUDE (g) FROM edges""",
)

RANKED_GRAPH = f"""
    SELECT 'vertex' AS kind, * FROM graph_vertices JOIN ({PAGERANK}) USING (id)
    UNION ALL BY NAME SELECT 'edge' AS kind, * FROM ({TRANSITIONS})"""

SELECTED_FEATURES = f"""
    SELECT id, coalesce(degree, 0) AS degree, coalesce(in_degree, 0) AS in_degree,
           coalesce(out_degree, 0) AS out_degree, pagerank, clustering_coefficient,
           ({COMPONENT_COUNT}) AS num_components, ({TRIANGLE_TOTAL}) AS num_triangles,
           (SELECT density FROM ({GRAPH_METRICS})) AS density
    FROM ({PAGERANK}) JOIN ({LOCAL_CLUSTERING}) USING (id) LEFT JOIN ({DEGREES}) USING (id)"""

UNWEIGHTED_VISUALIZATION = f"""
    WITH shown AS (SELECT id FROM graph_vertices ORDER BY id LIMIT 1000)
    SELECT 'vertex' AS kind, id AS src, id AS dst, coalesce(degree, 0) AS node_size, NULL::DOUBLE AS edge_width
    FROM shown LEFT JOIN ({DEGREES}) USING (id)
    UNION ALL SELECT 'edge', src, dst, NULL, 1 FROM graph_edges WHERE src IN (FROM shown) AND dst IN (FROM shown)"""
