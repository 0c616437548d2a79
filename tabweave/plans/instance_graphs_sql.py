"""DuckDB reference queries for the instance graph jobs."""

from tabweave.plans import inputs_sql as sql
from tabweave.sources.tables import FEATURES

NAMED_EDGE_COLUMNS = "'instance_' || src AS src, 'instance_' || dst AS dst, 'similarity' AS relationship, weight, distance"

_CLEANED_GRAPH = f"{sql.CLEANED_OBSERVATIONS}, {sql.instance_graph('cleaned')}"
_RAW_GRAPH = sql.instance_graph("observations")
_WIDE_GRAPH = sql.instance_graph("observations", radius=1.5)
_MERGED_GRAPH = f"""
    merged AS (FROM observations ANTI JOIN new_observations USING (row_id) UNION ALL BY NAME FROM new_observations),
    {sql.instance_graph("merged")}"""
_INSPECTION_SUM = " + ".join(f"{name}::DOUBLE" for name in sql.INSPECTION_FEATURES)

INSTANCE_VERTICES = f"""
    SELECT DISTINCT 'instance_' || row_id AS id, 'data_instance' AS type, target AS target_value,
           {" + ".join(FEATURES)} AS feature_sum
    FROM {sql.FINITE_OBSERVATIONS}"""

SAMPLED_EDGES = sql.query(
    sql.CLEANED_INSPECTIONS,
    f"drawn AS (SELECT *, {_INSPECTION_SUM} AS total FROM cleaned ORDER BY md5('42:' || inspection_id) LIMIT 100)",
    sql.instance_graph("drawn", sql.INSPECTION_FEATURES, "inspection_id"),
    f"""SELECT {NAMED_EDGE_COLUMNS}, a.total AS src_feature_sum, b.total AS dst_feature_sum
        FROM edges JOIN vertices a ON a.id = src JOIN vertices b ON b.id = dst""",
)

SIMILARITY_EDGES = sql.query(_CLEANED_GRAPH, f"SELECT {NAMED_EDGE_COLUMNS} FROM edges")

WIDE_SIMILARITY_EDGES = sql.query(
    _WIDE_GRAPH,
    f"SELECT * EXCLUDE (relationship) FROM (SELECT {NAMED_EDGE_COLUMNS} FROM edges)",
)

NODE_FEATURES = sql.query(
    _CLEANED_GRAPH,
    sql.degrees(),
    sql.pagerank(10),
    f"SELECT * REPLACE ('instance_' || id AS id) FROM ({sql.NODE_FEATURES})",
)

GRAPH_FEATURES = sql.query(
    _CLEANED_GRAPH, sql.graph_features(), sql.SINGLE_GRAPH_SUMMARY
)

THRESHOLD_SWEEP = sql.query(
    _WIDE_GRAPH,
    "levels AS (SELECT unnest([0.4, 0.5, 0.6, 0.8])::DOUBLE AS g)",
    sql.degrees("(SELECT l.g, src, dst FROM edges JOIN levels l ON weight > l.g)"),
    f"""SELECT g AS min_similarity, num_vertices, num_edges, num_vertices - linked AS num_isolated, max_degree,
               {sql.AVG_DEGREE} AS avg_degree
        FROM (
            SELECT g, (SELECT count(*) FROM vertices) AS num_vertices, count(id) AS linked,
                   coalesce(sum(in_degree), 0)::BIGINT AS num_edges, coalesce(max(degree), 0) AS max_degree
            FROM levels LEFT JOIN degrees USING (g) GROUP BY g)""",
)

CLUSTERS = sql.query(
    _RAW_GRAPH,
    sql.degrees(),
    sql.NEIGHBOURS,
    sql.COMPONENTS,
    """SELECT component, count(*) AS num_vertices, coalesce(sum(out_degree), 0)::BIGINT AS num_edges,
              count(*) FILTER (isfinite(target)) AS num_labelled, avg(target) FILTER (isfinite(target)) AS target_mean
       FROM vertices JOIN components USING (g, id) LEFT JOIN degrees USING (g, id) GROUP BY component""",
)

ROW_MATRIX = sql.query(
    _RAW_GRAPH,
    sql.degrees(),
    sql.pagerank(20),
    sql.NEIGHBOURS,
    sql.TRIANGLES,
    f"""SELECT row_id, {", ".join(FEATURES)}, target,
               coalesce(degree, 0) AS degree, coalesce(in_degree, 0) AS in_degree,
               coalesce(out_degree, 0) AS out_degree, pagerank, clustering_coefficient
        FROM vertices JOIN ranks USING (g, id) JOIN triangles USING (g, id) LEFT JOIN degrees USING (g, id)""",
)

NEAREST_KNOWN_ROWS = sql.query(
    f"known AS MATERIALIZED (SELECT DISTINCT 0 AS g, row_id AS id, * FROM {sql.FINITE_OBSERVATIONS})",
    f"""arrived AS MATERIALIZED (
        SELECT DISTINCT 0 AS g, row_id AS id, * FROM new_observations WHERE {sql.all_finite(FEATURES)})""",
    f"links AS ({sql.close_pairs('arrived', 'known', 'true')})",
    """SELECT row_id, count(dst) AS degree, first(dst ORDER BY round(distance, 9), dst) AS nearest_row_id,
              first(weight ORDER BY round(distance, 9), dst) AS weight
       FROM arrived LEFT JOIN links ON src = row_id GROUP BY row_id""",
)

NEAREST_NEIGHBOUR_EDGES = sql.query(
    sql.CLEANED_INSPECTIONS,
    "vertices AS MATERIALIZED (SELECT 0 AS g, inspection_id AS id, * FROM cleaned)",
    f"links AS ({sql.close_pairs('vertices', 'vertices', 'a.id <> b.id', sql.INSPECTION_FEATURES)})",
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY src ORDER BY round(distance, 9), dst) AS place FROM links)",
    f"SELECT {NAMED_EDGE_COLUMNS}, place::INT AS rank FROM ranked WHERE place <= 10",
)

MERGED_EDGES = sql.query(
    _MERGED_GRAPH,
    """SELECT 'instance_' || e.src AS src, 'instance_' || e.dst AS dst, weight, distance,
              e.src IN (SELECT row_id FROM new_observations) OR e.dst IN (SELECT row_id FROM new_observations) AS is_new
       FROM edges e""",
)

MERGED_VERTEX_MEASURES = sql.query(
    _MERGED_GRAPH,
    sql.degrees(),
    sql.pagerank(20),
    sql.NEIGHBOURS,
    sql.COMPONENTS,
    sql.TRIANGLES,
    """SELECT row_id, row_id IN (SELECT row_id FROM new_observations) AS is_new, coalesce(in_degree, 0) AS in_degree,
              coalesce(out_degree, 0) AS out_degree, pagerank, component, triangle_count
       FROM vertices JOIN ranks USING (g, id) JOIN components USING (g, id) JOIN triangles USING (g, id)
       LEFT JOIN degrees USING (g, id)""",
)

DENSE_CLUSTERS = sql.query(
    sql.CLEANED_INSPECTIONS,
    sql.instance_graph("cleaned", sql.INSPECTION_FEATURES, "inspection_id"),
    sql.degrees(),
    sql.NEIGHBOURS,
    sql.COMPONENTS,
    """SELECT id AS inspection_id, component, count(*) OVER (PARTITION BY component) AS cluster_size,
              coalesce(degree, 0) AS degree
       FROM components LEFT JOIN degrees USING (g, id)""",
)
