"""DuckDB reference queries that compute the final results of the streaming jobs in a single batch."""

from tabweave.plans import inputs_sql as sql
from tabweave.plans.instance_graphs_sql import NAMED_EDGE_COLUMNS
from tabweave.plans.preparation_sql import OUTLIER_BOUNDS
from tabweave.sources.tables import FEATURES

COLUMN_PROFILES = sql.query(
    sql.profiles("observations", FEATURES), "SELECT * EXCLUDE (g) FROM profiles"
)

DAILY_STATISTICS = f"""
    SELECT g AS observed_on, feature, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev,
           min(x) AS min, max(x) AS max
    FROM {sql.unpivot("(SELECT DISTINCT * FROM observations)", FEATURES, "make_timestamp(epoch_us(observed_at))::DATE")}
    WHERE g IS NOT NULL AND x IS NOT NULL GROUP BY g, feature"""

CORRELATION_EDGES = sql.query(
    sql.correlations(sql.FINITE_OBSERVATIONS),
    sql.feature_graph("pairs WHERE abs(correlation) >= 0.5"),
    "SELECT * EXCLUDE (g) FROM edges",
)

_FIRST_MISSING_CASES = " ".join(
    f"WHEN NOT ({sql.all_present([name])}) THEN '{name}'" for name in FEATURES
)

OUTLIER_SCREENING_RESULTS = sql.query(
    f"bounds AS ({OUTLIER_BOUNDS})",
    f"""outliers AS (
        SELECT g AS row_id, arg_min(feature, place) AS outlying
        FROM {sql.unpivot("new_observations", FEATURES, "row_id")} JOIN bounds USING (feature)
        WHERE x IS NULL OR x NOT BETWEEN lower_bound AND upper_bound GROUP BY g)""",
    f"""SELECT row_id,
               IF(absent IS NOT NULL, 'missing', IF(outlying IS NOT NULL, 'outlier', 'kept')) AS status,
               coalesce(absent, outlying) AS feature
        FROM (SELECT row_id, CASE {_FIRST_MISSING_CASES} END AS absent FROM new_observations)
        LEFT JOIN outliers USING (row_id)""",
)

SIMILARITY_EDGES = sql.query(
    sql.instance_graph("new_observations"), f"SELECT {NAMED_EDGE_COLUMNS} FROM edges"
)
