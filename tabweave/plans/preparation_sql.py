"""DuckDB reference queries for the cleaning and sampling jobs."""

from tabweave.plans import inputs_sql as sql
from tabweave.sources.tables import FEATURES

COMPLETE_INSPECTIONS = f"FROM inspections WHERE {sql.all_present(sql.INSPECTION_FEATURES, sql.INSPECTION_NON_FEATURES)}"

CLEANED_OBSERVATIONS = sql.query(
    sql.CLEANED_OBSERVATIONS, "SELECT * EXCLUDE (observed_at, loaded_at) FROM cleaned"
)

CLEANED_INSPECTIONS = sql.query(sql.CLEANED_INSPECTIONS, "FROM cleaned")

OUTLIER_BOUNDS = sql.query(
    sql.CLEANED_OBSERVATIONS,
    " UNION ALL ".join(
        f"""SELECT '{feature}' AS feature, {step} AS step, rows_in, centre AS mean, spread AS std,
                   centre - 3 * spread AS lower_bound, centre + 3 * spread AS upper_bound,
                   rows_in - (SELECT count(*) FROM step_{step}) AS rows_removed
            FROM (SELECT count(*) AS rows_in FROM step_{step - 1}) LEFT JOIN limits_{step} ON true"""
        for step, feature in enumerate(FEATURES, 1)
    ),
)

JOINT_OUTLIERS = sql.query(
    f"complete AS (FROM wide_readings WHERE {sql.all_present([*sql.CHANNELS, 'target'])})",
    f"readings AS MATERIALIZED (FROM {sql.unpivot('complete', sql.CHANNELS, 'reading_id')})",
    f"limits AS (SELECT feature, {sql.MEAN} AS centre, {sql.STD} AS spread FROM readings GROUP BY feature)",
    """SELECT g AS reading_id,
              count(*) FILTER (x IS NULL OR x NOT BETWEEN centre - 3 * spread AND centre + 3 * spread)::INT
                  AS outlier_channels,
              outlier_channels = 0 AS kept
       FROM readings JOIN limits USING (feature) GROUP BY g, row_no""",
)

SAMPLE = """
    FROM (SELECT DISTINCT * EXCLUDE (dataset_id, observed_at, loaded_at) FROM observations)
    ORDER BY md5('42:' || row_id), row_id LIMIT 100"""
