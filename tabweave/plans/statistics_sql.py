"""DuckDB reference queries for the statistics jobs."""

from tabweave.plans import inputs_sql as sql
from tabweave.sources.tables import FEATURES, VALUE_COLUMNS

_ZERO_FILLED_OBSERVATIONS = f"(SELECT {', '.join(f'coalesce({name}, 0) AS {name}' for name in FEATURES)} FROM observations)"

MUTUAL_INFORMATION_CTES = f"""
    binned AS MATERIALIZED (
        SELECT row_no, place, feature,
               IF(min(x) OVER w < max(x) OVER w,
                  least(9, floor(10 * (x - min(x) OVER w) / (max(x) OVER w - min(x) OVER w))), 0) AS bin
        FROM {sql.unpivot("cleaned", FEATURES)} WINDOW w AS (PARTITION BY feature)),
    singles AS (SELECT feature, bin, count(*) / (SELECT count(*) FROM cleaned) AS p FROM binned GROUP BY feature, bin),
    joints AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b, a.bin AS bin_a, b.bin AS bin_b,
               count(*) / (SELECT count(*) FROM cleaned) AS p
        FROM binned a JOIN binned b ON a.row_no = b.row_no AND a.place < b.place GROUP BY 1, 2, 3, 4),
    information AS (
        SELECT feature_a, feature_b, sum(j.p * ln(j.p / (a.p * b.p))) AS mutual_info
        FROM joints j JOIN singles a ON a.feature = feature_a AND a.bin = bin_a
        JOIN singles b ON b.feature = feature_b AND b.bin = bin_b GROUP BY feature_a, feature_b)"""

COLUMN_SUMMARIES = f"""
    SELECT feature, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
    FROM {sql.unpivot(sql.pad_if_empty("observations"), VALUE_COLUMNS)} GROUP BY feature"""

COLUMN_PROFILES = sql.query(
    sql.profiles("inspections", sql.INSPECTION_FEATURES),
    "SELECT * EXCLUDE (g, count) FROM profiles",
)

RAW_CORRELATIONS = sql.query(
    sql.correlations(
        f"(FROM {_ZERO_FILLED_OBSERVATIONS} WHERE {sql.all_finite(FEATURES)})"
    ),
    "SELECT feature_a, feature_b, correlation FROM pairs",
)

STRONG_CORRELATIONS = sql.query(
    sql.CLEANED_OBSERVATIONS,
    sql.correlations("cleaned"),
    "SELECT feature_a, feature_b, correlation FROM pairs WHERE abs(correlation) >= 0.5",
)

CORRELATION_SUMMARY = f"""
    SELECT coalesce(avg(r), 0) AS avg_correlation, coalesce(max(r), 0) AS max_correlation,
           coalesce(min(r), 0) AS min_correlation, coalesce(stddev_pop(r), 0) AS std_correlation,
           count(*) FILTER (r > 0.7) AS num_strong_correlations,
           count(*) FILTER (r > 0.3 AND r <= 0.7) AS num_moderate_correlations, count(*) / 120 AS correlation_density
    FROM (SELECT abs(correlation) AS r FROM ({STRONG_CORRELATIONS}))"""

STRONG_CHANNEL_CORRELATIONS = sql.query(
    sql.correlations("wide_readings", sql.CHANNELS),
    "SELECT * EXCLUDE (g) FROM pairs WHERE abs(correlation) >= 0.5",
)

ALL_CHANNEL_CORRELATIONS = sql.query(
    sql.correlations(sql.FINITE_READINGS, sql.CHANNELS),
    "SELECT feature_a, feature_b, correlation FROM pairs",
)

MUTUAL_INFORMATION_EDGES = sql.query(
    sql.CLEANED_OBSERVATIONS,
    MUTUAL_INFORMATION_CTES,
    "FROM information WHERE mutual_info >= 0.3",
)
