"""The results of the CSV jobs in DuckDB SQL, over the upload tables."""

from tabweave.plans import inputs_sql as sql
from tabweave.sources.tables import VALUE_COLUMNS

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Inf"

_FIELDS = """
    list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda f: IF(f LIKE '"%', replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"'), f))"""

_DATA_LINES = """
    data_lines AS (
        SELECT file_id, line_no, line_text FROM csv_lines JOIN csv_files USING (file_id)
        WHERE folder = 'input' AND trim(line_text, ' ') <> '' AND NOT (has_header AND line_no = 1))"""

_NUMERIC_COLUMNS = ", ".join(
    f"IF(regexp_full_match(trim(f[{index}], ' '), '{_NUMBER_PATTERN}'), try_cast(f[{index}] AS DOUBLE), NULL) AS {name}"
    for index, name in enumerate(VALUE_COLUMNS, 1)
)

_LOADED = f"""{_DATA_LINES},
    loaded AS MATERIALIZED (SELECT file_id, {_NUMERIC_COLUMNS} FROM (SELECT *, {_FIELDS} AS f FROM data_lines))"""

TYPED_ROWS = sql.query(_LOADED, "FROM loaded")

ROWS_PER_FILE = sql.query(
    _LOADED,
    f"""SELECT file_id, count(*) AS rows_loaded, count(*) FILTER ({sql.all_present(VALUE_COLUMNS)}) AS rows_complete
        FROM loaded GROUP BY file_id""",
)

ROW_IDS = sql.query(
    _DATA_LINES,
    """SELECT *, 'instance_' || row_id AS id
       FROM (SELECT file_id, line_no, row_number() OVER (ORDER BY file_id, line_no) - 1 AS row_id FROM data_lines)""",
)

CLEANING_REPORT = sql.query(
    _LOADED,
    sql.cleaning("loaded"),
    """SELECT 16 AS num_columns, a AS rows_before, a - b AS rows_missing, b - c AS rows_outlying,
              a - c AS rows_removed, c AS rows_after
       FROM (
           SELECT (SELECT count(*) FROM loaded) AS a, (SELECT count(*) FROM step_0) AS b, count(*) AS c
           FROM cleaned)""",
)

FEATURE_IMPORTANCE = sql.query(
    _LOADED,
    sql.cleaning("loaded"),
    sql.correlations("cleaned"),
    sql.feature_graph("pairs WHERE abs(correlation) >= 0.5"),
    sql.pagerank(10),
    """SELECT id AS feature, pagerank / max(pagerank) OVER () AS importance,
              row_number() OVER (ORDER BY round(pagerank, 6) DESC, id) AS position
       FROM ranks""",
)

FILE_SCHEMAS = sql.query(
    f"""lines AS (
        SELECT file_id, has_header, {_FIELDS} AS f, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_first
        FROM csv_lines JOIN csv_files USING (file_id) WHERE trim(line_text, ' ') <> '')""",
    "fields AS (SELECT *, unnest(range(len(f)))::INT AS position, unnest(f) AS field FROM lines)",
    f"""types AS (
        SELECT file_id, position, CASE
            WHEN bool_and(whole AND try_cast(t AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(whole AND try_cast(t AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(whole AND length(ltrim(t, '+-0')) <= 38) THEN 'decimal'
            WHEN bool_and(regexp_full_match(t, '{_NUMBER_PATTERN}')) THEN 'double'
            WHEN bool_and(lower(t) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(is_day) THEN 'date'
            WHEN bool_and(is_day OR length(t) = 19 AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                THEN 'timestamp'
            END AS data_type
        FROM (
            SELECT file_id, position, trim(field, ' ') AS t, regexp_full_match(t, '[+-]?[0-9]+') AS whole,
                   length(t) = 10 AND try_strptime(t, '%Y-%m-%d') IS NOT NULL AS is_day
            FROM fields WHERE NOT (has_header AND is_first))
        WHERE t <> '' GROUP BY file_id, position)""",
    """SELECT file_id, position, IF(has_header, field, '_c' || position) AS column_name,
              coalesce(data_type, 'string') AS data_type
       FROM fields LEFT JOIN types USING (file_id, position) WHERE is_first""",
)
