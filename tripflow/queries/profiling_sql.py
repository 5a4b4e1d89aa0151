"""DuckDB reference SQL for the `profiling` queries that have exact results."""

from tripflow.queries.shared_sql import (
    CLEANING_CTES,
    DATA_LINES_CTE,
    SPLIT_LINES_CTES,
    build_cleaning_ctes,
    normalize_duration_units_sql,
)
from tripflow.schemas import RAW_COLUMNS

_UNPARSEABLE_COUNT_EXPRS = {
    "user_id": "count(user_id) - count(rider)",
    "start_ts": "count(start_ts) - count(began)",
    "origin_station": "count(origin_station) - count(origin)",
    "dest_station": "count(dest_station) - count(dest)",
    "duration": "count(duration) - count(duration_s)",
}

RAW_FIELD_PROFILE = f"WITH {CLEANING_CTES} " + " UNION ALL ".join(
    f"""SELECT '{field}' AS field, count(*) - count({field}) AS n_null,
               count(*) FILTER (regexp_full_match({field}, ' *')) AS n_blank,
               count(DISTINCT {field}) AS n_distinct, max(length({field})) AS max_length,
               {_UNPARSEABLE_COUNT_EXPRS.get(field, "NULL::BIGINT")} AS n_unreadable
        FROM converted""" for field in RAW_COLUMNS
)

DURATION_SHAPES = f"""
SELECT shape, count(*) AS n_rows, min(duration) AS example,
       regexp_full_match(shape, '9?h 9?m 9?s') AS passes_filter
FROM (SELECT duration, regexp_replace({normalize_duration_units_sql("duration")}, '[0-9]+', '9', 'g') AS shape
      FROM raw_trips WHERE duration IS NOT NULL)
GROUP BY shape"""

PERIOD_MISMATCHES = f"""WITH {CLEANING_CTES}
SELECT date_trunc('month', start_ts)::DATE AS start_month, period_code,
       CASE WHEN period_code IS NULL THEN 'missing'
            WHEN regexp_full_match(period_code, '[0-9]{{6}}')
                 AND period_code[5:6] BETWEEN '01' AND '12' THEN 'other_month'
            ELSE 'not_a_month' END AS kind,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM rides WHERE period_code IS DISTINCT FROM strftime(start_ts, '%Y%m')
GROUP BY ALL"""

EXPORT_FILE_REPORT = f"""WITH {SPLIT_LINES_CTES}, {build_cleaning_ctes("split_lines")}
SELECT file_id, count(line_no) AS n_lines,
       count(*) FILTER (malformed) AS n_malformed,
       count(*) FILTER (NOT malformed AND NOT faulty) AS n_dropped,
       count(*) FILTER (NOT malformed AND faulty) AS n_faulty,
       count(*) FILTER (NOT malformed AND reason IS NULL) AS n_clean,
       min(line_no) FILTER (malformed OR faulty) AS first_bad_line,
       first_bad_line IS NULL AS can_migrate
FROM (SELECT DISTINCT file_id FROM export_lines) LEFT JOIN judged USING (file_id)
GROUP BY file_id"""

RESENT_FILES = f"""WITH {DATA_LINES_CTE},
sourced AS (
    SELECT file_id, source, count(*) AS n, sum(count(*)) OVER (PARTITION BY file_id) AS n_lines
    FROM data_lines JOIN (SELECT line, min(file_id) AS source FROM data_lines GROUP BY line)
         USING (line)
    WHERE line <> '' GROUP BY file_id, source)
SELECT file_id, n_lines::BIGINT AS n_lines, sum(n)::BIGINT AS n_resent,
       first(source ORDER BY n DESC, source) AS main_source
FROM sourced WHERE source < file_id GROUP BY ALL"""

DISTINCT_USERS = f"""WITH {CLEANING_CTES}
SELECT user_id, count(*) AS n_rows, count(DISTINCT start_ts) AS n_starts,
       min(start_ts) AS first_start, max(start_ts) AS last_start
FROM rides GROUP BY user_id"""
