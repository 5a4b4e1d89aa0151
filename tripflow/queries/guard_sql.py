"""DuckDB reference SQL for the `guard` queries that do not depend on earlier insert outcomes."""

from tripflow.queries.shared_sql import (
    OVERLAP_CONDITION,
    TRIP_COLUMNS_SQL,
    IS_VALID_TRIP,
    VALID_INSERTS_CTE,
    build_migration_ctes,
    seconds_between_sql,
)

_SHARED_S = seconds_between_sql(
    "greatest(a.start_ts, b.start_ts)", "least(a.end_ts, b.end_ts)"
)

INTERVAL_OVERLAP_JOIN = f"""WITH {VALID_INSERTS_CTE}
SELECT arrival, a.user_id, b.start_ts AS stored_start, b.end_ts AS stored_end,
       {_SHARED_S} AS shared_s,
       CASE WHEN (a.start_ts, a.end_ts) = (b.start_ts, b.end_ts) THEN 'equal'
            WHEN a.end_ts = b.start_ts OR b.end_ts = a.start_ts THEN 'touches'
            WHEN b.start_ts <= a.start_ts AND a.end_ts <= b.end_ts THEN 'inside'
            WHEN a.start_ts <= b.start_ts AND b.end_ts <= a.end_ts THEN 'covers'
            ELSE 'crosses' END AS relation
FROM valid_inserts a JOIN stored_trips b ON {OVERLAP_CONDITION}"""

ANTI_JOIN_OVERLAPS = f"""WITH {VALID_INSERTS_CTE}
SELECT arrival, {TRIP_COLUMNS_SQL} FROM valid_inserts a ANTI JOIN stored_trips b ON {OVERLAP_CONDITION}"""

OVERLAP_COUNTS = f"""WITH {VALID_INSERTS_CTE}
SELECT arrival, a.user_id, count(b.user_id) AS n_overlaps
FROM valid_inserts a LEFT JOIN stored_trips b ON {OVERLAP_CONDITION} GROUP BY ALL"""

BLOCKING_TRIPS = f"""WITH {VALID_INSERTS_CTE}
SELECT b.user_id, b.start_ts, b.end_ts, count(*) AS n_blocked
FROM valid_inserts a JOIN stored_trips b ON {OVERLAP_CONDITION} GROUP BY ALL"""

UNCOVERED_INSERT_SPANS = f"""WITH {VALID_INSERTS_CTE},
pairs AS (
    SELECT a.*, b.start_ts AS cover_start, b.end_ts AS cover_end
    FROM valid_inserts a JOIN stored_trips b ON {OVERLAP_CONDITION}),
covers AS (FROM pairs WHERE cover_start < cover_end),
openings AS (
    SELECT arrival, user_id, end_ts, start_ts AS span_start FROM pairs
    UNION SELECT arrival, user_id, end_ts, cover_end FROM covers)
SELECT arrival, row_number() OVER (PARTITION BY arrival ORDER BY span_start) AS span_no,
       user_id, span_start,
       coalesce((SELECT min(cover_start) FROM covers c
                 WHERE c.arrival = o.arrival AND cover_start > span_start), end_ts) AS span_end
FROM openings o
WHERE span_start < end_ts AND NOT EXISTS (
    FROM covers c
    WHERE c.arrival = o.arrival AND cover_start <= span_start AND span_start < cover_end)"""

CHECK_INSERT_BATCHES = f"""WITH {VALID_INSERTS_CTE}
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (NOT is_valid) AS n_invalid,
       count(*) FILTER (is_valid AND hits_stored) AS n_hit_stored,
       count(*) FILTER (is_valid AND hits_batch) AS n_hit_batch,
       n_invalid + n_hit_stored + n_hit_batch = 0 AS passes
FROM (SELECT batch_id, {IS_VALID_TRIP} AS is_valid,
             EXISTS (FROM stored_trips b WHERE {OVERLAP_CONDITION}) AS hits_stored,
             EXISTS (FROM valid_inserts b WHERE {OVERLAP_CONDITION}
                     AND a.batch_id = b.batch_id AND a.arrival <> b.arrival) AS hits_batch
      FROM trip_inserts a)
GROUP BY batch_id"""

KEYED_APPEND = f"""WITH {VALID_INSERTS_CTE}
SELECT DISTINCT ON (user_id, start_ts) {TRIP_COLUMNS_SQL}, arrival
FROM (FROM stored_trips UNION ALL BY NAME FROM valid_inserts)
ORDER BY arrival NULLS FIRST"""

MERGE_LATE_TRIPS = f"""WITH {VALID_INSERTS_CTE},
pooled AS (
    SELECT {TRIP_COLUMNS_SQL} FROM stored_trips SEMI JOIN valid_inserts USING (user_id)
    UNION ALL SELECT {TRIP_COLUMNS_SQL} FROM valid_inserts),
{build_migration_ctes("pooled")}
SELECT {TRIP_COLUMNS_SQL} FROM merged
UNION ALL SELECT {TRIP_COLUMNS_SQL} FROM stored_trips ANTI JOIN valid_inserts USING (user_id)"""

INSERT_OR_RAISE = f"""WITH {VALID_INSERTS_CTE},
judged AS (
    SELECT arrival, NOT {IS_VALID_TRIP} AS invalid,
           invalid OR EXISTS (FROM stored_trips b WHERE {OVERLAP_CONDITION})
           OR EXISTS (FROM valid_inserts b WHERE {OVERLAP_CONDITION} AND b.arrival < a.arrival) AS offends
    FROM trip_inserts a),
totals AS (
    SELECT count(*) AS n_offered, count(*) FILTER (invalid) AS n_invalid,
           count(*) FILTER (offends) AS n_offending,
           min(arrival) FILTER (offends) AS first_offender,
           (SELECT count(*) FROM stored_trips) AS n_stored
    FROM judged)
SELECT 1 AS attempt, n_offered, n_invalid, n_offending - n_invalid AS n_overlapping, first_offender,
       n_offending > 0 AS raised, n_stored + if(raised, 0, n_offered) AS n_table
FROM totals
UNION ALL
SELECT 2, n_offered - n_offending, 0, 0, NULL, false, n_stored + n_offered - n_offending
FROM totals WHERE n_offending > 0"""
