"""DuckDB reference SQL for the `migration` queries."""

from tripflow.queries.shared_sql import (
    USER_HISTORY_WINDOW,
    IS_COMPLETE,
    MIGRATION_CTES,
    OVERLAP_CONDITION,
    TRIP_COLUMNS_SQL,
    seconds_between_sql,
)

MIGRATE_TRIPS = f"WITH {MIGRATION_CTES} SELECT {TRIP_COLUMNS_SQL} FROM merged"

MIGRATE = MIGRATE_TRIPS

MIGRATE_INTO_LIVE_TABLE = f"""WITH {MIGRATION_CTES}
SELECT {TRIP_COLUMNS_SQL}, false AS appended FROM stored_trips
UNION ALL SELECT {TRIP_COLUMNS_SQL}, true FROM merged a ANTI JOIN stored_trips b ON {OVERLAP_CONDITION}"""

DERIVE_END_TIME = f"WITH {MIGRATION_CTES} SELECT {TRIP_COLUMNS_SQL} FROM deduped"

LABEL_CHAINS = f"""WITH {MIGRATION_CTES}
SELECT user_id, start_ts, end_ts, chain_no,
       row_number() OVER chain AS place, min(start_ts) OVER chain AS chain_start
FROM chained WINDOW chain AS (PARTITION BY user_id, chain_no ORDER BY start_ts)"""

COLLAPSE_CHAINS = (
    f"WITH {MIGRATION_CTES} SELECT {TRIP_COLUMNS_SQL}, n_trips FROM merged"
)

UNION_OVERLAPPING_TRIPS = f"""WITH {MIGRATION_CTES},
reached AS (
    SELECT *, max(end_ts) OVER (PARTITION BY user_id ORDER BY start_ts
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM deduped),
grouped AS (
    SELECT *, count(*) FILTER (start_ts > reach) OVER {USER_HISTORY_WINDOW} AS group_no FROM reached)
SELECT first(period_code ORDER BY g.start_ts) AS period_code, user_id, min(g.start_ts) AS start_ts,
       first(origin_station ORDER BY g.start_ts) AS origin_station,
       last(dest_station ORDER BY g.end_ts, g.start_ts) AS dest_station,
       max(g.end_ts) AS end_ts, count(*) AS n_trips
FROM grouped g GROUP BY user_id, group_no"""

SHORTENED_CHAINS = f"""WITH {MIGRATION_CTES}
SELECT user_id, start_ts, end_ts, furthest_end, n_trips,
       {seconds_between_sql("end_ts", "furthest_end")} AS lost_s,
       coalesce(lead(start_ts) OVER {USER_HISTORY_WINDOW} <= furthest_end, false) AS was_split
FROM merged QUALIFY furthest_end > end_ts"""

USER_PEAK_OVERLAP = f"""WITH {MIGRATION_CTES},
begun AS (SELECT user_id, start_ts, count(*) OVER {USER_HISTORY_WINDOW} AS n_begun FROM deduped),
ended AS (
    SELECT user_id, end_ts, count(*) OVER (PARTITION BY user_id ORDER BY end_ts) AS n_ended
    FROM deduped),
levels AS (
    SELECT b.user_id, start_ts, n_begun - coalesce(n_ended, 0) AS n_out
    FROM begun b ASOF LEFT JOIN ended e ON b.user_id = e.user_id AND start_ts > end_ts)
SELECT user_id, count(*) AS n_trips, max(n_out) AS peak_trips,
       first(start_ts ORDER BY n_out DESC, start_ts) AS peak_at
FROM levels GROUP BY user_id HAVING peak_trips > 1"""

MIGRATION_FUNNEL = f"""WITH {MIGRATION_CTES},
stages(stage_no, stage, n_rows) AS (
    SELECT 1, 'raw', count(*) FROM raw_trips
    UNION ALL SELECT 2, 'complete', count(*) FROM raw_trips WHERE {IS_COMPLETE}
    UNION ALL SELECT 3, 'unsigned', count(*) FROM raw_trips
              WHERE {IS_COMPLETE} AND NOT contains(duration, '-')
    UNION ALL SELECT 4, 'well_shaped', count(*) FROM judged WHERE faulty OR reason IS NULL
    UNION ALL SELECT 5, 'clean', count(*) FROM rides
    UNION ALL SELECT 6, 'deduped', count(*) FROM deduped
    UNION ALL SELECT 7, 'merged', count(*) FROM merged)
SELECT *, coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_removed FROM stages"""

USAGE_TOTALS = f"""WITH {MIGRATION_CTES}
SELECT coalesce(month, 'all') AS start_month,
       count(duration_s) AS n_clean, coalesce(sum(duration_s), 0)::BIGINT AS clean_s,
       count(length_s) AS n_trips, coalesce(sum(length_s), 0)::BIGINT AS ride_s,
       count(DISTINCT user_id) AS n_users
FROM (SELECT strftime(start_ts, '%Y-%m') AS month, duration_s FROM rides
      UNION ALL BY NAME
      SELECT strftime(start_ts, '%Y-%m') AS month, user_id,
             {seconds_between_sql("start_ts", "end_ts")} AS length_s
      FROM merged)
GROUP BY ROLLUP (month)"""

RECONCILE_WITH_STORED = f"""WITH {MIGRATION_CTES}
SELECT user_id, start_ts,
       CASE WHEN s.end_ts IS NULL THEN 'only_export' WHEN e.end_ts IS NULL THEN 'only_stored'
            ELSE 'differs' END AS finding,
       if(finding = 'differs', concat_ws(',',
           if(e.period_code IS DISTINCT FROM s.period_code, 'period_code', NULL),
           if(e.origin_station <> s.origin_station, 'origin_station', NULL),
           if(e.dest_station <> s.dest_station, 'dest_station', NULL),
           if(e.end_ts <> s.end_ts, 'end_ts', NULL)), NULL) AS changed,
       e.end_ts AS export_end, s.end_ts AS stored_end
FROM merged e FULL JOIN stored_trips s USING (user_id, start_ts)
WHERE changed IS DISTINCT FROM ''"""
