"""DuckDB reference SQL for the `live_table` queries."""

from tripflow.queries import stations_sql
from tripflow.queries.shared_sql import (
    USER_HISTORY_WINDOW,
    MIGRATION_CTES,
    OVERLAP_CONDITION,
    RIDE_COLUMNS_SQL,
    TRIP_COLUMNS_SQL,
    build_chain_ctes,
    seconds_between_sql,
)

_CORRECTIONS_CTE = """corrections AS (
    FROM trip_updates WHERE NOT cancelled AND dest_station IS NOT NULL AND end_ts >= start_ts)"""

TABLE_SCAN = f"SELECT {TRIP_COLUMNS_SQL} FROM stored_trips"

TABLE_CREATE = TABLE_SCAN

LOOKUP_BY_KEY = """
SELECT lookup_id, s.* FROM trip_lookups l
JOIN stored_trips s ON l.user_id = s.user_id AND (at_ts IS NULL OR at_ts = start_ts)"""

TRIP_AT_INSTANT = """
SELECT lookup_id, l.user_id,
       EXISTS (FROM stored_trips t
               WHERE t.user_id = l.user_id AND at_ts BETWEEN t.start_ts AND t.end_ts) AS riding,
       start_ts AS last_start, end_ts AS last_end, dest_station AS last_dest
FROM trip_lookups l ASOF LEFT JOIN stored_trips s ON l.user_id = s.user_id AND at_ts >= start_ts
WHERE l.user_id IS NOT NULL AND at_ts IS NOT NULL"""

AUDIT_STORED_OVERLAPS = f"""
SELECT a.user_id, a.start_ts AS first_start, a.end_ts AS first_end,
       b.start_ts AS second_start, b.end_ts AS second_end,
       {seconds_between_sql("b.start_ts", "least(a.end_ts, b.end_ts)")} AS shared_s,
       b.end_ts <= a.end_ts AS nested
FROM stored_trips a JOIN stored_trips b ON {OVERLAP_CONDITION} AND a.start_ts < b.start_ts"""

MERGE_OVERLAPPING_TRIPS = f"WITH {build_chain_ctes('stored_trips')} SELECT {TRIP_COLUMNS_SQL}, n_trips FROM merged"

APPLY_TRIP_UPDATES = f"""WITH {_CORRECTIONS_CTE},
latest AS (SELECT DISTINCT ON (user_id, start_ts) * FROM corrections ORDER BY update_id DESC)
SELECT period_code, user_id, start_ts, origin_station,
       coalesce(u.dest_station, s.dest_station) AS dest_station,
       coalesce(u.end_ts, s.end_ts) AS end_ts, update_id AS last_update_id
FROM stored_trips s
ANTI JOIN (FROM trip_updates WHERE cancelled) USING (user_id, start_ts)
LEFT JOIN latest u USING (user_id, start_ts)"""

TRIP_VERSIONS = f"""WITH {_CORRECTIONS_CTE},
trips AS (
    SELECT s.*, (SELECT min(update_id) FROM trip_updates u
                 WHERE cancelled AND u.user_id = s.user_id AND u.start_ts = s.start_ts) AS gone
    FROM stored_trips s),
states AS (
    SELECT {TRIP_COLUMNS_SQL}, gone, NULL AS opened_by FROM trips
    UNION ALL
    SELECT period_code, user_id, start_ts, origin_station, u.dest_station, u.end_ts, gone, update_id
    FROM trips JOIN corrections u USING (user_id, start_ts) WHERE gone IS NULL OR update_id < gone),
changes AS (
    FROM states WINDOW trip AS (PARTITION BY user_id, start_ts ORDER BY opened_by NULLS FIRST)
    QUALIFY opened_by IS NULL OR dest_station <> lag(dest_station) OVER trip
         OR end_ts <> lag(end_ts) OVER trip)
SELECT {TRIP_COLUMNS_SQL}, row_number() OVER trip AS version_no, opened_by,
       coalesce(lead(opened_by) OVER trip, gone) AS closed_by,
       coalesce(closed_by = gone, false) AS cancelled
FROM changes WINDOW trip AS (PARTITION BY user_id, start_ts ORDER BY opened_by NULLS FIRST)"""


def _csv_field_sql(value: str) -> str:
    text = f"replace(replace({value}, chr(13), ' '), chr(10), ' ')"
    quoted = f"""'"' || replace({text}, '"', '""') || '"'"""
    return f"""coalesce(if(regexp_matches({text}, '^$|[;"]'), {quoted}, {text}), '')"""


PUBLISH_MONTHLY_FILES = f"""WITH names AS ({stations_sql.STATION_NAMES})
SELECT strftime(start_ts, '%Y-%m') AS start_month,
       concat_ws(';', {_csv_field_sql("period_code")}, user_id, strftime(start_ts, '%d/%m/%Y %H:%M:%S'),
                 origin_station, {_csv_field_sql("o.station_name")},
                 dest_station, {_csv_field_sql("d.station_name")},
                 printf('%dH %dMIN %dSEG', s // 3600, s % 3600 // 60, s % 60), '') AS line_text
FROM (SELECT *, {seconds_between_sql("start_ts", "end_ts")} AS s FROM stored_trips)
LEFT JOIN names o ON o.station_id = origin_station
LEFT JOIN names d ON d.station_id = dest_station"""

CHECK_UPDATE_OVERLAPS = f"""WITH {_CORRECTIONS_CTE}
SELECT update_id, u.user_id, u.start_ts, s.end_ts AS old_end, u.end_ts AS new_end,
       count(*) FILTER (other.start_ts <= s.end_ts) AS n_before,
       count(*) FILTER (other.start_ts <= u.end_ts) AS n_after
FROM corrections u
JOIN stored_trips s USING (user_id, start_ts)
JOIN stored_trips other ON other.user_id = u.user_id AND other.start_ts <> u.start_ts
                       AND other.end_ts >= u.start_ts
GROUP BY ALL HAVING n_after > n_before"""

SORT_BY_START = f"""
SELECT row_number() OVER (ORDER BY start_ts, user_id) AS place,
       row_number() OVER {USER_HISTORY_WINDOW} AS user_place, {TRIP_COLUMNS_SQL}
FROM stored_trips"""

SORT_BY_DURATION = f"""WITH {MIGRATION_CTES}
SELECT row_number() OVER (ORDER BY duration_s, user_id, start_ts) AS place, {RIDE_COLUMNS_SQL}
FROM deduped WHERE n_rows = 1"""
