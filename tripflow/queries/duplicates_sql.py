"""DuckDB reference SQL for the `duplicates` queries."""

from tripflow.queries.shared_sql import (
    CLEANING_CTES,
    USER_HISTORY_WINDOW,
    MIGRATION_CTES,
    RIDE_COLUMNS_SQL,
    TRIP_COLUMNS_SQL,
)

DEDUPE_TRIPS = f"WITH {MIGRATION_CTES} SELECT {RIDE_COLUMNS_SQL} FROM deduped"

DUPLICATE_KEYS = f"""WITH {CLEANING_CTES}
SELECT user_id, start_ts, count(*) AS n_rows,
       count(DISTINCT (period_code, origin_station, dest_station, duration_s)) AS n_variants,
       min(duration_s) AS min_duration_s, max(duration_s) AS max_duration_s
FROM rides GROUP BY ALL HAVING n_rows > 1"""

DUPLICATE_GROUPS = f"""WITH {MIGRATION_CTES}
SELECT {RIDE_COLUMNS_SQL}, place, n_rows, place = 2 AS kept FROM ranked WHERE n_rows > 1"""

NEAR_DUPLICATE_RIDES = f"""WITH {MIGRATION_CTES}
SELECT {TRIP_COLUMNS_SQL}, lag(start_ts) OVER history AS previous_start,
       lag(end_ts) OVER history AS previous_end
FROM deduped WINDOW history AS {USER_HISTORY_WINDOW}
QUALIFY origin_station = lag(origin_station) OVER history
    AND dest_station = lag(dest_station) OVER history
    AND start_ts - previous_start <= INTERVAL 2 MINUTE"""

SINGLETON_KEYS = (
    f"WITH {MIGRATION_CTES} SELECT user_id, start_ts FROM ranked WHERE n_rows = 1"
)

SEMI_JOIN_SINGLETONS = (
    f"WITH {MIGRATION_CTES} SELECT {RIDE_COLUMNS_SQL} FROM ranked WHERE n_rows = 1"
)

JOIN_DUPLICATE_GROUPS = (
    f"WITH {MIGRATION_CTES} SELECT {RIDE_COLUMNS_SQL} FROM ranked WHERE n_rows > 1"
)

SECOND_SHORTEST = (
    f"WITH {MIGRATION_CTES} SELECT {RIDE_COLUMNS_SQL} FROM ranked WHERE place = 2"
)

UNION_SURVIVORS = DEDUPE_TRIPS
