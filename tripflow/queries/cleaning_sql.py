"""DuckDB reference SQL for the `cleaning` queries."""

from tripflow.queries.shared_sql import (
    CLEANING_CTES,
    IS_COMPLETE,
    RAW_COLUMNS_SQL,
    parse_duration_sql,
    is_valid_duration_format_sql,
    normalize_duration_units_sql,
    parse_timestamp_sql,
)

CLEAN_TRIPS = f"WITH {CLEANING_CTES} SELECT * FROM rides"

REJECTED_RAW_ROWS = f"""WITH {CLEANING_CTES}
SELECT {RAW_COLUMNS_SQL}, reason, faulty FROM judged WHERE reason IS NOT NULL"""

DROP_MISSING_FIELDS = f"SELECT * FROM raw_trips WHERE {IS_COMPLETE}"

DROP_SIGNED_DURATION = "SELECT * FROM raw_trips WHERE position('-' IN duration) = 0"

KEEP_WELLFORMED_DURATION = (
    f"SELECT * FROM raw_trips WHERE {is_valid_duration_format_sql('duration')}"
)

NORMALIZE_DURATION_UNITS = f"""
SELECT * REPLACE ({normalize_duration_units_sql("duration")} AS duration) FROM raw_trips"""

CAST_IDS = f"""WITH {CLEANING_CTES}
SELECT user_id, origin_station, dest_station,
       rider AS user_id_number, origin AS origin_station_number, dest AS dest_station_number
FROM converted"""

CAST_DAY_FIRST_TIMESTAMP = (
    f"SELECT start_ts, {parse_timestamp_sql('start_ts')} AS start_time FROM raw_trips"
)

CAST_DURATION = (
    f"SELECT duration, {parse_duration_sql('duration')} AS duration_s FROM raw_trips"
)

PROJECT_TYPED = f"""WITH {CLEANING_CTES}
SELECT period_code, rider AS user_id, began AS start_ts, origin AS origin_station,
       dest AS dest_station, duration_s
FROM converted"""
