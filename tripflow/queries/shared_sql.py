"""Shared business rules in DuckDB SQL, written for clarity and independently of the Spark code."""

from tripflow.schemas import RAW_COLUMNS, RIDE_COLUMNS, TRIP_COLUMNS

RAW_COLUMNS_SQL = ", ".join(RAW_COLUMNS)
RIDE_COLUMNS_SQL = ", ".join(RIDE_COLUMNS)
TRIP_COLUMNS_SQL = ", ".join(TRIP_COLUMNS)

IS_VALID_TRIP = """coalesce(user_id IS NOT NULL AND origin_station IS NOT NULL
    AND dest_station IS NOT NULL AND end_ts >= start_ts, false)"""
VALID_INSERTS_CTE = f"valid_inserts AS (FROM trip_inserts WHERE {IS_VALID_TRIP})"

# Expects the two trip tables to be aliased as `a` and `b`.
OVERLAP_CONDITION = (
    "a.user_id = b.user_id AND a.start_ts <= b.end_ts AND b.start_ts <= a.end_ts"
)

USER_HISTORY_WINDOW = "(PARTITION BY user_id ORDER BY start_ts)"
IS_COMPLETE = """(user_id IS NOT NULL AND start_ts IS NOT NULL AND origin_station IS NOT NULL
    AND dest_station IS NOT NULL AND duration IS NOT NULL)"""

_WHITESPACE_CHARS = "concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))"


def seconds_between_sql(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) // 1000000"


def parse_id_sql(text: str) -> str:
    trimmed = f"trim({text}, {_WHITESPACE_CHARS})"
    return f"if(regexp_full_match({trimmed}, '[+-]?[0-9]+'), try_cast({trimmed} AS INT)::BIGINT, NULL)"


def parse_timestamp_sql(text: str) -> str:
    trimmed = f"trim({text}, {_WHITESPACE_CHARS})"
    date_pattern = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}"
    time_pattern = "([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?"
    formats = [
        d + t for d in ("%d/%m/%Y", "%Y-%m-%d") for t in (" %H:%M", " %H:%M:%S", "")
    ]
    return f"""if(regexp_full_match({trimmed}, '({date_pattern})( {time_pattern})?') AND NOT contains({trimmed}, '0000'),
        try_strptime({trimmed}, {formats}), NULL)"""


def normalize_duration_units_sql(text: str) -> str:
    return f"{text}.replace('SEG', 's').replace('MIN', 'm').replace('H', 'h')"


def is_valid_duration_format_sql(text: str) -> str:
    return f"regexp_full_match({normalize_duration_units_sql(text)}, '[0-9]*h [0-9]*m [0-9]*s')"


def parse_duration_sql(text: str) -> str:
    pattern = "^([0-9]{1,6})h ([0-9]{1,6})m ([0-9]{1,6})s$"
    return " + ".join(
        f"{unit_seconds} * try_cast(regexp_extract({normalize_duration_units_sql(text)}, '{pattern}', {group}) AS BIGINT)"
        for group, unit_seconds in enumerate((3600, 60, 1), start=1)
    )


def build_cleaning_ctes(raw: str, extra_columns: str = "") -> str:
    """Build the `converted`, `judged`, `rides` and `timed` CTEs.

    `extra_columns` lists additional columns to pass through and must end with a comma.
    """
    return f"""
    converted AS (
        SELECT *, {parse_id_sql("user_id")} AS rider, {parse_timestamp_sql("start_ts")} AS began,
               {parse_id_sql("origin_station")} AS origin, {parse_id_sql("dest_station")} AS dest,
               {parse_duration_sql("duration")} AS duration_s
        FROM {raw}),
    judged AS (
        SELECT *,
               CASE WHEN NOT {IS_COMPLETE} THEN 'missing_field'
                    WHEN contains(duration, '-') THEN 'signed_duration'
                    WHEN NOT {is_valid_duration_format_sql("duration")} THEN 'malformed_duration'
                    WHEN rider IS NULL OR origin IS NULL OR dest IS NULL THEN 'bad_id'
                    WHEN began IS NULL THEN 'bad_start'
                    WHEN duration_s IS NULL THEN 'bad_duration'
                    WHEN began <= TIMESTAMP '1900-01-01' THEN 'early_start' END AS reason,
               reason LIKE 'bad%' OR reason = 'early_start' AS faulty
        FROM converted),
    rides AS (
        SELECT {extra_columns} period_code, rider AS user_id, began AS start_ts, origin AS origin_station,
               dest AS dest_station, duration_s
        FROM judged WHERE reason IS NULL),
    timed AS (SELECT *, start_ts + to_seconds(duration_s) AS end_ts FROM rides)"""


def build_chain_ctes(trips_table: str, extra_keys: str = "") -> str:
    """Build the `chained` and `merged` CTEs, partitioned by `extra_keys` and user."""
    user_window = f"(PARTITION BY {extra_keys} user_id ORDER BY start_ts)"
    return f"""
    chained AS (
        SELECT *, count(*) FILTER (opens) OVER {user_window} AS chain_no
        FROM (SELECT *, coalesce(start_ts > lag(end_ts) OVER {user_window}, true) AS opens
              FROM {trips_table})),
    merged AS (
        SELECT {extra_keys} first(period_code ORDER BY c.start_ts) AS period_code, user_id,
               min(c.start_ts) AS start_ts,
               first(origin_station ORDER BY c.start_ts) AS origin_station,
               last(dest_station ORDER BY c.start_ts) AS dest_station,
               last(c.end_ts ORDER BY c.start_ts) AS end_ts,
               count(*) AS n_trips, max(c.end_ts) AS furthest_end
        FROM chained c GROUP BY {extra_keys} user_id, chain_no)"""


def build_migration_ctes(trips_table: str, extra_keys: str = "") -> str:
    """Build the `ranked` and `deduped` CTEs, followed by those from `build_chain_ctes`."""
    partition_by = f"PARTITION BY {extra_keys} user_id, start_ts"
    return f"""
    ranked AS (
        SELECT *, count(*) OVER ({partition_by}) AS n_rows, row_number() OVER (
            {partition_by} ORDER BY end_ts, period_code NULLS LAST, origin_station, dest_station) AS place
        FROM {trips_table}),
    deduped AS (SELECT * EXCLUDE (place) FROM ranked WHERE place = least(n_rows, 2)),
    {build_chain_ctes("deduped", extra_keys)}"""


CLEANING_CTES = build_cleaning_ctes("raw_trips")
MIGRATION_CTES = f"{CLEANING_CTES}, {build_migration_ctes('timed')}"

_CSV_LINE_PATTERN = ";".join(['("(?:[^"]|"")*"|[^;"]*)'] * len(RAW_COLUMNS))
_UNQUOTED_FIELDS_SQL = ", ".join(
    f"""if(f.{field} LIKE '"%', replace(f.{field}[2:-2], '""', '"'), nullif(f.{field}, ''))"""
    f" AS {field}"
    for field in RAW_COLUMNS
)
DATA_LINES_CTE = r"""data_lines AS (
    SELECT file_id, line_no, regexp_replace(line_text, '\r$', '') AS line
    FROM export_lines WHERE line_no > 1)"""
SPLIT_LINES_CTES = f"""{DATA_LINES_CTE},
    split_lines AS (
        SELECT file_id, line_no, NOT regexp_full_match(line, '{_CSV_LINE_PATTERN}') AS malformed, {_UNQUOTED_FIELDS_SQL}
        FROM (SELECT *, regexp_extract(line, '^{_CSV_LINE_PATTERN}$', {list(RAW_COLUMNS)}) AS f
              FROM data_lines))"""
