"""DuckDB reference SQL for the `constraints` queries."""

CHECK_NOT_NULL = " UNION ALL ".join(
    f"SELECT *, 'null_{column}' AS violation FROM trip_inserts WHERE {column} IS NULL"
    for column in ("user_id", "start_ts", "origin_station", "dest_station", "end_ts")
)

CHECK_START_FLOOR = """
SELECT *, 'early_start' AS violation FROM trip_inserts WHERE start_ts <= TIMESTAMP '1900-01-01'"""

CHECK_END_AFTER_START = """
SELECT *, 'end_before_start' AS violation FROM trip_inserts WHERE end_ts < start_ts"""

CHECK_ROW_CONSTRAINTS = f"""
SELECT arrival, violation, violation <> 'early_start' AS blocks_insert
FROM ({CHECK_NOT_NULL} UNION ALL {CHECK_START_FLOOR} UNION ALL {CHECK_END_AFTER_START})"""

CHECK_PRIMARY_KEY = """
SELECT user_id, start_ts, count(DISTINCT s.end_ts) AS n_stored, count(*) AS n_inserts,
       min(arrival) AS first_arrival
FROM trip_inserts LEFT JOIN stored_trips s USING (user_id, start_ts)
WHERE user_id IS NOT NULL AND start_ts IS NOT NULL
GROUP BY ALL HAVING n_stored + n_inserts > 1"""
