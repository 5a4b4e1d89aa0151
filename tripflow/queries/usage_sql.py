"""DuckDB reference SQL for the `usage` queries that have exact results."""

from tripflow.queries.shared_sql import USER_HISTORY_WINDOW, seconds_between_sql

_ROUTE_CTES = f"""
timed AS (SELECT *, {seconds_between_sql("start_ts", "end_ts")} AS duration_s FROM stored_trips),
routes AS (
    SELECT origin_station, dest_station, count(*) AS n_trips, count(DISTINCT user_id) AS n_users,
           list(duration_s ORDER BY duration_s)[(count(*) + 1) // 2] AS median_s
    FROM timed GROUP BY ALL)"""

LINK_JOURNEYS = f"""
WITH linked AS (
    SELECT *, origin_station = lag(dest_station) OVER {USER_HISTORY_WINDOW}
              AND start_ts <= lag(end_ts) OVER {USER_HISTORY_WINDOW} + INTERVAL 15 MINUTE AS rides_on
    FROM stored_trips),
numbered AS (SELECT *, count(*) FILTER (NOT rides_on) OVER {USER_HISTORY_WINDOW} AS journey FROM linked)
SELECT user_id, min(n.start_ts) AS start_ts, arg_min(origin_station, n.start_ts) AS origin_station,
       arg_max(dest_station, n.start_ts) AS dest_station, arg_max(end_ts, n.start_ts) AS end_ts,
       count(*) AS n_trips
FROM numbered n GROUP BY user_id, journey"""

ROUTE_MATRIX = f"""WITH {_ROUTE_CTES}
SELECT *, n_trips / sum(n_trips) OVER (PARTITION BY origin_station) AS origin_share,
       row_number() OVER (PARTITION BY origin_station ORDER BY n_trips DESC, dest_station)
           AS origin_rank
FROM routes"""

DURATION_OUTLIERS = f"""WITH {_ROUTE_CTES}
SELECT user_id, start_ts, origin_station, dest_station, duration_s,
       n_trips AS route_trips, median_s AS route_median_s
FROM timed JOIN routes USING (origin_station, dest_station)
WHERE duration_s > greatest(5 * median_s, 3600)"""

BIKES_IN_USE = """
WITH pieces AS (
    SELECT hour_start, greatest(start_ts, hour_start) AS taken,
           least(end_ts, hour_start + INTERVAL 1 HOUR) AS returned
    FROM (SELECT *, unnest(range(date_trunc('hour', start_ts), end_ts, INTERVAL 1 HOUR))
                    AS hour_start
          FROM stored_trips WHERE start_ts < end_ts)),
levels AS (
    SELECT hour_start, sum(change) OVER (PARTITION BY hour_start ORDER BY instant) AS n_out
    FROM (SELECT hour_start, taken AS instant, 1 AS change FROM pieces
          UNION ALL SELECT hour_start, returned, -1 FROM pieces))
SELECT hour_start, count(*) AS n_trips,
       (sum(epoch_us(returned) - epoch_us(taken)) // 1000000)::BIGINT AS ride_s, peak_bikes
FROM pieces
JOIN (SELECT hour_start, max(n_out)::BIGINT AS peak_bikes FROM levels GROUP BY ALL)
     USING (hour_start)
GROUP BY ALL"""

RIDER_RETENTION = """
WITH dated AS (FROM stored_trips WHERE start_ts > TIMESTAMP '1900-01-01'),
riders AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS n_cohort
    FROM (SELECT user_id, date_trunc('month', min(start_ts))::DATE AS cohort_month
          FROM dated GROUP BY user_id))
SELECT cohort_month, date_diff('month', cohort_month, start_ts::DATE)::INT AS months_since,
       count(DISTINCT user_id) AS n_active, n_cohort, n_active / n_cohort AS retention
FROM dated JOIN riders USING (user_id) GROUP BY cohort_month, months_since, n_cohort"""
