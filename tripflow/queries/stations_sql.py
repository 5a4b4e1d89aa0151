"""DuckDB reference SQL for the `stations` queries that have exact results."""

from tripflow.queries.shared_sql import MIGRATION_CTES, parse_id_sql

_MENTIONS_CTE = f"""mentions AS (
    SELECT {parse_id_sql("station")} AS station_id, nullif(trim(label, ' '), '') AS name, count(*) AS n
    FROM (SELECT origin_station AS station, origin_name AS label FROM raw_trips
          UNION ALL SELECT dest_station, dest_name FROM raw_trips)
    WHERE station_id IS NOT NULL GROUP BY ALL)"""

STATION_NAMES = f"""WITH {_MENTIONS_CTE}
SELECT station_id, first(name ORDER BY name IS NULL, n DESC, name) AS station_name,
       sum(n)::BIGINT AS n_mentions, count(name) AS n_names,
       coalesce(max(n) FILTER (name IS NOT NULL), 0) AS n_agreeing
FROM mentions GROUP BY station_id"""

STATION_ALIAS_GROUPS = f"""WITH RECURSIVE {_MENTIONS_CTE},
borne AS (
    FROM mentions WHERE name IS NOT NULL QUALIFY 10 * n >= sum(n) OVER (PARTITION BY station_id)),
reached(station_id, other) AS (
    SELECT station_id, station_id FROM mentions WHERE name IS NOT NULL
    UNION
    SELECT reached.station_id, b.station_id
    FROM reached JOIN borne a ON a.station_id = other JOIN borne b ON a.name = b.name)
SELECT station_id, min(other) AS group_id, count(DISTINCT other) AS n_stations
FROM reached GROUP BY station_id"""

STATION_DAILY_BALANCE = f"""WITH {MIGRATION_CTES},
pickups AS (
    SELECT origin_station AS station_id, start_ts::DATE AS trip_date, count(*) AS n
    FROM merged GROUP BY ALL),
dockings AS (
    SELECT dest_station AS station_id, end_ts::DATE AS trip_date, count(*) AS n
    FROM merged GROUP BY ALL)
SELECT station_id, trip_date, coalesce(p.n, 0) AS n_pickups, coalesce(d.n, 0) AS n_returns,
       n_returns - n_pickups AS net,
       sum(net) OVER (PARTITION BY station_id ORDER BY trip_date)::BIGINT AS running_net
FROM pickups p FULL JOIN dockings d USING (station_id, trip_date)"""
