"""Reference SQL (DuckDB dialect) for the workout jobs, used by the tests as an oracle."""

from selftrace.plans.health_sql import _BEST

_LEAVES = [
    "fetched_at", "person_id", "id", "resource_state", "name", "external_id", "upload_id", "device_name",
    "sport_type", "type", "workout_type", "start_date", "start_date_local", "timezone", "utc_offset", "distance",
    "moving_time", "elapsed_time", "total_elevation_gain", "elev_high", "elev_low", "average_speed", "max_speed",
    "average_cadence", "average_watts", "has_heartrate", "average_heartrate", "max_heartrate", "calories",
    "suffer_score", "kudos_count", "comment_count", "achievement_count", "athlete_count", "photo_count", "trainer",
    "commute", "manual", "private", "visibility", "private_note", "description", "gear.id", "gear.name",
    "gear.distance", "map.id", "map.polyline", "map.summary_polyline",
]
_FILLED = " + ".join(f"({c} IS NOT NULL)::INT" for c in _LEAVES)

_WIDE = f"""
kept AS (
  SELECT * FROM workouts WHERE {_FILLED} >= 20
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
),
wide AS (
  SELECT person_id, id AS activity_id, external_id, device_name, gear.name AS gear_name, name AS activity_name,
         regexp_replace(CASE WHEN sport_type = 'Workout' THEN 'Martial Arts' ELSE sport_type END,
                        '([a-z])([A-Z])', '\\1 \\2', 'g') AS sport_type,
         try_strptime(start_date, '%Y-%m-%dT%H:%M:%SZ') AS start_date,
         round_even(distance, 2) AS distance, round_even(moving_time / 60.0, 2) AS moving_time,
         round_even(elapsed_time / 60.0, 2) AS elapsed_time, round_even(average_speed, 2) AS average_speed,
         round_even(max_speed, 2) AS max_speed, round_even(elev_high, 2) AS elev_high,
         round_even(elev_low, 2) AS elev_low, round_even(average_cadence, 2) AS average_cadence,
         round_even(average_heartrate, 2) AS average_heartrate, round_even(max_heartrate, 2) AS max_heartrate,
         round_even(calories, 2) AS calories, round_even(suffer_score, 2) AS suffer_score,
         private_note, map.polyline AS map_polyline
  FROM kept
)"""

WORKOUT_TABLES_SQL = f"WITH {_WIDE.strip()}\nSELECT * FROM wide"

WORKOUT_EVENTS_SQL = f"""WITH {_WIDE.strip()}
SELECT person_id, activity_id, external_id, device_name, activity_name, sport_type, start_date, gear_name,
       private_note, map_polyline FROM wide"""

WORKOUT_METRICS_SQL = f"""WITH {_WIDE.strip()}
SELECT activity_id, distance, moving_time, elapsed_time, average_speed, max_speed, average_cadence,
       average_heartrate, max_heartrate, calories, suffer_score FROM wide"""

WORKOUT_METRIC_ORPHANS_SQL = f"""WITH {_WIDE.strip()}
SELECT activity_id, 'missing parent' AS reason FROM wide
WHERE activity_id NOT IN (SELECT activity_id FROM wide WHERE start_date IS NOT NULL)"""

WORKOUT_SPORT_COUNTS_SQL = f"""WITH {_WIDE.strip()}
SELECT person_id, sport_type, count(activity_id) AS activities, round(sum(moving_time / 60.0), 2) AS moving_hours
FROM wide GROUP BY ALL"""


def _clamp(col: str, precision: int, scale: int) -> str:
    bound = 10 ** (precision - scale) - 10 ** -scale
    return (f"CAST(CASE WHEN {col} IS NOT NULL THEN greatest(least(round({col}, {scale}), {bound}), -{bound}) END"
            f" AS DECIMAL({precision},{scale})) AS {col}")


CONFORM_WORKOUT_METRICS_SQL = f"""WITH {_WIDE.strip()}
SELECT activity_id, {_clamp('distance', 6, 1)}, {_clamp('moving_time', 5, 2)}, {_clamp('elapsed_time', 5, 2)},
       {_clamp('average_speed', 4, 2)}, {_clamp('max_speed', 5, 2)}, {_clamp('average_cadence', 4, 1)},
       {_clamp('average_heartrate', 4, 1)},
       CAST(CASE WHEN max_heartrate IS NOT NULL THEN greatest(least(round(max_heartrate, 0), 255), 0) END AS INTEGER) AS max_heartrate,
       {_clamp('calories', 5, 1)},
       CAST(CASE WHEN suffer_score IS NOT NULL THEN greatest(least(round(suffer_score, 0), 255), 0) END AS INTEGER) AS suffer_score
FROM wide"""

WORKOUT_NEW_IDS_SQL = """SELECT DISTINCT id AS activity_id FROM workouts
WHERE id IS NOT NULL AND CAST(id AS VARCHAR) NOT IN (SELECT activity_id FROM workout_ledger)"""

WORKOUT_LEDGER_ADD_SQL = """SELECT activity_id FROM workout_ledger
UNION SELECT CAST(id AS VARCHAR) FROM workouts WHERE id IS NOT NULL"""

WORKOUT_LEDGER_REMOVE_SQL = """SELECT DISTINCT activity_id FROM workout_ledger
WHERE activity_id NOT IN (SELECT CAST(id AS VARCHAR) FROM workouts WHERE sport_type = 'Workout')"""

WORKOUT_SNAPSHOT_ARCHIVE_SQL = """SELECT id, person_id, fetched_at, name, sport_type, distance FROM workouts
WHERE resource_state = 3"""

WORKOUT_INCREMENTAL_INGEST_SQL = f"""WITH fresh AS (
  SELECT DISTINCT * FROM workouts
  WHERE CAST(id AS VARCHAR) NOT IN (SELECT activity_id FROM workout_ledger)
)
SELECT id, person_id, fetched_at, name, sport_type, start_date, distance, moving_time, elapsed_time,
       gear.name AS gear_name, map.polyline AS map_polyline
FROM fresh WHERE {_FILLED} >= 20"""

WORKOUT_WEEKLY_LOAD_SQL = f"""WITH {_WIDE.strip()},
per_week AS (
  SELECT person_id, date_trunc('week', start_date)::DATE AS week, count(activity_id) AS workouts,
         sum(moving_time / 60.0) AS moving_hours, sum(distance) AS distance, sum(suffer_score) AS effort
  FROM wide WHERE start_date IS NOT NULL GROUP BY ALL
)
SELECT person_id, week, workouts, round(moving_hours, 2) AS moving_hours, round(distance, 2) AS distance,
       round(effort, 2) AS effort,
       round(sum(moving_hours) OVER (PARTITION BY person_id ORDER BY week
                                     RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW) / 4.0, 2)
         AS rolling_moving_hours
FROM per_week"""

WORKOUT_HEART_RATE_SQL = f"""{_BEST},
{_WIDE.strip().partition("wide AS (")[0].strip()}
timed AS (
  SELECT person_id, id AS activity_id, try_strptime(start_date, '%Y-%m-%dT%H:%M:%SZ') AS start_date, elapsed_time,
         average_heartrate AS reported_hr
  FROM kept WHERE try_strptime(start_date, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
),
samples AS (
  SELECT person_id, epoch(start_ts) AS taken, try_cast(trim(original_value) AS DOUBLE) AS value FROM best
  WHERE metric = 'HeartRate' AND isfinite(try_cast(trim(original_value) AS DOUBLE))
)
SELECT t.person_id, activity_id, start_date, count(value) AS n_samples, avg(value) AS mean_hr, max(value) AS max_hr, reported_hr
FROM timed t LEFT JOIN samples s
  ON t.person_id = s.person_id AND taken >= epoch(start_date) AND taken < epoch(start_date) + elapsed_time
GROUP BY ALL"""
