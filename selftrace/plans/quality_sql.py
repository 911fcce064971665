"""Reference SQL (DuckDB dialect) for the cross-source jobs, used by the tests as an oracle."""

from selftrace.plans.health_sql import HEALTH_SLEEP_DAILY_SQL, HEALTH_STEPS_HOURLY_SQL
from selftrace.plans.journal_sql import JOURNAL_TABLES_SQL
from selftrace.plans.spend_sql import SPEND_LOAD_SQL, _CLEAN
from selftrace.plans.workouts_sql import WORKOUT_EVENTS_SQL, WORKOUT_TABLES_SQL

DISTINCT_KEY_COUNTS_SQL = """
SELECT 'health_records' AS table_name, 'type' AS key_name, count(*) AS n_rows, count(DISTINCT type) AS n_distinct
FROM health_records
UNION ALL SELECT 'workouts', 'id', count(*), count(DISTINCT id) FROM workouts
UNION ALL SELECT 'workout_ledger', 'activity_id', count(*), count(DISTINCT activity_id) FROM workout_ledger
UNION ALL SELECT 'video_likes', 'snippet.resourceId.videoId', count(*), count(DISTINCT snippet.resourceId.videoId)
FROM video_likes
UNION ALL SELECT 'video_subscriptions', 'snippet.resourceId.channelId', count(*),
       count(DISTINCT snippet.resourceId.channelId) FROM video_subscriptions
UNION ALL SELECT 'spending', 'TransactionID', count(*), count(DISTINCT TransactionID) FROM spending
UNION ALL SELECT 'journal_entries', 'person_id, full_date, time', count(*),
       count(DISTINCT (person_id, full_date, time)) FILTER (WHERE person_id IS NOT NULL AND full_date IS NOT NULL
                                                           AND time IS NOT NULL)
FROM journal_entries"""

DAILY_LIFE_SUMMARY_SQL = f"""WITH
steps AS ({HEALTH_STEPS_HOURLY_SQL}),
sleep AS ({HEALTH_SLEEP_DAILY_SQL}),
mood AS ({JOURNAL_TABLES_SQL}),
spend AS ({SPEND_LOAD_SQL}),
wk AS ({WORKOUT_TABLES_SQL}),
stacked AS (
  SELECT person_id, date, step_count::DOUBLE AS steps, NULL::DOUBLE AS total_sleep, NULL::DOUBLE AS mood_sum,
         NULL::BIGINT AS mood_n, NULL::DOUBLE AS spend, NULL::BIGINT AS workouts FROM steps
  UNION ALL SELECT person_id, date, NULL, total_sleep, NULL, NULL, NULL, NULL FROM sleep
  UNION ALL SELECT person_id, timezone('Europe/London', timezone('UTC', date_time))::DATE, NULL, NULL,
         mood_score, CASE WHEN mood_score IS NOT NULL THEN 1 END, NULL, NULL FROM mood
  UNION ALL SELECT person_id, date, NULL, NULL, NULL, NULL, amount, NULL FROM spend
  UNION ALL SELECT person_id, start_date::DATE, NULL, NULL, NULL, NULL, NULL, 1 FROM wk WHERE start_date IS NOT NULL
)
SELECT person_id, date, round(sum(steps), 2) AS steps, round(max(total_sleep), 2) AS total_sleep,
       round(sum(mood_sum) / sum(mood_n), 2) AS mood, round(sum(spend), 2) AS spend, sum(workouts) AS workouts
FROM stacked GROUP BY ALL"""

RECONCILE_LOAD_COUNTS_SQL = f"""WITH
wide AS ({WORKOUT_EVENTS_SQL}),
events AS (SELECT * FROM wide WHERE start_date IS NOT NULL),
{_CLEAN.strip()},
keyed AS (SELECT * FROM clean WHERE transaction_id IS NOT NULL),
last_export AS (SELECT person_id, max(export_id) AS export_id FROM keyed GROUP BY person_id),
staged AS (
  SELECT k.* FROM keyed k JOIN last_export l USING (person_id, export_id)
  QUALIFY row_number() OVER (PARTITION BY k.transaction_id ORDER BY k.row_no DESC) = 1
),
loaded AS ({SPEND_LOAD_SQL})
SELECT 'workout_events' AS table_name, (SELECT count(*) FROM wide) AS staged_rows,
       (SELECT count(*) FROM events) AS loaded_rows,
       (SELECT count(*) FROM wide w WHERE NOT EXISTS (SELECT 1 FROM events e WHERE e.activity_id = w.activity_id))
         AS missing,
       (SELECT count(*) FROM events e WHERE NOT EXISTS (SELECT 1 FROM wide w WHERE e.activity_id = w.activity_id))
         AS extra,
       (SELECT count(*) FROM wide w JOIN events e USING (activity_id)
        WHERE (w.person_id, w.external_id, w.device_name, w.activity_name, w.sport_type, w.start_date, w.gear_name,
               w.private_note, w.map_polyline)
              IS DISTINCT FROM (e.person_id, e.external_id, e.device_name, e.activity_name, e.sport_type,
                                e.start_date, e.gear_name, e.private_note, e.map_polyline)) AS changed
UNION ALL
SELECT 'spend', (SELECT count(*) FROM staged), (SELECT count(*) FROM loaded),
       (SELECT count(*) FROM staged s WHERE s.transaction_id NOT IN (SELECT transaction_id FROM loaded)),
       (SELECT count(*) FROM loaded l WHERE l.transaction_id NOT IN (SELECT transaction_id FROM staged)),
       (SELECT count(*) FROM staged s JOIN loaded l USING (transaction_id)
        WHERE (s.person_id, s.category_a, s.category_b, s.outlet, s.description, s.amount, s.date, s.period)
              IS DISTINCT FROM (l.person_id, l.category_a, l.category_b, l.outlet, l.description, l.amount, l.date,
                                l.period))"""
