"""Reference SQL (DuckDB dialect) for the health tables, used by the tests as an oracle.

Each constant is a complete query over views named after the source tables.  They
restate the rules independently of the Spark plan: parse the written wall clock and
offset, pick the best-ranked source per person, metric and creation date, then
aggregate.
"""

_ENRICHED = r"""
enriched AS (
  SELECT person_id,
         CASE WHEN strpos(type, 'Identifier') > 0 THEN regexp_extract(type, '.*Identifier(.*)$', 1) ELSE type END AS metric,
         regexp_replace(sourceName, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS source,
         try_strptime(startDate, '%Y-%m-%d %H:%M:%S %z') AS start_ts,
         try_strptime(endDate, '%Y-%m-%d %H:%M:%S %z') AS end_ts,
         try_strptime(creationDate, '%Y-%m-%d %H:%M:%S %z') AS created_ts,
         try_cast(substr(creationDate, 1, 10) AS DATE) AS date,
         try_cast(substr(startDate, 12, 2) AS INTEGER) AS hour,
         value AS original_value,
         coalesce(CASE WHEN regexp_full_match(value, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
                       AND isfinite(try_cast(trim(value) AS DOUBLE))
                  THEN try_cast(trim(value) AS DOUBLE) END, 1.0) AS value
  FROM health_records
  WHERE try_strptime(creationDate, '%Y-%m-%d %H:%M:%S %z') IS NOT NULL
    AND try_strptime(startDate, '%Y-%m-%d %H:%M:%S %z') IS NOT NULL
)"""

_METRICS = ("'AppleWalkingSteadiness','BasalEnergyBurned','BloodGlucose','FlightsClimbed','HeartRate',"
            "'HeartRateRecoveryOneMinute','HeartRateVariabilitySDNN','LowHeartRateEvent','MindfulSession',"
            "'OxygenSaturation','RespiratoryRate','RestingHeartRate','RunningGroundContactTime','RunningPower',"
            "'RunningSpeed','RunningStrideLength','RunningVerticalOscillation','SleepAnalysis','StepCount','VO2Max',"
            "'WalkingAsymmetryPercentage','WalkingDoubleSupportPercentage','WalkingHeartRateAverage','WalkingSpeed',"
            "'WalkingStepLength'")

_BEST = f"""WITH {_ENRICHED.strip()},
ranked AS (
  SELECT e.*, r.priority FROM enriched e JOIN source_ranks r ON e.source = r.source_name
  WHERE e.metric IN ({_METRICS})
),
best AS (
  SELECT * EXCLUDE (priority) FROM ranked
  QUALIFY priority = min(priority) OVER (PARTITION BY person_id, metric, date)
)"""


def _hourly(metric: str, column: str, agg: str) -> str:
    value = "sum(value)" if agg == "sum" else "avg(value)"
    return f"""{_BEST}
SELECT person_id, date, hour, round({value}, 2) AS {column}
FROM best WHERE metric = '{metric}' GROUP BY ALL"""


def _daily(pairs: list[tuple[str, str]]) -> str:
    cols = ",\n       ".join(f"round(avg(value) FILTER (WHERE metric = '{m}'), 2) AS {c}" for m, c in pairs)
    metrics = ", ".join(f"'{m}'" for m, _ in pairs)
    return f"""{_BEST}
SELECT person_id, date,
       {cols}
FROM best WHERE metric IN ({metrics}) GROUP BY ALL"""


HEALTH_STEPS_HOURLY_SQL = _hourly("StepCount", "step_count", "sum")
HEALTH_HEART_RATE_HOURLY_SQL = _hourly("HeartRate", "avg_hr", "mean")
HEALTH_BLOOD_GLUCOSE_HOURLY_SQL = _hourly("BloodGlucose", "avg_blood_glucose_mmol", "mean")
HEALTH_LOW_HR_HOURLY_SQL = f"""{_BEST}
SELECT person_id, date, hour, sum(value) AS low_hr_event
FROM best WHERE metric = 'LowHeartRateEvent' GROUP BY ALL"""

HEALTH_WALKING_DAILY_SQL = _daily([
    ("AppleWalkingSteadiness", "walking_steadiness_pct"), ("WalkingAsymmetryPercentage", "walking_asymm_pct"),
    ("WalkingDoubleSupportPercentage", "walking_ds_pct"), ("WalkingStepLength", "walking_step_len_cm"),
    ("WalkingSpeed", "walking_speed_kmhr"), ("WalkingHeartRateAverage", "walking_avg_hr"),
])
HEALTH_FITNESS_DAILY_SQL = _daily([
    ("RestingHeartRate", "avg_resting_hr"), ("VO2Max", "vo2max_ml_min_kg"),
    ("HeartRateRecoveryOneMinute", "avg_1min_hr_recovery"), ("HeartRateVariabilitySDNN", "avg_hr_variability"),
    ("OxygenSaturation", "avg_oxg_saturation"), ("RespiratoryRate", "avg_respiratory_pm"),
])
HEALTH_RUNNING_DAILY_SQL = _daily([
    ("RunningGroundContactTime", "avg_run_gct_ms"), ("RunningStrideLength", "run_stride_len_m"),
    ("RunningVerticalOscillation", "run_vert_osc_cm"), ("RunningPower", "avg_run_pwr_w"),
    ("RunningSpeed", "avg_run_spd_kmh"),
])

MINDFUL_SESSION_TOTALS_SQL = f"""{_BEST}
SELECT person_id, date, sum(epoch(end_ts) - epoch(start_ts)) / 60.0 AS mindful_duration, count(*) AS mindful_count
FROM best WHERE metric = 'MindfulSession' GROUP BY ALL"""

_SLEEP = f"""{_BEST},
sleep AS (
  SELECT *, CASE WHEN strpos(original_value, 'SleepAnalysis') > 0
                 THEN regexp_extract(original_value, '.*SleepAnalysis(.*)$', 1) ELSE original_value END AS stage,
         epoch(end_ts) - epoch(start_ts) AS secs
  FROM best WHERE metric = 'SleepAnalysis'
),
nightly AS (
  SELECT person_id, date, min(source) AS source_name, min(start_ts) AS bed_time, max(end_ts) AS awake_time,
         sum(secs) FILTER (WHERE stage = 'InBed') AS in_bed,
         sum(secs) FILTER (WHERE stage = 'Awake') AS awake_stage,
         sum(secs) FILTER (WHERE stage = 'AsleepCore') AS asleep_core,
         sum(secs) FILTER (WHERE stage = 'AsleepDeep') AS asleep_deep,
         sum(secs) FILTER (WHERE stage = 'AsleepREM') AS asleep_rem,
         sum(secs) FILTER (WHERE stage = 'AsleepUnspecified') AS asleep_unspecified
  FROM sleep GROUP BY ALL
)"""

SLEEP_STAGE_HOURS_SQL = f"""{_SLEEP}
SELECT person_id, date, in_bed / 3600.0 AS in_bed, awake_stage / 3600.0 AS awake_stage,
       asleep_core / 3600.0 AS asleep_core, asleep_deep / 3600.0 AS asleep_deep,
       asleep_rem / 3600.0 AS asleep_rem, asleep_unspecified / 3600.0 AS asleep_unspecified
FROM nightly"""

SLEEP_SESSION_BOUNDS_SQL = f"""{_SLEEP}
SELECT person_id, date, source_name, bed_time, awake_time,
       (epoch(awake_time) - epoch(bed_time)) / 3600.0 AS time_in_bed
FROM nightly"""

HEALTH_SLEEP_DAILY_SQL = f"""{_SLEEP},
imputed AS (
  SELECT *, epoch(awake_time) - epoch(bed_time) AS tib,
         coalesce(in_bed, asleep_unspecified) AS total,
         coalesce(awake_stage, nullif(epoch(awake_time) - epoch(bed_time) - coalesce(in_bed, asleep_unspecified), 0))
           AS awake_secs
  FROM nightly
)
SELECT person_id, date, source_name, bed_time, awake_time,
       round(tib / 3600.0, 2) AS time_in_bed, round(total / 3600.0, 2) AS total_sleep,
       round(awake_secs / 3600.0, 2) AS awake, round(asleep_core / 3600.0, 2) AS asleep_core,
       round(asleep_deep / 3600.0, 2) AS asleep_deep, round(asleep_rem / 3600.0, 2) AS asleep_rem,
       round(asleep_unspecified / 3600.0, 2) AS asleep_unspecified
FROM imputed WHERE awake_secs IS NULL OR awake_secs >= 0"""

_RINGS = r"""
rings AS (
  SELECT person_id, try_cast(dateComponents AS DATE) AS date,
         max(CASE WHEN regexp_full_match(activeEnergyBurned, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
                  THEN try_cast(trim(activeEnergyBurned) AS DOUBLE) END) AS active_energy_burned,
         max(CASE WHEN regexp_full_match(appleExerciseTime, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
                  THEN try_cast(trim(appleExerciseTime) AS DOUBLE) END) AS apple_exercise_time,
         max(CASE WHEN regexp_full_match(appleStandHours, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
                  THEN try_cast(trim(appleStandHours) AS DOUBLE) END) AS apple_stand_hours
  FROM activity_summaries WHERE try_cast(dateComponents AS DATE) IS NOT NULL GROUP BY ALL
)"""

HEALTH_ACTIVITY_SUMMARY_SQL = f"""WITH {_RINGS.strip()}
SELECT * FROM rings"""

HEALTH_DAILY_ACTIVITY_SQL = f"""{_BEST}, {_RINGS.strip()},
samples AS (
  SELECT person_id, date,
         sum(value) FILTER (WHERE metric = 'BasalEnergyBurned') AS basal_energy_kcal,
         sum(value) FILTER (WHERE metric = 'FlightsClimbed') AS flight_climbed,
         sum(epoch(end_ts) - epoch(start_ts)) FILTER (WHERE metric = 'MindfulSession') / 60.0 AS mindful_duration,
         count(*) FILTER (WHERE metric = 'MindfulSession') AS mindful_count
  FROM best WHERE metric IN ('BasalEnergyBurned', 'FlightsClimbed', 'MindfulSession') GROUP BY ALL
)
SELECT coalesce(s.person_id, r.person_id) AS person_id, coalesce(s.date, r.date) AS date,
       round(s.mindful_duration, 2) AS mindful_duration, nullif(s.mindful_count, 0) AS mindful_count,
       round(s.basal_energy_kcal, 2) AS basal_energy_kcal, round(r.active_energy_burned, 2) AS active_energy_burned,
       round(r.apple_stand_hours, 2) AS apple_stand_hours, round(s.flight_climbed, 2) AS flight_climbed,
       round(r.apple_exercise_time, 2) AS apple_exercise_time
FROM samples s FULL JOIN rings r ON s.person_id = r.person_id AND s.date = r.date"""

HEALTH_TYPE_COUNTS_SQL = "SELECT type, count(*) AS n_rows FROM health_records GROUP BY type"

HEALTH_SPARSE_ROWS_SQL = """SELECT * FROM health_records
WHERE (person_id IS NOT NULL)::INT + (type IS NOT NULL)::INT + (sourceName IS NOT NULL)::INT
    + (sourceVersion IS NOT NULL)::INT + (device IS NOT NULL)::INT + (unit IS NOT NULL)::INT
    + (creationDate IS NOT NULL)::INT + (startDate IS NOT NULL)::INT + (endDate IS NOT NULL)::INT
    + (value IS NOT NULL)::INT >= 4"""

HEALTH_RECORDS_ENRICHED_SQL = f"""WITH {_ENRICHED.strip()}
SELECT * FROM enriched"""

HEALTH_BEST_SOURCE_SQL = f"""{_BEST}
SELECT * FROM best"""

_DAILY_MEANS = ("'AppleWalkingSteadiness','WalkingAsymmetryPercentage','WalkingDoubleSupportPercentage',"
                "'WalkingHeartRateAverage','WalkingSpeed','WalkingStepLength','HeartRateRecoveryOneMinute',"
                "'HeartRateVariabilitySDNN','OxygenSaturation','RespiratoryRate','RestingHeartRate','VO2Max',"
                "'RunningGroundContactTime','RunningPower','RunningSpeed','RunningStrideLength',"
                "'RunningVerticalOscillation'")

HEALTH_METRIC_ROLLUP_SQL = f"""{_BEST}
SELECT person_id, metric, date, NULL::INTEGER AS hour, 'mean' AS agg, avg(value) AS value
FROM best WHERE metric IN ({_DAILY_MEANS}) GROUP BY person_id, metric, date
UNION ALL
SELECT person_id, metric, date, NULL::INTEGER AS hour, 'sum' AS agg, sum(value) AS value
FROM best WHERE metric IN ('BasalEnergyBurned', 'FlightsClimbed') GROUP BY person_id, metric, date
UNION ALL
SELECT person_id, metric, date, hour, 'mean' AS agg, avg(value) AS value
FROM best WHERE metric IN ('BloodGlucose', 'HeartRate') GROUP BY person_id, metric, date, hour
UNION ALL
SELECT person_id, metric, date, hour, 'sum' AS agg, sum(value) AS value
FROM best WHERE metric IN ('LowHeartRateEvent', 'StepCount') GROUP BY person_id, metric, date, hour"""

HEALTH_SOURCE_COVERAGE_SQL = f"""WITH {_ENRICHED.strip()},
per_day AS (
  SELECT person_id, metric, date, source, count(*) AS n FROM enriched WHERE metric IN ({_METRICS}) GROUP BY ALL
),
ranked AS (
  SELECT p.*, r.priority, min(r.priority) OVER (PARTITION BY p.person_id, p.metric, p.date) AS best
  FROM per_day p LEFT JOIN source_ranks r ON p.source = r.source_name
)
SELECT person_id, metric, source, count(*) AS days, sum(n) AS samples,
       count(*) FILTER (WHERE priority IS NOT NULL AND priority = best) AS chosen_days
FROM ranked GROUP BY ALL"""

HEALTH_LATE_SAMPLES_SQL = f"""WITH {_ENRICHED.strip()},
flagged AS (
  SELECT *, (epoch(created_ts) - epoch(end_ts)) / 3600.0 AS lag_hours,
         coalesce((epoch(created_ts) - epoch(end_ts)) / 3600.0 > 24.0, false) AS late
  FROM enriched WHERE metric IN ({_METRICS})
),
per_source AS (
  SELECT person_id, metric, date, source, count(*) AS n, count(*) FILTER (WHERE late) AS n_late,
         max(CASE WHEN late THEN lag_hours END) AS max_lag_hours
  FROM flagged GROUP BY ALL
),
ranked AS (SELECT p.*, r.priority FROM per_source p LEFT JOIN source_ranks r ON p.source = r.source_name),
per_day AS (
  SELECT person_id, metric, date, sum(n) AS n, sum(n_late) AS n_late, max(max_lag_hours) AS max_lag_hours,
         min(priority) IS DISTINCT FROM min(CASE WHEN n > n_late THEN priority END) AS changed
  FROM ranked GROUP BY ALL
)
SELECT person_id, metric, sum(n) AS samples, sum(n_late) AS late_samples,
       round(max(max_lag_hours) / 24.0, 2) AS max_delay_days, count(*) FILTER (WHERE changed) AS days_changed
FROM per_day GROUP BY ALL"""

HEALTH_DAILY_BASELINE_SQL = f"""WITH daily AS (
  SELECT person_id, metric, date, value FROM ({HEALTH_METRIC_ROLLUP_SQL}) WHERE hour IS NULL
),
spread AS (
  SELECT d.person_id, d.metric, d.date, d.value, count(b.value)::INT AS baseline_days,
         avg(b.value) AS baseline_mean, stddev_samp(b.value) AS sd
  FROM daily d LEFT JOIN daily b
    ON b.person_id = d.person_id AND b.metric = d.metric AND b.date BETWEEN d.date - 28 AND d.date - 1
  GROUP BY ALL
),
rated AS (SELECT *, CASE WHEN sd < abs(baseline_mean) * 1e-6 THEN 0 ELSE sd END AS baseline_sd FROM spread)
SELECT person_id, metric, date, value, baseline_days, baseline_mean, baseline_sd,
       CASE WHEN baseline_sd > 0 THEN
         CASE WHEN abs((value - baseline_mean) / baseline_sd) < 1e-9 THEN 0
              ELSE (value - baseline_mean) / baseline_sd END END AS deviation
FROM rated"""
