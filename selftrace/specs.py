"""Configuration as data: the health metric catalogue and warehouse table specs."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class MetricSpec:
    """How one health record type is rolled up."""

    metric: str          # record type after its last 'Identifier'
    grain: str           # 'day' or 'hour'
    agg: str             # 'mean', 'sum', or 'special' (sessions, sleep)
    column: str          # output column
    group: str           # output table


# The 25 record types that feed the rollups: metric, grain, aggregate, output column,
# output table.  MindfulSession and SleepAnalysis have their own session logic.
METRICS = [
    MetricSpec("AppleWalkingSteadiness", "day", "mean", "walking_steadiness_pct", "health_walking_daily"),
    MetricSpec("WalkingAsymmetryPercentage", "day", "mean", "walking_asymm_pct", "health_walking_daily"),
    MetricSpec("WalkingDoubleSupportPercentage", "day", "mean", "walking_ds_pct", "health_walking_daily"),
    MetricSpec("WalkingStepLength", "day", "mean", "walking_step_len_cm", "health_walking_daily"),
    MetricSpec("WalkingSpeed", "day", "mean", "walking_speed_kmhr", "health_walking_daily"),
    MetricSpec("WalkingHeartRateAverage", "day", "mean", "walking_avg_hr", "health_walking_daily"),
    MetricSpec("BasalEnergyBurned", "day", "sum", "basal_energy_kcal", "health_daily_activity"),
    MetricSpec("FlightsClimbed", "day", "sum", "flight_climbed", "health_daily_activity"),
    MetricSpec("MindfulSession", "day", "special", "mindful_duration", "health_daily_activity"),
    MetricSpec("RestingHeartRate", "day", "mean", "avg_resting_hr", "health_fitness_daily"),
    MetricSpec("VO2Max", "day", "mean", "vo2max_ml_min_kg", "health_fitness_daily"),
    MetricSpec("HeartRateRecoveryOneMinute", "day", "mean", "avg_1min_hr_recovery", "health_fitness_daily"),
    MetricSpec("HeartRateVariabilitySDNN", "day", "mean", "avg_hr_variability", "health_fitness_daily"),
    MetricSpec("OxygenSaturation", "day", "mean", "avg_oxg_saturation", "health_fitness_daily"),
    MetricSpec("RespiratoryRate", "day", "mean", "avg_respiratory_pm", "health_fitness_daily"),
    MetricSpec("RunningGroundContactTime", "day", "mean", "avg_run_gct_ms", "health_running_daily"),
    MetricSpec("RunningStrideLength", "day", "mean", "run_stride_len_m", "health_running_daily"),
    MetricSpec("RunningVerticalOscillation", "day", "mean", "run_vert_osc_cm", "health_running_daily"),
    MetricSpec("RunningPower", "day", "mean", "avg_run_pwr_w", "health_running_daily"),
    MetricSpec("RunningSpeed", "day", "mean", "avg_run_spd_kmh", "health_running_daily"),
    MetricSpec("BloodGlucose", "hour", "mean", "avg_blood_glucose_mmol", "health_blood_glucose_hourly"),
    MetricSpec("HeartRate", "hour", "mean", "avg_hr", "health_heart_rate_hourly"),
    MetricSpec("LowHeartRateEvent", "hour", "sum", "low_hr_event", "health_low_hr_hourly"),
    MetricSpec("StepCount", "hour", "sum", "step_count", "health_steps_hourly"),
    MetricSpec("SleepAnalysis", "day", "special", "sleep", "health_sleep_daily"),
]

ROLLUP_METRICS = [m.metric for m in METRICS]
HOURLY_METRICS = [m.metric for m in METRICS if m.grain == "hour"]
NUMERIC_METRICS = [m for m in METRICS if m.agg in ("mean", "sum")]

# Sleep stages, as the text after 'SleepAnalysis' in a sleep sample's value, with
# their output columns.
SLEEP_STAGES = {
    "InBed": "in_bed",
    "Awake": "awake_stage",
    "AsleepCore": "asleep_core",
    "AsleepDeep": "asleep_deep",
    "AsleepREM": "asleep_rem",
    "AsleepUnspecified": "asleep_unspecified",
}


def metrics_of(group: str) -> list[MetricSpec]:
    return [m for m in METRICS if m.group == group]


@dataclass(frozen=True)
class ColumnRule:
    """A declared warehouse column: Spark type plus the target's range and length limits."""

    name: str
    kind: str                 # 'decimal', 'unsigned', 'int', 'text', 'date', 'timestamp', 'bigint', 'double'
    precision: int = 0
    scale: int = 0
    max_value: int | None = None
    length: int | None = None
    not_null: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: tuple[str, ...]
    columns: tuple[ColumnRule, ...]
    parent: tuple[str, tuple[str, ...]] | None = None   # table that must hold these columns' values

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if c.not_null]


BYTE, SHORT = {"kind": "unsigned", "max_value": 255}, {"kind": "unsigned", "max_value": 65535}


def decimal(precision: int, scale: int) -> dict:
    return {"kind": "decimal", "precision": precision, "scale": scale}


def table_spec(name: str, key: str, columns: dict[str, str | dict], required: str = "", parent=None) -> TableSpec:
    """A table from its columns; those of ``key`` and ``required`` must not be NULL."""
    filled = {*key.split(), *required.split()}
    rules = [ColumnRule(c, **(kind if isinstance(kind, dict) else {"kind": kind}), not_null=c in filled) for c, kind in columns.items()]
    return TableSpec(name, tuple(key.split()), tuple(rules), parent)


def _texts(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "text")


_DAY = {"person_id": "bigint", "date": "date"}
_HOUR = {**_DAY, "hour": "int"}


def _daily(group: str, **columns: dict) -> TableSpec:
    """Daily means of a metric group: decimal(5,2) but for the ``columns`` given."""
    measures = {m.column: decimal(5, 2) for m in metrics_of(group)}
    return table_spec(group, "person_id date", {**_DAY, **measures, **columns})


WORKOUT_METRICS_SPEC = table_spec("workout_metrics", "activity_id", {
    "activity_id": "bigint", "distance": decimal(6, 1), "moving_time": decimal(5, 2), "elapsed_time": decimal(5, 2),
    "average_speed": decimal(4, 2), "max_speed": decimal(5, 2), "average_cadence": decimal(4, 1),
    "average_heartrate": decimal(4, 1), "max_heartrate": BYTE, "calories": decimal(5, 1), "suffer_score": BYTE,
}, parent=("workout_events", ("activity_id",)))

# NOT NULL rules of the spending rows that a load accepts.
SPEND_SPEC = table_spec("spend_load", "transaction_id", {
    "transaction_id": "bigint", "person_id": "bigint", **_texts("category_a category_b outlet description"),
    "amount": decimal(7, 2), "date": "date", "period": "text",
}, required="category_a category_b outlet date")

# The output tables of all jobs with their declared types.
WAREHOUSE = {spec.name: spec for spec in [
    _daily("health_walking_daily"),
    table_spec("health_daily_activity", "person_id date", {
        **_DAY, "mindful_duration": decimal(5, 2), "mindful_count": BYTE, "basal_energy_kcal": decimal(6, 2),
        "active_energy_burned": decimal(6, 2), "apple_stand_hours": BYTE, "flight_climbed": SHORT, "apple_exercise_time": SHORT}),
    table_spec("health_steps_hourly", "person_id date hour", {**_HOUR, "step_count": SHORT}),
    _daily("health_running_daily", run_stride_len_m=decimal(4, 2), run_vert_osc_cm=decimal(4, 2), avg_run_spd_kmh=decimal(4, 2)),
    table_spec("health_sleep_daily", "person_id date", {
        **_DAY, "source_name": "text", "bed_time": "timestamp", "awake_time": "timestamp",
        **dict.fromkeys("time_in_bed total_sleep awake asleep_core asleep_deep asleep_rem asleep_unspecified".split(), decimal(4, 2))}),
    _daily("health_fitness_daily"),
    table_spec("health_low_hr_hourly", "person_id date hour", {**_HOUR, "low_hr_event": BYTE}),
    table_spec("health_blood_glucose_hourly", "person_id date hour", {**_HOUR, "avg_blood_glucose_mmol": decimal(5, 2)}),
    table_spec("health_heart_rate_hourly", "person_id date hour", {**_HOUR, "avg_hr": decimal(5, 2)}),
    table_spec("journal_tables", "person_id date_time", {
        "person_id": "bigint", "date_time": "timestamp", "mood_score": BYTE, **_texts("mood_category note_title note"),
    }, required="mood_score mood_category"),
    table_spec("journal_tags", "person_id id", {
        "person_id": "bigint", "id": "bigint", "date_time": "timestamp", "activities": "text",
    }, required="date_time", parent=("journal_tables", ("person_id", "date_time"))),
    table_spec("workout_events", "activity_id", {
        "person_id": "bigint", "activity_id": "bigint", **_texts("external_id device_name activity_name sport_type"),
        "start_date": "timestamp", **_texts("gear_name private_note map_polyline")}, required="start_date"),
    WORKOUT_METRICS_SPEC,
    table_spec("video_timeline", "person_id id", {
        "person_id": "bigint", **_texts("id source activity_type"), "published_at": "timestamp",
        **_texts("content_id content_title content_desc content_url content_thumbnail channel_id channel_title channel_desc "
                 "channel_url channel_thumbnail")}, required="published_at"),
    SPEND_SPEC,
]}
