"""Defaults shared by every job: column names, domain, cutoffs and model settings."""

from __future__ import annotations

from dataclasses import dataclass

# Working column names of the dense panel.
SERIES = "PULocationID"
BUCKET = "pickup_hour"
TARGET = "trip_count"

# Zone domain of the service: ids 1..263 inclusive.
ZONE_MIN = 1
ZONE_MAX = 263

# Year covered by the trip files: pickups in [YEAR_START, YEAR_END).
YEAR_START = "2025-01-01 00:00:00"
YEAR_END = "2026-01-01 00:00:00"

# History / stream split of the panel, and the first model's train / validation split.
STREAM_START = "2025-07-01 00:00:00"
VALIDATION_START = "2025-06-01 00:00:00"

# Lag offsets and rolling-window lengths, in rows of the hourly panel.
LAGS = (1, 24, 168)
MEAN_WINDOWS = (3, 24, 168)
STD_WINDOWS = (24, 168)
WARMUP_HOURS = 168

# Hours of day flagged as rush hours.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)

# The model's 15 input features, in contract order.
FEATURE_COLUMNS = (
    "hour_of_day",
    "day_of_week",
    "month",
    "is_weekend",
    "is_rush_hour",
    "lag_1h",
    "lag_24h",
    "lag_168h",
    "rolling_mean_3h",
    "rolling_mean_24h",
    "rolling_mean_168h",
    "rolling_std_24h",
    "rolling_std_168h",
    "zone_hour_avg",
    "PULocationID",
)
HISTORY_FEATURES = (
    "lag_1h",
    "lag_24h",
    "lag_168h",
    "rolling_mean_3h",
    "rolling_mean_24h",
    "rolling_mean_168h",
    "rolling_std_24h",
    "rolling_std_168h",
)

# Drift: a column drifts when its score exceeds 0.1; a week when more than 2 columns do.
DRIFT_COLUMNS = ("total_demand", "avg_demand", "std_demand", "peak_demand")
DRIFT_SCORE_THRESHOLD = 0.1
DRIFT_MIN_COLUMNS = 2
DRIFT_STD_FLOOR = 0.001
DRIFT_BASELINE_END = "2025-07-07 00:00:00"
# Retrain trigger: fire at 3 drifted windows; two calm windows in a row reset the count.
TRIGGER_FIRE_AT = 3

# Retraining and promotion.
RETRAIN_TRIGGER = "2025-10-19 23:00:00"
HOLDOUT_DAYS = 30
PROMOTION_FACTOR = 0.95

# The history store keeps an entry for 8 days after it was written.
HISTORY_TTL_DAYS = 8

# Weekly windows close this long after the week ends.
WINDOW_CLOSE_DELAY_HOURS = 1


@dataclass(frozen=True)
class BoostingParams:
    """Gradient-boosted tree settings of the demand model."""

    max_trees: int = 2000
    learning_rate: float = 0.05
    max_depth: int = 6
    subsample: float = 0.8
    feature_subsample: float = 0.8
    seed: int = 42
    patience: int = 50


DEFAULT_BOOSTING = BoostingParams()
