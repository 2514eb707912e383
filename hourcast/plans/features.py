"""Jobs that derive features, profiles and training sets from the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import config as C
from hourcast.operators import features as FE
from hourcast.operators import profiles as PR
from hourcast.plans.trips import DENSE_PANEL_SQL, panel
from hourcast.session import warehouse


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel -> feature table (calendar, lags, rolling statistics), warm-up dropped; written."""
    out = f"{warehouse(spark, data_dir)}/features"
    FE.build_features(panel(spark, data_dir)).sortWithinPartitions(C.BUCKET, C.SERIES).write.mode(
        "overwrite").parquet(out)
    return spark.read.parquet(out)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table computed from the raw trips, not written."""
    return FE.build_features(panel(spark, data_dir))


def rolling_mean_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling means of the previous 3, 24 and 168 hours, null until each frame is full."""
    return FE.rolling_mean_full(panel(spark, data_dir))


def calendar_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-code calendar columns (ISO weekday, Friday-to-Sunday weekend) per panel row."""
    return FE.calendar_iso(panel(spark, data_dir))


def cyclical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine/cosine encodings of hour of day and ISO weekday per panel row."""
    return FE.cyclical_features(panel(spark, data_dir))


def cross_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, mean, sample std and peak demand across all zones, per hour."""
    return PR.cross_series_summary(panel(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str, cutoff: str = C.VALIDATION_START) -> DataFrame:
    """Mean demand per zone and hour of day over training feature rows before ``cutoff``."""
    return PR.seasonal_profile(PR.after_warmup(panel(spark, data_dir)), cutoff)


def drift_baseline(spark: SparkSession, data_dir: str, cutoff: str = C.VALIDATION_START) -> DataFrame:
    """Cross-zone summary of every training hour, the hour dropped: the drift reference sample."""
    return PR.drift_baseline(PR.after_warmup(panel(spark, data_dir)), cutoff)


def training_sets(spark: SparkSession, data_dir: str, counts: DataFrame | None = None) -> DataFrame:
    """First model's rows: history-split features with the train profile, split at June 1st.

    ``counts`` is the dense panel, if the caller has it already.
    """
    feats = FE.build_features(panel(spark, data_dir) if counts is None else counts).filter(F.col(C.BUCKET) < F.lit(C.STREAM_START).cast("timestamp_ntz"))
    return PR.training_sets(feats, C.VALIDATION_START)


def retrain_training_set(spark: SparkSession, data_dir: str, trigger_ts: str = C.RETRAIN_TRIGGER,
                         holdout_days: int = C.HOLDOUT_DAYS, counts: DataFrame | None = None) -> DataFrame:
    """Rows of a retrain as of ``trigger_ts``: all history plus stream hours up to it,
    features rebuilt, a trailing holdout of ``holdout_days`` days.

    ``counts`` is the dense panel, if the caller has it already.
    """
    return PR.retrain_training_set(panel(spark, data_dir) if counts is None else counts, trigger_ts, holdout_days)


# Reference SQL (DuckDB dialect, tables registered as views under their names).

_WINDOWED_SQL = f"""
SELECT p.*,
  row_number() OVER w AS rn,
  lag(trip_count, 1) OVER w::DOUBLE AS lag_1h,
  lag(trip_count, 24) OVER w::DOUBLE AS lag_24h,
  lag(trip_count, 168) OVER w::DOUBLE AS lag_168h,
  avg(trip_count) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3h,
  avg(trip_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_mean_24h,
  avg(trip_count) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS rolling_mean_168h,
  stddev_samp(trip_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_std_24h,
  stddev_samp(trip_count) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS rolling_std_168h
FROM ({DENSE_PANEL_SQL}) p
WINDOW w AS (PARTITION BY PULocationID ORDER BY pickup_hour)
"""

FEATURE_TABLE_SQL = f"""
SELECT pickup_hour, PULocationID, trip_count,
  hour(pickup_hour)::INTEGER AS hour_of_day, (isodow(pickup_hour) - 1)::INTEGER AS day_of_week,
  month(pickup_hour)::INTEGER AS month, isodow(pickup_hour) >= 6 AS is_weekend,
  hour(pickup_hour) IN (7, 8, 9, 17, 18, 19) AS is_rush_hour,
  lag_1h, lag_24h, lag_168h, rolling_mean_3h, rolling_mean_24h, rolling_mean_168h,
  rolling_std_24h, rolling_std_168h
FROM ({_WINDOWED_SQL}) f
WHERE rn > 168
"""

ROLLING_MEAN_FULL_SQL = f"""
SELECT pickup_hour, PULocationID, trip_count,
  CASE WHEN rn > 3 THEN rolling_mean_3h END AS rolling_mean_3h,
  CASE WHEN rn > 24 THEN rolling_mean_24h END AS rolling_mean_24h,
  CASE WHEN rn > 168 THEN rolling_mean_168h END AS rolling_mean_168h
FROM ({_WINDOWED_SQL}) f
"""

CALENDAR_ISO_SQL = f"""
SELECT pickup_hour, PULocationID, hour(pickup_hour)::INTEGER AS hour_of_day,
  isodow(pickup_hour)::INTEGER AS day_of_week, month(pickup_hour)::INTEGER AS month,
  isodow(pickup_hour) >= 5 AS is_weekend, hour(pickup_hour) IN (7, 8, 9, 17, 18, 19) AS is_rush_hour
FROM ({DENSE_PANEL_SQL}) p
"""

CYCLICAL_FEATURES_SQL = f"""
SELECT pickup_hour, PULocationID, trip_count,
  sin(2 * pi() * hour(pickup_hour) / 24) AS hour_sin, cos(2 * pi() * hour(pickup_hour) / 24) AS hour_cos,
  sin(2 * pi() * isodow(pickup_hour) / 7) AS dow_sin, cos(2 * pi() * isodow(pickup_hour) / 7) AS dow_cos
FROM ({DENSE_PANEL_SQL}) p
"""

CROSS_SERIES_SUMMARY_SQL = f"""
SELECT pickup_hour, sum(trip_count)::BIGINT AS total_demand, avg(trip_count) AS avg_demand,
  stddev_samp(trip_count) AS std_demand, max(trip_count)::BIGINT AS peak_demand
FROM ({DENSE_PANEL_SQL}) p GROUP BY pickup_hour
"""

SEASONAL_PROFILE_SQL = f"""
SELECT PULocationID, hour_of_day, avg(trip_count) AS zone_hour_avg
FROM ({FEATURE_TABLE_SQL}) f
WHERE pickup_hour < TIMESTAMP '2025-06-01 00:00:00'
GROUP BY ALL
"""

DRIFT_BASELINE_SQL = f"""
SELECT sum(trip_count)::BIGINT AS total_demand, avg(trip_count) AS avg_demand,
  stddev_samp(trip_count) AS std_demand, max(trip_count)::BIGINT AS peak_demand
FROM ({FEATURE_TABLE_SQL}) f
WHERE pickup_hour < TIMESTAMP '2025-06-01 00:00:00'
GROUP BY pickup_hour
"""

TRAINING_SETS_SQL = f"""
WITH f AS (
  SELECT *, CASE WHEN pickup_hour >= TIMESTAMP '2025-06-01' THEN 'validation' ELSE 'train' END AS split
  FROM ({FEATURE_TABLE_SQL}) x WHERE pickup_hour < TIMESTAMP '2025-07-01'
),
prof AS (SELECT PULocationID, hour_of_day, avg(trip_count) AS zone_hour_avg
         FROM f WHERE split = 'train' GROUP BY ALL)
SELECT f.pickup_hour, f.PULocationID, f.trip_count, f.hour_of_day, f.day_of_week, f.month, f.is_weekend,
  f.is_rush_hour, f.lag_1h, f.lag_24h, f.lag_168h, f.rolling_mean_3h, f.rolling_mean_24h,
  f.rolling_mean_168h, f.rolling_std_24h, f.rolling_std_168h, prof.zone_hour_avg, f.split
FROM f LEFT JOIN prof USING (PULocationID, hour_of_day)
"""

_RETRAIN_WINDOWED_SQL = _WINDOWED_SQL.replace(
    f"FROM ({DENSE_PANEL_SQL}) p",
    f"FROM (SELECT * FROM ({DENSE_PANEL_SQL}) q WHERE pickup_hour < TIMESTAMP '2025-07-01' "
    f"OR pickup_hour <= TIMESTAMP '2025-10-19 23:00:00') p",
)

RETRAIN_TRAINING_SET_SQL = f"""
WITH f AS (
  SELECT pickup_hour, PULocationID, trip_count,
    hour(pickup_hour)::INTEGER AS hour_of_day, (isodow(pickup_hour) - 1)::INTEGER AS day_of_week,
    month(pickup_hour)::INTEGER AS month, isodow(pickup_hour) >= 6 AS is_weekend,
    hour(pickup_hour) IN (7, 8, 9, 17, 18, 19) AS is_rush_hour,
    lag_1h, lag_24h, lag_168h, rolling_mean_3h, rolling_mean_24h, rolling_mean_168h,
    rolling_std_24h, rolling_std_168h,
    CASE WHEN pickup_hour >= TIMESTAMP '2025-10-19 23:00:00' - INTERVAL 30 DAY THEN 'validation' ELSE 'train' END
      AS split
  FROM ({_RETRAIN_WINDOWED_SQL}) w WHERE rn > 168
),
prof AS (SELECT PULocationID, hour_of_day, avg(trip_count) AS zone_hour_avg
         FROM f WHERE split = 'train' GROUP BY ALL)
SELECT f.pickup_hour, f.PULocationID, f.trip_count, f.hour_of_day, f.day_of_week, f.month, f.is_weekend,
  f.is_rush_hour, f.lag_1h, f.lag_24h, f.lag_168h, f.rolling_mean_3h, f.rolling_mean_24h,
  f.rolling_mean_168h, f.rolling_std_24h, f.rolling_std_168h, prof.zone_hour_avg, f.split
FROM f LEFT JOIN prof USING (PULocationID, hour_of_day)
"""
