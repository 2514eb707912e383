"""Jobs that evaluate forecasts and describe tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import config as C
from hourcast.functions.time import ntz
from hourcast.operators import evaluate as EV
from hourcast.plans.features import FEATURE_TABLE_SQL, TRAINING_SETS_SQL, features, training_sets
from hourcast.plans.trips import DENSE_PANEL_SQL, panel
from hourcast.session import warehouse
from hourcast.sources import tables

TRIP_NUMERIC_COLUMNS = ("VendorID", "passenger_count", "trip_distance", "PULocationID", "DOLocationID",
                        "payment_type", "fare_amount", "tip_amount", "total_amount")


def validation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the first model's validation month (June), warm-up dropped."""
    lo, hi = ntz(C.VALIDATION_START), ntz(C.STREAM_START)
    return features(spark, data_dir).filter((F.col(C.BUCKET) >= lo) & (F.col(C.BUCKET) < hi))


def naive_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each validation zone-hour with the 1-, 24- and 168-hour lag forecasts beside the actual."""
    return EV.naive_forecasts(validation_rows(spark, data_dir))


def naive_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the three lag forecasts: the bar a trained model must clear."""
    return EV.naive_baselines(validation_rows(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and non-zero MAPE of each naive forecaster on the validation rows."""
    return EV.forecaster_metrics(naive_forecasts(spark, data_dir))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the first model's training and validation sets."""
    return EV.split_sizes(training_sets(spark, data_dir))


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, nulls, mean, std, extremes and exact quartiles of each numeric trip column."""
    return EV.describe_exact(tables.read_trips(spark, data_dir), TRIP_NUMERIC_COLUMNS)


def describe_table_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same description with approximate quartiles, for tables too large for exact ranks."""
    return EV.describe_approx(tables.read_trips(spark, data_dir), TRIP_NUMERIC_COLUMNS)


def forecast_trace(spark: SparkSession, data_dir: str, zone: int | None = None) -> DataFrame:
    """First week of validation hours per zone, actual beside the 168-hour-lag forecast.

    With ``zone`` set, only that zone; a zone without validation rows raises.
    """
    fc = naive_forecasts(spark, data_dir)
    if zone is not None:
        fc = fc.filter(F.col(C.SERIES) == int(zone))
        if fc.isEmpty():
            raise ValueError(f"zone {zone} has no validation rows")
    return EV.forecast_trace(fc)


def slice_rows(spark: SparkSession, data_dir: str, offset: int = 1000, n: int = 50) -> DataFrame:
    """Rows ``offset+1 .. offset+n`` of the panel in (hour, zone) order."""
    return EV.slice_dense_panel(panel(spark, data_dir), offset, n)


def check_feature_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the declared feature contract per feature, over both splits."""
    return EV.check_feature_contract(training_sets(spark, data_dir))


def log_run(spark: SparkSession, data_dir: str, run_name: str = "naive-lag-168",
            forecaster: str = "lag_168h") -> DataFrame:
    """Evaluates a forecaster on the validation split and appends one run record.

    The record is one row of metrics, so it is collected, appended to the
    run log (earlier records are never rewritten) and returned.
    """
    rows = training_sets(spark, data_dir)
    sizes = EV.split_sizes(rows).first()
    val = rows.filter(F.col("split") == "validation")
    y, p = F.col(C.TARGET), F.col(forecaster)
    m = val.agg(
        EV.rmse(y, p).alias("val_rmse"), EV.mae(y, p).alias("val_mae"), EV.mape_nonzero(y, p).alias("val_mape"),
        *[EV.rmse(y, F.col(f"lag_{n}h")).alias(f"baseline_rmse_lag_{n}h") for n in C.LAGS],
    ).first()
    record = {
        "run_name": run_name, "train_rows": sizes["train_rows"], "val_rows": sizes["val_rows"],
        "n_features": len(C.FEATURE_COLUMNS), **m.asDict(),
    }
    return append_run_record(spark, warehouse(spark, data_dir), record)


RUN_LOG_SCHEMA = (
    "run_name string, train_rows bigint, val_rows bigint, n_features int, val_rmse double, "
    "val_mae double, val_mape double, baseline_rmse_lag_1h double, baseline_rmse_lag_24h double, "
    "baseline_rmse_lag_168h double"
)


def append_run_record(spark: SparkSession, wh: str, record: dict) -> DataFrame:
    df = spark.createDataFrame([record], RUN_LOG_SCHEMA)
    df.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(f"{wh}/run_log")
    return df


# Reference SQL (DuckDB dialect, tables registered as views under their names).

NAIVE_FORECASTS_SQL = f"""
SELECT pickup_hour, PULocationID, trip_count AS actual, lag_1h AS pred_lag_1h, lag_24h AS pred_lag_24h,
  lag_168h AS pred_lag_168h
FROM ({FEATURE_TABLE_SQL}) f
WHERE pickup_hour >= TIMESTAMP '2025-06-01' AND pickup_hour < TIMESTAMP '2025-07-01'
"""

NAIVE_BASELINES_SQL = f"""
SELECT sqrt(avg((actual - pred_lag_1h) ^ 2)) AS naive_rmse_lag_1h,
  sqrt(avg((actual - pred_lag_24h) ^ 2)) AS naive_rmse_lag_24h,
  sqrt(avg((actual - pred_lag_168h) ^ 2)) AS naive_rmse_lag_168h, count(*)::BIGINT AS rows
FROM ({NAIVE_FORECASTS_SQL}) n
"""

FORECAST_METRICS_SQL = f"""
WITH n AS ({NAIVE_FORECASTS_SQL}),
long AS (
  SELECT 'lag_1h' AS forecaster, actual, pred_lag_1h AS pred FROM n
  UNION ALL SELECT 'lag_24h', actual, pred_lag_24h FROM n
  UNION ALL SELECT 'lag_168h', actual, pred_lag_168h FROM n
)
SELECT forecaster, sqrt(avg((actual - pred) ^ 2)) AS rmse, avg(abs(actual - pred)) AS mae,
  avg(CASE WHEN actual <> 0 THEN abs(actual - pred) / abs(actual) END) AS mape,
  count(*)::BIGINT AS rows, count(*) FILTER (WHERE actual <> 0)::BIGINT AS nonzero_rows
FROM long GROUP BY forecaster
"""

SPLIT_SIZES_SQL = f"""
SELECT count(*) FILTER (WHERE split = 'train')::BIGINT AS train_rows,
  count(*) FILTER (WHERE split = 'validation')::BIGINT AS val_rows,
  count(*)::BIGINT AS total_rows, 15 AS n_features,
  count(DISTINCT PULocationID) FILTER (WHERE split = 'train')::BIGINT AS n_zones
FROM ({TRAINING_SETS_SQL}) t
"""

_DESCRIBE_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c}::DOUBLE AS value FROM taxi_trips" for c in TRIP_NUMERIC_COLUMNS
)

DESCRIBE_TABLE_SQL = f"""
WITH long AS ({_DESCRIBE_LONG}),
ranked AS (
  SELECT column_name, value,
    count(*) OVER (PARTITION BY column_name ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rnk,
    count(*) OVER (PARTITION BY column_name) AS n
  FROM long WHERE value IS NOT NULL
),
q AS (
  SELECT column_name, min(value) FILTER (WHERE rnk >= 0.25 * n) AS q25,
    min(value) FILTER (WHERE rnk >= 0.5 * n) AS q50, min(value) FILTER (WHERE rnk >= 0.75 * n) AS q75
  FROM ranked GROUP BY column_name
),
m AS (
  SELECT column_name, count(value)::BIGINT AS count, count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_count,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max
  FROM long GROUP BY column_name
)
SELECT m.column_name, count, null_count, mean, std, min, q25, q50, q75, max
FROM m LEFT JOIN q USING (column_name)
"""

FORECAST_TRACE_SQL = f"""
SELECT PULocationID, step::INTEGER AS step, pickup_hour, actual, pred_lag_168h AS predicted,
  hour(pickup_hour) IN (7, 8, 9, 17, 18, 19) AS is_rush_hour
FROM (SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY pickup_hour) AS step
      FROM ({NAIVE_FORECASTS_SQL}) n) t
WHERE step <= 168
"""

SLICE_ROWS_SQL = f"""
SELECT row_number, pickup_hour, PULocationID, trip_count
FROM (SELECT row_number() OVER (ORDER BY pickup_hour, PULocationID)::BIGINT AS row_number, *
      FROM ({DENSE_PANEL_SQL}) p) t
WHERE row_number BETWEEN 1001 AND 1050
"""

_CONTRACT_ROWS = [
    (1, "hour_of_day", "int", 0, 23), (2, "day_of_week", "int", 0, 6), (3, "month", "int", 1, 12),
    (4, "is_weekend", "boolean", None, None), (5, "is_rush_hour", "boolean", None, None),
    (6, "lag_1h", "double", 0, None), (7, "lag_24h", "double", 0, None), (8, "lag_168h", "double", 0, None),
    (9, "rolling_mean_3h", "double", 0, None), (10, "rolling_mean_24h", "double", 0, None),
    (11, "rolling_mean_168h", "double", 0, None), (12, "rolling_std_24h", "double", 0, None),
    (13, "rolling_std_168h", "double", 0, None), (14, "zone_hour_avg", "double", 0, None),
    (15, "PULocationID", "int", 1, 263),
]

CHECK_FEATURE_CONTRACT_SQL = "WITH t AS (" + TRAINING_SETS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT {pos} AS position, '{name}' AS feature, '{typ}' AS expected_type, true AS present, "
    f"count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS nulls, "
    + (f"count(*) FILTER (WHERE {name} < {lo})::BIGINT" if lo is not None else "0::BIGINT") + " AS below_min, "
    + (f"count(*) FILTER (WHERE {name} > {hi})::BIGINT" if hi is not None else "0::BIGINT") + " AS above_max FROM t"
    for pos, name, typ, lo, hi in _CONTRACT_ROWS
)

LOG_RUN_SQL = f"""
WITH t AS ({TRAINING_SETS_SQL}), v AS (SELECT * FROM t WHERE split = 'validation')
SELECT 'naive-lag-168' AS run_name,
  (SELECT count(*) FROM t WHERE split = 'train')::BIGINT AS train_rows,
  (SELECT count(*) FROM v)::BIGINT AS val_rows, 15 AS n_features,
  sqrt(avg((trip_count - lag_168h) ^ 2)) AS val_rmse, avg(abs(trip_count - lag_168h)) AS val_mae,
  avg(CASE WHEN trip_count <> 0 THEN abs(trip_count - lag_168h) / abs(trip_count) END) AS val_mape,
  sqrt(avg((trip_count - lag_1h) ^ 2)) AS baseline_rmse_lag_1h,
  sqrt(avg((trip_count - lag_24h) ^ 2)) AS baseline_rmse_lag_24h,
  sqrt(avg((trip_count - lag_168h) ^ 2)) AS baseline_rmse_lag_168h
FROM v
"""
