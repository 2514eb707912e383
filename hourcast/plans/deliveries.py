"""Jobs for a newly delivered monthly trip file: update the stored panel, then retrain from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import config as C
from hourcast.config import DEFAULT_BOOSTING, BoostingParams
from hourcast.functions.time import ntz
from hourcast.operators import panel as P
from hourcast.plans.training import retrain_and_promote, retrain_rows
from hourcast.plans.trips import DENSE_PANEL_SQL, read_panel_splits, write_panel_splits
from hourcast.session import cut_lineage, list_dirs, warehouse
from hourcast.sources import tables

COUNTS_SCHEMA = "pickup_hour timestamp_ntz, PULocationID int, trip_count bigint, month int"


def _folder(spark: SparkSession, data_dir: str) -> str:
    return f"{warehouse(spark, data_dir)}/deliveries"


def monthly_counts(spark: SparkSession, data_dir: str, month: int) -> DataFrame:
    """Trips per zone-hour in the files of months 1 to ``month``, one row for each file.

    Each file's counts are stored on their own. The trips of ``month`` are counted anew, and so replace an
    earlier delivery of it; of earlier months, only those not stored yet are read.
    """
    out = f"{_folder(spark, data_dir)}/counts"
    stored = {int(name.removeprefix("month=")) for name in list_dirs(spark, out) if name.startswith("month=")}
    wanted = [m for m in range(1, month + 1) if m == month or m not in stored]
    files = F.create_map(*[F.lit(v) for m in wanted for v in (tables.month_file_name(m), m)])
    trips = P.months_filter(tables.read_trips(spark, data_dir), wanted)
    counts = P.valid_pickups(trips).groupBy(C.BUCKET, C.SERIES, files[F.col("source_file")].alias("month")).agg(
        F.count(F.lit(1)).alias(C.TARGET))
    counts = cut_lineage(counts)
    counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(out)
    found = {r["month"] for r in counts.select("month").distinct().collect()}
    for empty in set(wanted) - found:  # a delivery without valid trips replaces an earlier one too
        counts.filter("false").drop("month").write.mode("overwrite").parquet(f"{out}/month={empty}")
    return spark.read.schema(COUNTS_SCHEMA).parquet(out).filter(F.col("month") <= month)


def panel_changes(earlier: DataFrame, delivered: DataFrame, updated: DataFrame) -> DataFrame:
    """The zone-hours of the ``updated`` panel that the ``delivered`` counts add to the ``earlier`` ones or raise."""
    span = P.time_bounds(earlier).first()
    known = F.lit(False)
    if span["first_hour"] is not None:
        known = F.col(C.BUCKET).between(ntz(str(span["first_hour"])), ntz(str(span["last_hour"])))
    added = delivered.select(C.BUCKET, C.SERIES, F.col(C.TARGET).alias("added"))
    changes = updated.join(added, [C.BUCKET, C.SERIES], "left").filter(~known | F.col("added").isNotNull())
    return changes.select(C.BUCKET, C.SERIES, F.when(known, F.col(C.TARGET) - F.col("added")).alias("old_count"),
                          F.col(C.TARGET).alias("new_count"))


def update_panel(spark: SparkSession, data_dir: str, month: int = 7) -> DataFrame:
    """Adds a month's trip file to the stored panel and returns the zone-hours that it adds or changes.

    ``old_count`` is null for hours that the panel did not reach. A second run for a month changes nothing.
    """
    counts = monthly_counts(spark, data_dir, month)
    updated = write_panel_splits(P.dense_panel(counts), f"{_folder(spark, data_dir)}/panel")
    return panel_changes(counts.filter(F.col("month") < month), counts.filter(F.col("month") == month), updated)


def monthly_retrain(spark: SparkSession, data_dir: str, month: int = 7,
                    params: BoostingParams = DEFAULT_BOOSTING) -> DataFrame:
    """Updates the panel with a month's trips, retrains from it as of the month's end and applies the promotion gate."""
    changes = update_panel(spark, data_dir, month).agg(
        F.count_if(F.col("old_count").isNull()).alias("added"), F.count("old_count").alias("revised")).first()
    following = dt.datetime(2025 + month // 12, month % 12 + 1, 1)
    trigger_ts = str(following - dt.timedelta(hours=1))
    rows = retrain_rows(spark, data_dir, trigger_ts, read_panel_splits(spark, f"{_folder(spark, data_dir)}/panel"))
    run = retrain_and_promote(spark, data_dir, trigger_ts, params, rows=rows, key=f"month-{month}")
    return run.select("trigger_ts", F.lit(changes["added"]).alias("added_zone_hours"),
                      F.lit(changes["revised"]).alias("revised_zone_hours"), "train_rows", "val_rows", "val_rmse",
                      "champion_rmse", "promoted", "model_version")


# Reference SQL (DuckDB dialect, tables registered as views under their names).

_FILES = [tables.month_file_name(m) for m in range(1, 13)]


def _panel_sql(months: int) -> str:
    """The dense panel of the first ``months`` monthly files."""
    first = ", ".join(f"'{name}'" for name in _FILES[:months])
    return f"WITH taxi_trips AS (SELECT * FROM main.taxi_trips WHERE source_file IN ({first})) SELECT * FROM ({DENSE_PANEL_SQL}) d"


UPDATE_PANEL_SQL = f"""
SELECT n.pickup_hour, n.PULocationID, o.trip_count AS old_count, n.trip_count AS new_count
FROM ({_panel_sql(7)}) n LEFT JOIN ({_panel_sql(6)}) o
  ON o.pickup_hour = n.pickup_hour AND o.PULocationID = n.PULocationID
WHERE o.trip_count IS DISTINCT FROM n.trip_count
"""
