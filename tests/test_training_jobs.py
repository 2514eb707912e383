"""Training, promotion and scoring jobs end to end, on ten weeks of trips and with few trees."""

import datetime
import os
import shutil
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hourcast.config import FEATURE_COLUMNS, HISTORY_FEATURES, BoostingParams
from hourcast.operators.messages import accepted, decode_messages
from hourcast.plans import deliveries, lifecycle, residuals, trips
from tests.conftest import data_root

FEW_TREES = BoostingParams(max_trees=2, patience=1)
TRIGGER = "2025-07-06 23:00:00"
JUNE_ROWS = 263 * 30 * 24


@pytest.fixture(scope="module")
def folder(spark):
    source, folder = os.path.join(data_root(), "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    trips = spark.read.parquet(f"{source}/taxi_trips.parquet")
    trips.where("tpep_pickup_datetime between '2025-05-01' and '2025-07-07'").write.parquet(f"{folder}/taxi_trips.parquet")
    for name in ("demand_messages", "forecast_requests", "model_runs", "taxi_zones"):
        shutil.copy(f"{source}/{name}.parquet", folder)
    return folder


def current_rows(spark, folder):
    root = lifecycle.snapshot_root(spark, folder)
    return {name: lifecycle.read_snapshot(spark, root, name).count() for name in ("baseline", "profile")}


def test_retraining_when_a_month_is_delivered(spark, folder):
    first = deliveries.monthly_retrain(spark, folder, 7, FEW_TREES).first()
    changes = deliveries.update_panel(spark, folder, 7)
    assert changes.where("old_count is null").count() == first.added_zone_hours > 0
    assert changes.where("new_count > old_count").count() == first.revised_zone_hours
    before_holdout = trips.panel(spark, folder, range(1, 8)).where("pickup_hour < '2025-07-01 23:00:00'").count()
    assert str(first.trigger_ts) == "2025-07-31 23:00:00" and first.train_rows == before_holdout - 263 * 168
    assert first.promoted == (first.val_rmse < 0.95 * first.champion_rmse) == (first.model_version is not None)


def test_errors_like_those_of_the_holdout_are_no_drift(spark):
    errors = [-1.0, 0.0, 0.5, 2.0]
    holdout = spark.createDataFrame([(1, e) for e in errors] + [(2, 99.0)], "zone_id int, error double")
    weeks = [(datetime.date(2025, 7, 7), 1, 3, e) for e in errors] + [(datetime.date(2025, 7, 14), 1, 3, e + 1) for e in errors]
    rows = spark.createDataFrame(weeks, "week_start date, zone_id int, trip_count long, error double")
    same, moved = residuals.residual_report(rows, holdout).orderBy("week_start").collect()
    assert (same.distance, same.drifted, same.p10, same.p50, same.p90) == (0.0, False, -1.0, 0.0, 2.0)
    assert moved.distance == pytest.approx(1.0) and moved.drifted


def test_a_stop_between_snapshot_writes_leaves_the_old_pair(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    old, new = spark.range(3), spark.range(5)
    lifecycle.write_snapshots(spark, root, {"baseline": old, "profile": old})
    broken = new.select(F.raise_error(F.lit("stopped for the test")).alias("id"))
    with pytest.raises(Exception, match="stopped for the test"):
        lifecycle.write_snapshots(spark, root, {"baseline": new, "profile": broken})
    assert [lifecycle.read_snapshot(spark, root, n).count() for n in ("baseline", "profile")] == [3, 3]
    lifecycle.write_snapshots(spark, root, {"baseline": new, "profile": new})
    assert [lifecycle.read_snapshot(spark, root, n).count() for n in ("baseline", "profile")] == [5, 5]
    with pytest.raises(FileNotFoundError):
        lifecycle.read_snapshot(spark, f"{root}/none", "baseline")


def test_original_snapshot_is_read_without_a_current_one(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lifecycle.publish_snapshots(spark, root, "original", {"baseline": spark.range(2)})
    assert {r["copy"] for r in lifecycle.read_snapshot(spark, root, "baseline").collect()} == {"original"}


def test_loads_into_the_history_store_replace_zone_hours(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"

    def load(first: int, last: int, count: int) -> None:
        hours = spark.range(first, last).selectExpr(
            "1 as zone_id", "timestampadd(hour, int(id), timestamp_ntz'2025-07-01 00:00:00') as pickup_hour", f"bigint({count}) as trip_count")
        lifecycle.load_into_store(spark, root, hours)

    for bounds in ((0, 48, 1), (0, 48, 1), (12, 30, 2)):
        load(*bounds)
    got = lifecycle.read_store(spark, root).orderBy("pickup_hour").collect()
    assert [r.trip_count for r in got] == [1] * 12 + [2] * 18 + [1] * 18
    stored = spark.read.parquet(root)
    assert stored.count() == 48  # no second copy is kept
