"""Properties of jobs without a single exact answer: approximate quartiles and snapshot copies."""

import os

import duckdb

from hourcast.plans import evaluation, features, lifecycle
from tests.conftest import data_root


def test_approximate_quartiles_are_within_the_rank_bound(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    got = {r.column_name: r for r in evaluation.describe_table_approx(spark, data_dir).collect()}
    con = duckdb.connect()
    path = os.path.join(data_dir, "taxi_trips.parquet")
    for col in evaluation.TRIP_NUMERIC_COLUMNS:
        r = got[col]
        n = con.execute(f"SELECT count({col}) FROM '{path}'").fetchone()[0]
        assert r["count"] == n
        assert r["min"] <= r.q25 <= r.q50 <= r.q75 <= r["max"]
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            below, upto = con.execute(
                f"SELECT count(*) FILTER (WHERE {col} < {q}), count(*) FILTER (WHERE {col} <= {q}) FROM '{path}'"
            ).fetchone()
            target, slack = p * n, 0.001 * n
            assert below + 1 - slack <= target + 1 and upto + slack >= target


def test_snapshot_copies(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    first = {(r.snapshot, r.copy): r for r in lifecycle.save_reference_snapshots(spark, data_dir).collect()}
    second = {(r.snapshot, r.copy): r for r in lifecycle.save_reference_snapshots(spark, data_dir).collect()}
    n_base = features.drift_baseline(spark, data_dir).count()
    n_prof = features.seasonal_profile(spark, data_dir).count()
    assert first[("baseline", "current")].rows == n_base and first[("profile", "original")].rows == n_prof
    assert second[("baseline", "current")].written
    # 'original' is written by the first run at the latest; later runs leave it untouched.
    assert not second[("baseline", "original")].written and not second[("profile", "original")].written
    loaded = lifecycle.load_reference_snapshot(spark, data_dir)
    assert loaded.count() == n_base and {r.copy for r in loaded.select("copy").distinct().collect()} == {"current"}


def test_gap_filling_preserves_the_total(spark):
    from pyspark.sql import functions as F

    from hourcast.operators import panel as P
    from hourcast.plans import trips
    from hourcast.sources import tables

    data_dir = os.path.join(data_root(), "odd")
    raw = tables.read_trips(spark, data_dir)
    months = [f"trips_2025-{m:02d}.parquet" for m in range(1, 13)]
    valid = raw.filter(P.is_valid_trip() & F.col("source_file").isin(months)).count()
    panel = trips.panel(spark, data_dir)
    row = panel.agg(F.sum("trip_count").alias("s"), F.count(F.lit(1)).alias("n"),
                    F.countDistinct("pickup_hour").alias("h"), F.min("PULocationID").alias("lo"),
                    F.max("PULocationID").alias("hi")).first()
    assert row.s == valid
    assert row.n == 263 * row.h and (row.lo, row.hi) == (1, 263)


def test_features_do_not_depend_on_partitioning_or_row_order(spark):
    from pyspark.sql import functions as F

    from hourcast.operators import features as FE
    from hourcast.plans import trips

    panel = trips.panel(spark, os.path.join(data_root(), "sf0.001")).filter(F.col("PULocationID") <= 40).cache()
    a = FE.build_features(panel)
    b = FE.build_features(panel.repartition(13, F.rand(7)).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_published_messages_decode_back_to_the_stream_split(spark):
    from pyspark.sql import functions as F

    from hourcast.operators import messages as M
    from hourcast.plans import messages, trips

    data_dir = os.path.join(data_root(), "sf0.001")
    published = messages.publish_messages(spark, data_dir)
    raw = published.select(
        F.lit("zone_demand").alias("topic"), F.lit(0).alias("kafka_partition"), F.col("seq").alias("kafka_offset"),
        F.lit("2026-01-01 00:00:00").cast("timestamp_ntz").alias("published_at"),
        F.col("value").cast("binary").alias("value"))
    decoded = M.decode_messages(raw)
    assert decoded.filter(F.col("reason").isNotNull()).count() == 0
    got = decoded.select(F.col("zone_id").alias("PULocationID"), "pickup_hour", "trip_count")
    split = trips.panel(spark, data_dir).filter(F.col("pickup_hour") >= F.lit("2025-07-01").cast("timestamp_ntz"))
    want = split.select("PULocationID", "pickup_hour", "trip_count")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert published.agg(F.min("seq"), F.max("seq"), F.count(F.lit(1))).first() == (1, want.count(), want.count())
