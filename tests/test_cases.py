"""Hand-worked cases for the boundary and null rules of each operator."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from hourcast.functions import codec
from hourcast.functions.calendar import calendar_columns
from hourcast.operators import features as FE
from hourcast.operators import messages as M
from hourcast.operators import panel as P
from hourcast.session import cut_lineage
from hourcast.sources.tables import MESSAGE_SCHEMA, TRIP_SCHEMA

T = dt.datetime


def trip(ts, zone=1, dist=1.0, fare=10.0, pax=1, source="trips_2025-01.parquet"):
    return (2, ts, ts, pax, dist, zone, 5, 1, fare, 0.0, fare, "N", source)


def test_invalid_trips_are_dropped(spark):
    base = T(2025, 1, 1, 10, 5)
    rows = [trip(base), trip(None), trip(base, dist=0.0), trip(base, fare=-1.0), trip(base, fare=None),
            trip(base, zone=0), trip(base, zone=264), trip(T(2024, 12, 31, 23, 59, 59)),
            trip(base, zone=1, pax=None), trip(base, zone=263)]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    got = sorted((r.PULocationID, r.trip_count) for r in P.bucket_counts(df).collect())
    assert got == [(1, 2), (263, 1)]
    reasons = [r.reason for r in P.label_trips(df).collect()]
    assert reasons == [None, "null_pickup", "bad_distance", "bad_fare", "bad_fare", "bad_zone", "bad_zone",
                       "out_of_year", None, None]


def test_dense_panel_fills_every_zone_and_hour(spark):
    rows = [trip(T(2025, 1, 1, 0, 10)), trip(T(2025, 1, 1, 0, 50)), trip(T(2025, 1, 1, 2, 5)),
            trip(T(2025, 1, 1, 2, 59), zone=2)]
    counts = cut_lineage(P.bucket_counts(spark.createDataFrame(rows, TRIP_SCHEMA)))
    panel = P.dense_panel(counts, zone_min=1, zone_max=3)
    got = {(r.PULocationID, r.pickup_hour.hour): r.trip_count for r in panel.collect()}
    assert len(got) == 9
    assert [got[(1, h)] for h in range(3)] == [2, 0, 1]
    assert [got[(2, h)] for h in range(3)] == [0, 0, 1]
    assert [got[(3, h)] for h in range(3)] == [0, 0, 0]


def test_partial_counts_of_two_files_merge(spark):
    ts = T(2025, 1, 31, 23, 10)
    rows = [trip(ts)] * 3 + [trip(ts, source="trips_2025-02.parquet")]
    got = P.merge_partial_counts(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()
    assert [(r.trip_count, r.files) for r in got] == [(4, 2)]


def _series(spark, n):
    start = T(2025, 1, 6)
    rows = [(start + dt.timedelta(hours=i), 1, i) for i in range(n)]
    return spark.createDataFrame(rows, "pickup_hour timestamp_ntz, PULocationID int, trip_count bigint")


def test_lag_and_rolling_features_on_an_index_series(spark):
    feats = FE.build_features(_series(spark, 170)).orderBy("pickup_hour").collect()
    assert len(feats) == 2
    r = feats[0]
    assert (r.trip_count, r.lag_1h, r.lag_24h, r.lag_168h) == (168, 167.0, 144.0, 0.0)
    assert (r.rolling_mean_3h, r.rolling_mean_24h, r.rolling_mean_168h) == (166.0, 155.5, 83.5)
    assert r.rolling_std_24h == pytest.approx(7.071068, abs=1e-6)
    assert r.rolling_std_168h == pytest.approx(48.641546, abs=1e-6)


def test_partial_frames_and_full_frame_means(spark):
    s = _series(spark, 5)
    partial = FE.history_features(s).orderBy("pickup_hour").collect()[2]
    full = FE.rolling_mean_full(s).orderBy("pickup_hour").collect()[2]
    assert partial.rolling_mean_3h == 0.5 and partial.rolling_std_24h is None
    assert full.rolling_mean_3h is None


def test_future_counts_never_change_past_features(spark):
    a = FE.build_features(_series(spark, 200)).filter("pickup_hour < '2025-01-14'")
    later = _series(spark, 200).withColumn(
        "trip_count", F.when(F.col("pickup_hour") >= F.lit("2025-01-14").cast("timestamp_ntz"), 999)
        .otherwise(F.col("trip_count")))
    b = FE.build_features(later).filter("pickup_hour < '2025-01-14'")
    assert sorted(a.collect()) == sorted(b.collect())


def test_calendar_forms_of_a_friday(spark):
    df = spark.createDataFrame([(T(2025, 7, 4, 8), 1, 0)], "pickup_hour timestamp_ntz, PULocationID int, "
                                                              "trip_count bigint")
    iso = FE.calendar_iso(df).first()
    serving = df.select(*calendar_columns(F.col("pickup_hour"))).first()
    assert (iso.day_of_week, iso.is_weekend, iso.is_rush_hour) == (5, True, True)
    assert (serving.day_of_week, serving.is_weekend, serving.is_rush_hour) == (4, False, True)


def test_week_key_splits_new_year_but_window_does_not(spark):
    # Messages made up for the test.
    msgs = [("zone_demand", 0, i, T(2026, 1, 2), f'{{"zone_id":1,"pickup_hour":"{h}","trip_count":1}}'.encode())
            for i, h in enumerate(["2025-12-29T00:00:00", "2026-01-01T00:00:00"])]
    acc = M.accepted(M.decode_messages(spark.createDataFrame(msgs, MESSAGE_SCHEMA)))
    got = sorted((r.ref_year, r.ref_week, r.week_start) for r in M.week_keys(acc).collect())
    assert got == [(2025, 1, dt.date(2025, 12, 29)), (2026, 1, dt.date(2025, 12, 29))]


def test_message_encoding_and_store_key(spark):
    row = spark.range(1).select(
        codec.encode_message(F.lit(237), F.lit("2025-07-01 09:00:00").cast("timestamp_ntz"), F.lit(5)).alias("v"),
        codec.store_key(F.lit(237), F.lit("2025-07-01 09:00:00").cast("timestamp_ntz")).alias("k")).first()
    assert row.v == '{"zone_id":237,"pickup_hour":"2025-07-01T09:00:00","trip_count":5}'
    assert row.k == "zone:237:2025-07-01T09:00:00"


def test_clamp_round(spark):
    df = spark.createDataFrame([(-3.2,), (0.125,), (None,)], "p double")
    assert [r.c for r in df.select(codec.clamp_round(F.col("p")).alias("c")).collect()] == [0.0, 0.12, None]


def test_decode_rejects_each_kind_of_bad_message(spark):
    # Raw values made up for the test, one per rule, plus accepted variants.
    values = [
        b'{"zone_id": 237, "pickup_hour": "2025-07-01T09:00:00", "trip_count": 5}',
        b'{"trip_count": 5, "pickup_hour": "2025-07-01 09:00:00.5", "zone_id": 237, "note": "x"}',
        None, b"", b"null", b"heartbeat 2025-07-01T09:00:00", b'{"zone_id": 237, "pickup_hour": "2025-07-01T09',
        b"\xc3\x28", b'{"zone_id": 237, "pickup_hour": "2025-07-01T09:00:00"}',
        b'{"zone_id": 237, "pickup_hour": "2025-07-01T09:00:00", "trip_count": null}',
        b'{"zone_id": "237", "pickup_hour": "2025-07-01T09:00:00", "trip_count": 5}',
        b'{"zone_id": 237.0, "pickup_hour": "2025-07-01T09:00:00", "trip_count": 5}',
        b'{"zone_id": 237, "pickup_hour": 20250701, "trip_count": 5}',
        b'{"zone_id": 237, "pickup_hour": "2025-07-01T09:00:00Z", "trip_count": 5}',
        b'{"zone_id": 237, "pickup_hour": "2025-02-30T09:00:00", "trip_count": 5}',
        b'{"zone_id": 264, "pickup_hour": "2025-07-01T09:00:00", "trip_count": 5}',
        b'{"zone_id": 237, "pickup_hour": "2025-07-01T09:00:00", "trip_count": -1}',
    ]
    rows = [("zone_demand", 0, i, T(2025, 7, 1, 10), v) for i, v in enumerate(values)]
    got = M.decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("kafka_offset").collect()
    assert [r.reason for r in got] == [
        None, None, "malformed", "malformed", "malformed", "malformed", "malformed", "malformed",
        "missing_field", "missing_field", "bad_type", "bad_type", "bad_type", "bad_time", "bad_time",
        "out_of_range", "out_of_range"]
    assert got[1].pickup_hour == T(2025, 7, 1, 9, 0, 0, 500000) and got[1].zone_id == 237


def test_latest_publication_wins_and_replays_change_nothing(spark):
    # Messages made up for the test: a revision, a redelivery and a later replay.
    def msg(off, pub, count, part=0):
        v = f'{{"zone_id":5,"pickup_hour":"2025-07-01T09:00:00","trip_count":{count}}}'.encode()
        return ("zone_demand", part, off, pub, v)

    rows = [msg(0, T(2025, 7, 1, 10), 3), msg(1, T(2025, 7, 1, 12), 4), msg(2, T(2025, 7, 1, 12), 4)]
    acc = M.accepted(M.decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)))
    one = M.latest_counts(acc).first()
    assert (one.trip_count, one.messages) == (4, 3)
    replay = acc.unionByName(acc.filter("kafka_offset = 0"))
    assert M.latest_counts(replay).first().trip_count == 4
    rev = M.message_revisions(acc).first()
    assert (rev.first_count, rev.last_count, rev.counts) == (3, 4, 2)


def _state_machine(bits):
    counter, prev_calm, out = 0, False, []
    for d in bits:
        fired = False
        if d:
            counter += 1
            if counter >= 3:
                counter, fired = 0, True
            prev_calm = False
        else:
            if prev_calm:
                counter = 0
            prev_calm = True
        out.append((counter, fired))
    return out


def test_hour_arithmetic_ignores_the_session_time_zone(spark):
    from hourcast.functions.time import add_days, add_hours, floor_hour, hour_from_index, hour_index, \
        whole_minutes_between

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(T(2024, 3, 10, 2, 30), T(2024, 3, 10, 1, 59, 59)),
                                    (T(2024, 11, 3, 1, 30), T(2024, 11, 3, 1, 0))], "a timestamp_ntz, b timestamp_ntz")
        got = df.select(
            floor_hour(F.col("a")).alias("f"), hour_from_index(hour_index(F.col("a"))).alias("r"),
            add_hours(F.col("b"), 1).alias("h"), add_days(F.col("a"), -8).alias("d"),
            whole_minutes_between(F.col("b"), F.col("a")).alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [(r.f, r.r) for r in got] == [(T(2024, 3, 10, 2), T(2024, 3, 10, 2)), (T(2024, 11, 3, 1), T(2024, 11, 3, 1))]
    assert [r.h for r in got] == [T(2024, 3, 10, 2, 59, 59), T(2024, 11, 3, 2)]
    assert [r.d for r in got] == [T(2024, 3, 2, 2, 30), T(2024, 10, 26, 1, 30)]
    assert [r.m for r in got] == [30, 30]


def test_quartiles_do_not_depend_on_reused_exchanges(spark):
    from hourcast.operators.evaluate import describe_exact

    values = spark.range(5000).selectExpr("double(pmod(id * 7919, 5000)) as a", "double(id % 3) as b").repartition(7)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = {r.column_name: (r.q25, r.q50, r.q75) for r in describe_exact(values, ["a", "b"]).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert rows == {"a": (1249.0, 2499.0, 3749.0), "b": (0.0, 1.0, 2.0)}
