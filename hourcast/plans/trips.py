"""Jobs over the raw trip files: scans, quality reports and the dense panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import config as C
from hourcast.operators import panel as P
from hourcast.session import cut_lineage, fingerprint, path_exists, warehouse
from hourcast.sources import tables


def scan_months(spark: SparkSession, data_dir: str, months: Sequence[int] = (7, 8, 9)) -> DataFrame:
    """Trip rows of the chosen monthly files under their working names, unfiltered."""
    return tables.scan_months(tables.read_trips(spark, data_dir), months)


def trip_rejects(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Every trip labelled with the first rule it breaks (null when it counts).

    One pass over the trips writes the accepted ones and a quarantine of the rejected ones with their
    reason, as the two partitions of ``outcome``; the labelled rows are then read back from both.
    """
    labelled = P.label_trips(tables.read_trips(spark, data_dir))
    if not write:
        return labelled
    out = f"{warehouse(spark, data_dir)}/labelled_trips"
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantine")
    labelled.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out)
    return spark.read.schema(labelled.schema).parquet(out).select(*labelled.columns)


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact duplicate rows per delivered file and rejection reason."""
    return P.trip_quality_report(tables.read_trips(spark, data_dir))


def late_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per file and pickup month, flagging trips filed in a later month's file."""
    return P.late_trip_report(tables.read_trips(spark, data_dir))


def bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per zone and hour where at least one occurred."""
    return P.bucket_counts(tables.read_trips(spark, data_dir))


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file zone-hour counts merged into one row per zone-hour."""
    return P.merge_partial_counts(tables.read_trips(spark, data_dir))


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last valid pickup hour and the number of hours they span."""
    return P.time_bounds(P.valid_pickups(tables.read_trips(spark, data_dir)))


def panel(spark: SparkSession, data_dir: str, months: Sequence[int] | None = tuple(range(1, 13))) -> DataFrame:
    """The dense zone x hour panel of valid pickups (not written).

    Trips are scanned once: their sparse counts are checkpointed, and both
    the grid bounds and the panel read the checkpoint.
    """
    trips = P.months_filter(tables.read_trips(spark, data_dir), months)
    counts = cut_lineage(P.bucket_counts(trips))
    return P.dense_panel(counts)


def stored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense panel, computed once for the trip files as they are now and then read back from storage."""
    out = f"{warehouse(spark, data_dir)}/panel_of_files/{fingerprint(spark, data_dir, ['taxi_trips'])}"
    if not path_exists(spark, f"{out}/_SUCCESS"):
        panel(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def build_panel(spark: SparkSession, data_dir: str, months: Sequence[int] | None = tuple(range(1, 13)),
                stream_start: str = C.STREAM_START) -> DataFrame:
    """Raw monthly files -> dense panel, written as a history and a stream split.

    Both splits are overwritten on every run.  The returned frame reads the
    written splits back, so later steps start from stored data.
    """
    return write_panel_splits(panel(spark, data_dir, months), f"{warehouse(spark, data_dir)}/panel", stream_start)


def write_panel_splits(full: DataFrame, out: str, stream_start: str = C.STREAM_START) -> DataFrame:
    """Replaces the panel's history and stream split below ``out`` and reads both back."""
    history, stream = P.split_by_time(full, stream_start)
    # Sorted by hour within each file, so row-group statistics let time filters skip data.
    history.sortWithinPartitions(C.BUCKET, C.SERIES).write.mode("overwrite").parquet(f"{out}/history")
    stream.sortWithinPartitions(C.BUCKET, C.SERIES).write.mode("overwrite").parquet(f"{out}/stream")
    return read_panel_splits(full.sparkSession, out)


def read_panel_splits(spark: SparkSession, panel_dir: str) -> DataFrame:
    schema = "pickup_hour timestamp_ntz, PULocationID int, trip_count bigint"
    return spark.read.schema(schema).parquet(f"{panel_dir}/history").unionByName(
        spark.read.schema(schema).parquet(f"{panel_dir}/stream")
    )


def zone_borough_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per hour, borough and service zone, hours without trips included, with the number of zones behind them.

    Boroughs and service zones are taken as they are written; zones without an entry form a group of nulls.
    """
    places = tables.read_table(spark, data_dir, "taxi_zones").select(
        F.col("LocationID").alias(C.SERIES), F.col("Borough").alias("borough"), "service_zone")
    return panel(spark, data_dir).join(places, C.SERIES, "left").groupBy(C.BUCKET, "borough", "service_zone").agg(
        F.count(F.lit(1)).alias("zones"), F.sum(C.TARGET).alias("trip_count"))


# Reference SQL (DuckDB dialect, tables registered as views under their names).

VALID_TRIPS_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS pickup_hour, PULocationID, source_file
FROM taxi_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2026-01-01 00:00:00'
  AND trip_distance > 0 AND fare_amount > 0
  AND PULocationID BETWEEN 1 AND 263
"""

BUCKET_COUNTS_SQL = f"""
SELECT pickup_hour, PULocationID, count(*)::BIGINT AS trip_count
FROM ({VALID_TRIPS_SQL}) v
GROUP BY pickup_hour, PULocationID
"""

MERGE_PARTIAL_COUNTS_SQL = f"""
WITH per_file AS (
  SELECT source_file, pickup_hour, PULocationID, count(*) AS n
  FROM ({VALID_TRIPS_SQL}) v GROUP BY ALL
)
SELECT pickup_hour, PULocationID, sum(n)::BIGINT AS trip_count, count(*)::INTEGER AS files
FROM per_file GROUP BY pickup_hour, PULocationID
"""

TIME_BOUNDS_SQL = f"""
SELECT min(pickup_hour)::TIMESTAMP AS first_hour, max(pickup_hour)::TIMESTAMP AS last_hour,
       coalesce(date_diff('hour', min(pickup_hour), max(pickup_hour)) + 1, 0)::BIGINT AS hours
FROM ({VALID_TRIPS_SQL}) v
"""

DENSE_PANEL_SQL = f"""
WITH valid AS (
  SELECT * FROM ({VALID_TRIPS_SQL}) v
  WHERE source_file IN ('trips_2025-01.parquet', 'trips_2025-02.parquet', 'trips_2025-03.parquet',
    'trips_2025-04.parquet', 'trips_2025-05.parquet', 'trips_2025-06.parquet', 'trips_2025-07.parquet',
    'trips_2025-08.parquet', 'trips_2025-09.parquet', 'trips_2025-10.parquet', 'trips_2025-11.parquet',
    'trips_2025-12.parquet')
),
counts AS (SELECT pickup_hour, PULocationID, count(*) AS n FROM valid GROUP BY ALL),
hours AS (
  SELECT unnest(generate_series(min(pickup_hour), max(pickup_hour), INTERVAL 1 HOUR)) AS pickup_hour
  FROM valid
),
zones AS (SELECT unnest(generate_series(1, 263))::INTEGER AS PULocationID)
SELECT h.pickup_hour, z.PULocationID, coalesce(c.n, 0)::BIGINT AS trip_count
FROM hours h CROSS JOIN zones z
LEFT JOIN counts c ON c.pickup_hour = h.pickup_hour AND c.PULocationID = z.PULocationID
"""

SCAN_MONTHS_SQL = """
SELECT tpep_pickup_datetime AS pickup_dt, tpep_dropoff_datetime AS dropoff_dt, PULocationID,
       trip_distance, passenger_count, fare_amount, total_amount
FROM taxi_trips
WHERE source_file IN ('trips_2025-07.parquet', 'trips_2025-08.parquet', 'trips_2025-09.parquet')
"""

TRIP_REASON_SQL = """
CASE
  WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup'
  WHEN tpep_pickup_datetime < TIMESTAMP '2025-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2026-01-01'
    THEN 'out_of_year'
  WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'bad_distance'
  WHEN fare_amount IS NULL OR fare_amount <= 0 THEN 'bad_fare'
  WHEN PULocationID IS NULL OR PULocationID NOT BETWEEN 1 AND 263 THEN 'bad_zone'
END
"""

TRIP_REJECTS_SQL = f"SELECT *, {TRIP_REASON_SQL} AS reason FROM taxi_trips"

TRIP_QUALITY_REPORT_SQL = f"""
WITH labelled AS (SELECT *, coalesce({TRIP_REASON_SQL}, 'valid') AS reason FROM taxi_trips)
SELECT l.source_file, l.reason, l.n::BIGINT AS rows, (l.n - d.distinct_rows)::BIGINT AS duplicate_rows
FROM (SELECT source_file, reason, count(*) AS n FROM labelled GROUP BY ALL) l
JOIN (SELECT source_file, reason, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM labelled) GROUP BY ALL) d
  USING (source_file, reason)
"""

LATE_TRIP_REPORT_SQL = f"""
SELECT source_file, date_trunc('month', pickup_hour)::DATE AS pickup_month, count(*)::BIGINT AS trips,
       date_trunc('month', pickup_hour)::DATE
         IS DISTINCT FROM strptime(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) || '-01', '%Y-%m-%d')::DATE
         AS misfiled
FROM ({VALID_TRIPS_SQL}) v GROUP BY ALL
"""

ZONE_BOROUGH_DEMAND_SQL = f"""
SELECT pickup_hour, Borough AS borough, service_zone, count(*)::BIGINT AS zones, sum(trip_count)::BIGINT AS trip_count
FROM ({DENSE_PANEL_SQL}) p LEFT JOIN taxi_zones z ON z.LocationID = p.PULocationID
GROUP BY ALL
"""
