"""From raw trips to the dense zone x hour panel.

The panel has one row for every zone of the domain and every hour between
the first and the last valid pickup, with 0 where nothing happened.  Its size
is zones x hours, independent of how many trips arrive, so the expensive
part is the scan and the partial aggregation of trips, which Spark runs
map-side before the only shuffle on (hour, zone).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import config as C
from hourcast.functions.time import floor_hour, hour_from_index, hour_index, ntz

# Rejection reasons of a trip, in the order the rules are checked.
REJECT_REASONS = ("null_pickup", "out_of_year", "bad_distance", "bad_fare", "bad_zone")


def reject_reason(
    year_start: str = C.YEAR_START,
    year_end: str = C.YEAR_END,
    zone_min: int = C.ZONE_MIN,
    zone_max: int = C.ZONE_MAX,
) -> Column:
    """The first rule a raw trip breaks, or null for a trip that counts as demand."""
    ts = F.col("tpep_pickup_datetime")
    return (
        F.when(ts.isNull(), F.lit("null_pickup"))
        .when((ts < ntz(year_start)) | (ts >= ntz(year_end)), F.lit("out_of_year"))
        .when(F.col("trip_distance").isNull() | (F.col("trip_distance") <= 0), F.lit("bad_distance"))
        .when(F.col("fare_amount").isNull() | (F.col("fare_amount") <= 0), F.lit("bad_fare"))
        .when(
            F.col("PULocationID").isNull() | ~F.col("PULocationID").between(zone_min, zone_max),
            F.lit("bad_zone"),
        )
    )


def is_valid_trip(
    year_start: str = C.YEAR_START,
    year_end: str = C.YEAR_END,
    zone_min: int = C.ZONE_MIN,
    zone_max: int = C.ZONE_MAX,
) -> Column:
    """Predicate of a valid trip, written as plain comparisons so Parquet can use it.

    Comparisons with null are not true, so a null in any tested column drops
    the row, and the half-open time range is pushed down to the scan.
    """
    ts = F.col("tpep_pickup_datetime")
    return (
        (ts >= ntz(year_start))
        & (ts < ntz(year_end))
        & (F.col("trip_distance") > 0)
        & (F.col("fare_amount") > 0)
        & (F.col("PULocationID") >= zone_min)
        & (F.col("PULocationID") <= zone_max)
    )


def label_trips(trips: DataFrame) -> DataFrame:
    """Every trip with ``reason``: null when valid, else the first failing rule."""
    return trips.withColumn("reason", reject_reason())


def valid_pickups(trips: DataFrame) -> DataFrame:
    """Valid trips as (pickup_hour, PULocationID[, source_file]) rows."""
    cols = [floor_hour(F.col("tpep_pickup_datetime")).alias(C.BUCKET), F.col(C.SERIES)]
    if "source_file" in trips.columns:
        cols.append(F.col("source_file"))
    return trips.filter(is_valid_trip()).select(*cols)


def bucket_counts(trips: DataFrame) -> DataFrame:
    """Valid trips per (hour, zone), only where at least one trip occurred."""
    return (
        valid_pickups(trips)
        .groupBy(C.BUCKET, C.SERIES)
        .agg(F.count(F.lit(1)).alias(C.TARGET))
    )


def merge_partial_counts(trips: DataFrame) -> DataFrame:
    """Counts per file and zone-hour, merged so each zone-hour is one row.

    ``files`` says how many delivered files contributed to a zone-hour; more
    than one means month-end trips were filed in the next month's file.
    """
    per_file = (
        valid_pickups(trips)
        .groupBy("source_file", C.BUCKET, C.SERIES)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_file.groupBy(C.BUCKET, C.SERIES).agg(
        F.sum("n").alias(C.TARGET), F.count(F.lit(1)).cast("int").alias("files")
    )


def time_bounds(counts: DataFrame) -> DataFrame:
    """First and last hour holding a valid pickup, and the hours between them, inclusive.

    ``counts`` is any frame with a ``pickup_hour`` column (valid pickups or
    their counts); the bounds of the counts equal those of the trips, and
    reading them from the counts avoids a second scan of the trips.
    """
    b = counts.agg(F.min(C.BUCKET).alias("first_hour"), F.max(C.BUCKET).alias("last_hour"))
    hours = F.coalesce(
        hour_index(F.col("last_hour")) - hour_index(F.col("first_hour")) + 1, F.lit(0)
    ).cast("long")
    return b.select("first_hour", "last_hour", hours.alias("hours"))


def hour_zone_grid(
    spark: SparkSession,
    first_hour_index: int,
    n_hours: int,
    zone_min: int = C.ZONE_MIN,
    zone_max: int = C.ZONE_MAX,
) -> DataFrame:
    """Every (hour, zone) of the domain, generated in parallel from one id range.

    Row ``i`` is hour ``i // zones`` and zone ``zone_min + i % zones``, so the
    grid needs neither a cross join nor a driver-side list; its partitions
    are sized from the number of cells.
    """
    n_zones = zone_max - zone_min + 1
    cells = max(n_hours, 0) * n_zones
    parts = max(1, min(cells // 500_000 + 1, 4096))
    ids = spark.range(0, cells, numPartitions=parts)
    return ids.select(
        hour_from_index(F.lit(first_hour_index) + F.floor(F.col("id") / n_zones)).alias(C.BUCKET),
        (F.lit(zone_min) + F.col("id") % n_zones).cast("int").alias(C.SERIES),
    )


def dense_panel(
    counts: DataFrame,
    zone_min: int = C.ZONE_MIN,
    zone_max: int = C.ZONE_MAX,
) -> DataFrame:
    """Gap-free panel from sparse (hour, zone) counts.

    The bounds come from the counts (one tiny aggregate).  The zero grid and
    the counts are unioned and summed per key, one hash aggregation instead
    of a sort-merge outer join.  ``counts`` should be materialised (see
    :func:`hourcast.session.cut_lineage`) since it is read twice.
    """
    spark = counts.sparkSession
    b = counts.agg(
        F.min(hour_index(F.col(C.BUCKET))).alias("lo"),
        F.max(hour_index(F.col(C.BUCKET))).alias("hi"),
    ).first()
    if b["lo"] is None:
        n_hours, lo = 0, 0
    else:
        lo, n_hours = int(b["lo"]), int(b["hi"]) - int(b["lo"]) + 1
    grid = hour_zone_grid(spark, lo, n_hours, zone_min, zone_max).withColumn(
        C.TARGET, F.lit(0).cast("long")
    )
    in_domain = counts.filter(F.col(C.SERIES).between(zone_min, zone_max)).select(
        C.BUCKET, C.SERIES, F.col(C.TARGET).cast("long").alias(C.TARGET)
    )
    return (
        grid.unionByName(in_domain)
        .groupBy(C.BUCKET, C.SERIES)
        .agg(F.sum(C.TARGET).cast("long").alias(C.TARGET))
    )


def split_by_time(df: DataFrame, cutoff: str, column: str = C.BUCKET) -> tuple[DataFrame, DataFrame]:
    """Rows before ``cutoff`` and rows at or after it."""
    c = ntz(cutoff)
    return df.filter(F.col(column) < c), df.filter(F.col(column) >= c)


def late_trip_report(trips: DataFrame) -> DataFrame:
    """Valid trips per delivered file and pickup month; flags trips filed in another month's file."""
    file_month = F.to_date(
        F.concat(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1), F.lit("-01"))
    )
    return (
        trips.filter(is_valid_trip())
        .select("source_file", F.trunc(F.col("tpep_pickup_datetime").cast("date"), "month").alias("pickup_month"))
        .groupBy("source_file", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            "source_file",
            "pickup_month",
            "trips",
            (~F.col("pickup_month").eqNullSafe(file_month)).alias("misfiled"),
        )
    )


def trip_quality_report(trips: DataFrame) -> DataFrame:
    """Rows per delivered file and rejection reason, with the exact duplicate rows among them.

    Rows count as equal when two 64-bit hashes of all their columns agree, nulls equal to nulls, so that
    16 bytes of a trip are shuffled instead of all its columns. Among 10^12 different rows the chance of
    any false match is below 10^-14.
    """
    # Spark's hashes skip nulls, so each column's null flag is hashed too.
    values = [v for c in trips.columns for v in (F.col(c), F.col(c).isNull())]
    labelled = trips.select(
        "source_file", F.coalesce(reject_reason(), F.lit("valid")).alias("reason"),
        F.xxhash64(*values).alias("hash"), F.xxhash64(F.lit(1), *values).alias("second_hash"))
    distinct_rows = labelled.groupBy("source_file", "reason", "hash", "second_hash").agg(
        F.count(F.lit(1)).alias("copies"))
    return distinct_rows.groupBy("source_file", "reason").agg(
        F.sum("copies").cast("long").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
    )


def months_filter(trips: DataFrame, months: Sequence[int] | None) -> DataFrame:
    """Keeps the rows of the chosen monthly files; all rows when ``months`` is None."""
    if months is None:
        return trips
    from hourcast.sources.tables import month_file_name

    return trips.filter(F.col("source_file").isin([month_file_name(int(m)) for m in months]))
