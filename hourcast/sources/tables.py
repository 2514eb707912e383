"""Declared schemas and readers of the raw input tables.

Every reader takes the folder that holds the tables; a table ``name`` lives
at ``{data_dir}/{name}.parquet``.  Reading with a declared schema means a
drifting file schema fails loudly instead of silently changing types.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("value", T.BinaryType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField("pickup_hour", T.StringType()),
    ]
)

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("trigger_ts", T.TimestampNTZType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("val_rows", T.LongType()),
        T.StructField("val_rmse", T.DoubleType()),
        T.StructField("val_mae", T.DoubleType()),
        T.StructField("val_mape", T.DoubleType()),
    ]
)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

SCHEMAS = {
    "taxi_trips": TRIP_SCHEMA,
    "demand_messages": MESSAGE_SCHEMA,
    "forecast_requests": REQUEST_SCHEMA,
    "model_runs": RUN_SCHEMA,
    "taxi_zones": ZONE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one raw table under its declared schema.

    The table is ``{name}.parquet`` (a file or a folder) or, when that does
    not exist, the files ``{name}-*.parquet`` of a table delivered in parts.
    """
    from hourcast.session import path_exists

    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    path = table_path(data_dir, name)
    if path_exists(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}-*.parquet").parquet(data_dir)


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demand_messages")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def month_file_name(month: int, year: int = 2025) -> str:
    """Name under which the trips of one month are delivered."""
    return f"trips_{year:04d}-{month:02d}.parquet"


def scan_months(trips: DataFrame, months: Iterable[int] = (7, 8, 9)) -> DataFrame:
    """Rows of the chosen monthly files, with the seven columns the jobs use.

    The file choice is an ``IN`` filter on ``source_file``, which reaches the
    Parquet scan as a pushed filter (and prunes partitions when the trips are
    stored partitioned by file).  Rows are returned unfiltered otherwise.
    """
    names = [month_file_name(int(m)) for m in months]
    return trips.filter(F.col("source_file").isin(names)).select(
        F.col("tpep_pickup_datetime").alias("pickup_dt"),
        F.col("tpep_dropoff_datetime").alias("dropoff_dt"),
        "PULocationID",
        "trip_distance",
        "passenger_count",
        "fare_amount",
        "total_amount",
    )


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields fewer partitions than cores.

    A table stored as one large row group is read by a single task; for
    CPU-heavy per-row work (JSON or text parsing) one cheap shuffle lets
    every core take part.  Tables that already arrive in many splits are
    left untouched, so this costs nothing at cluster scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
