"""Forecast metrics, naive baselines and table descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast import config as C
from hourcast.functions.calendar import rush_hour_flag
from hourcast.functions.time import hour_index
from hourcast.session import cut_lineage


def rmse(actual: Column, pred: Column) -> Column:
    d = actual.cast("double") - pred.cast("double")
    return F.sqrt(F.avg(d * d))


def mae(actual: Column, pred: Column) -> Column:
    return F.avg(F.abs(actual.cast("double") - pred.cast("double")))


def mape_nonzero(actual: Column, pred: Column) -> Column:
    """Mean relative error over rows with a non-zero actual, as a fraction; null if none."""
    a = actual.cast("double")
    return F.avg(F.when(a != 0, F.abs(a - pred.cast("double")) / F.abs(a)))


def naive_forecasts(validation: DataFrame) -> DataFrame:
    """Validation rows with the forecasts the 1-, 24- and 168-hour lags make."""
    return validation.select(
        C.BUCKET,
        C.SERIES,
        F.col(C.TARGET).cast("long").alias("actual"),
        *[F.col(f"lag_{n}h").cast("double").alias(f"pred_lag_{n}h") for n in C.LAGS],
    )


def naive_baselines(validation: DataFrame) -> DataFrame:
    """Validation RMSE of each lag used as a forecast, and the number of rows."""
    y = F.col(C.TARGET)
    return validation.agg(
        *[rmse(y, F.col(f"lag_{n}h")).alias(f"naive_rmse_lag_{n}h") for n in C.LAGS],
        F.count(F.lit(1)).alias("rows"),
    )


def forecaster_metrics(forecasts: DataFrame, forecasters: Sequence[str] = ("lag_1h", "lag_24h", "lag_168h")) -> DataFrame:
    """RMSE, MAE and non-zero MAPE per forecaster, from one pass over the rows."""
    a = F.col("actual")
    aggs = []
    for name in forecasters:
        p = F.col(f"pred_{name}")
        aggs += [rmse(a, p).alias(f"{name}__rmse"), mae(a, p).alias(f"{name}__mae"),
                 mape_nonzero(a, p).alias(f"{name}__mape")]
    aggs += [F.count(F.lit(1)).alias("rows"), F.count_if(a != 0).alias("nonzero_rows")]
    wide = forecasts.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(n).alias("forecaster"), F.col(f"{n}__rmse").alias("rmse"),
                 F.col(f"{n}__mae").alias("mae"), F.col(f"{n}__mape").alias("mape"))
        for n in forecasters
    ])
    return wide.select(F.inline(rows), "rows", "nonzero_rows")


def split_sizes(rows: DataFrame, n_features: int = len(C.FEATURE_COLUMNS)) -> DataFrame:
    """Train / validation sizes, feature count and distinct training zones, in one pass."""
    train = F.col("split") == "train"
    return rows.agg(
        F.count_if(train).alias("train_rows"),
        F.count_if(F.col("split") == "validation").alias("val_rows"),
        F.count_distinct(F.when(train, F.col(C.SERIES))).alias("n_zones"),
    ).select(
        "train_rows",
        "val_rows",
        (F.col("train_rows") + F.col("val_rows")).alias("total_rows"),
        F.lit(n_features).alias("n_features"),
        "n_zones",
    )


def forecast_trace(forecasts: DataFrame, steps: int = 168, pred: str = "pred_lag_168h") -> DataFrame:
    """First ``steps`` validation hours of every zone, numbered, with rush hours flagged.

    A per-zone ``row_number`` filtered to ``<= steps`` plans as a window group
    limit, so each zone keeps only its first rows before the window sorts.
    """
    w = Window.partitionBy(C.SERIES).orderBy(C.BUCKET)
    return (
        forecasts.withColumn("step", F.row_number().over(w))
        .filter(F.col("step") <= steps)
        .select(
            C.SERIES,
            F.col("step").cast("int").alias("step"),
            C.BUCKET,
            F.col("actual"),
            F.col(pred).alias("predicted"),
            rush_hour_flag(F.col(C.BUCKET)).alias("is_rush_hour"),
        )
    )


def slice_dense_panel(panel: DataFrame, offset: int, n: int,
                      zone_min: int = C.ZONE_MIN, zone_max: int = C.ZONE_MAX) -> DataFrame:
    """Rows ``offset+1 .. offset+n`` of a dense panel in (hour, zone) order.

    On a dense panel the position of a row follows from its hour and zone,
    so a page is a filter on the hour range it covers (pushed to the scan)
    rather than a global sort of the whole panel.
    """
    if offset < 0 or n < 0:
        raise ValueError("offset and n must be >= 0")
    n_zones = zone_max - zone_min + 1
    lo = panel.agg(F.min(hour_index(F.col(C.BUCKET))).alias("lo")).first()["lo"]
    if lo is None or n == 0:
        return panel.limit(0).select(F.lit(0).cast("long").alias("row_number"), C.BUCKET, C.SERIES, C.TARGET)
    pos = (hour_index(F.col(C.BUCKET)) - F.lit(int(lo))) * n_zones + (F.col(C.SERIES) - zone_min) + 1
    first_hour = offset // n_zones
    last_hour = (offset + n - 1) // n_zones
    rel = hour_index(F.col(C.BUCKET)) - F.lit(int(lo))
    return (
        panel.filter(rel.between(first_hour, last_hour))
        .select(pos.cast("long").alias("row_number"), C.BUCKET, C.SERIES, C.TARGET)
        .filter(F.col("row_number").between(offset + 1, offset + n))
    )


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) rows of the non-null values of ``columns``, as doubles."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs)).filter(F.col("value").isNotNull())


def exact_lower_quantiles(values: DataFrame, probs: Sequence[float], n_ranges: int | None = None) -> DataFrame:
    """Exact lower nearest-rank quantiles per ``column_name`` without one task per column.

    Values are first reduced to (column, value, count) with a map-side
    partial aggregation.  The distinct values are range-partitioned, every
    range computes local running counts, and the few per-range totals give
    each range its offset, so a global rank is known for every distinct
    value.  The quantile ``p`` is the smallest value whose rank reaches
    ``p * count``.
    """
    spark = values.sparkSession
    parts = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    # Stored, because both branches below must see the same ranges: their bounds are sampled anew each time.
    ranged = cut_lineage(counts.repartitionByRange(parts, "column_name", "value").withColumn("rng", F.spark_partition_id()))
    local_w = Window.partitionBy("rng", "column_name").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("local_rank", F.sum("cnt").over(local_w))
    totals = local.groupBy("rng", "column_name").agg(F.sum("cnt").alias("range_total"))
    before = Window.partitionBy("column_name").orderBy("rng").rowsBetween(Window.unboundedPreceding, -1)
    all_w = Window.partitionBy("column_name")
    offsets = totals.select(
        "rng", "column_name",
        F.coalesce(F.sum("range_total").over(before), F.lit(0)).alias("offset"),
        F.sum("range_total").over(all_w).alias("n"),
    )
    # offsets has one row per (range, column): bounded by ranges x columns.
    ranked = local.join(F.broadcast(offsets), ["rng", "column_name"]).withColumn(
        "rank", F.col("offset") + F.col("local_rank"))
    return ranked.groupBy("column_name").agg(
        *[F.min(F.when(F.col("rank") >= F.lit(p) * F.col("n"), F.col("value"))).alias(f"q{int(round(p * 100))}")
          for p in probs]
    )


def _moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__count"), F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                 F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__std"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
                 F.col(f"{c}__nulls").alias("null_count"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"),
                 F.col(f"{c}__max").alias("max"))
        for c in columns
    ])
    return wide.select(F.inline(rows))


DESCRIBE_COLUMNS = ("column_name", "count", "null_count", "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_exact(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, nulls, mean, sample std, extremes and exact lower quartiles per column."""
    moments = _moments(df, columns)
    quart = exact_lower_quantiles(_long_values(df, columns), (0.25, 0.5, 0.75))
    return moments.join(quart, "column_name", "left").select(*DESCRIBE_COLUMNS)


def describe_approx(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_exact` with quartiles from ``percentile_approx``.

    An accuracy of 10000 bounds the rank error by count / 10000, in one pass
    with bounded memory per task.
    """
    aggs = []
    for c in columns:
        aggs.append(F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"))
    qs = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__q").alias("q")) for c in columns])
    quart = qs.select(F.inline(rows)).select(
        "column_name", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    return _moments(df, columns).join(F.broadcast(quart), "column_name", "left").select(*DESCRIBE_COLUMNS)


# Declared feature contract: (feature, type, minimum, maximum); None means unbounded.
FEATURE_CONTRACT = (
    ("hour_of_day", "int", 0, 23),
    ("day_of_week", "int", 0, 6),
    ("month", "int", 1, 12),
    ("is_weekend", "boolean", None, None),
    ("is_rush_hour", "boolean", None, None),
    ("lag_1h", "double", 0, None),
    ("lag_24h", "double", 0, None),
    ("lag_168h", "double", 0, None),
    ("rolling_mean_3h", "double", 0, None),
    ("rolling_mean_24h", "double", 0, None),
    ("rolling_mean_168h", "double", 0, None),
    ("rolling_std_24h", "double", 0, None),
    ("rolling_std_168h", "double", 0, None),
    ("zone_hour_avg", "double", 0, None),
    ("PULocationID", "int", 1, 263),
)


def check_feature_contract(rows: DataFrame, contract=FEATURE_CONTRACT) -> DataFrame:
    """Per contract feature: present, nulls and values below / above its range, in one pass."""
    present = set(rows.columns)
    aggs = []
    for name, _, lo, hi in contract:
        if name in present:
            c = F.col(name)
            aggs.append(F.count_if(c.isNull()).alias(f"{name}__nulls"))
            aggs.append((F.count_if(c < lo) if lo is not None else F.lit(0).cast("long")).alias(f"{name}__lo"))
            aggs.append((F.count_if(c > hi) if hi is not None else F.lit(0).cast("long")).alias(f"{name}__hi"))
    wide = rows.agg(*aggs) if aggs else rows.sparkSession.range(1)
    structs = []
    for pos, (name, typ, _, _) in enumerate(contract, start=1):
        ok = name in present
        structs.append(F.struct(
            F.lit(pos).alias("position"), F.lit(name).alias("feature"), F.lit(typ).alias("expected_type"),
            F.lit(ok).alias("present"),
            (F.col(f"{name}__nulls") if ok else F.lit(None).cast("long")).alias("nulls"),
            (F.col(f"{name}__lo") if ok else F.lit(None).cast("long")).alias("below_min"),
            (F.col(f"{name}__hi") if ok else F.lit(None).cast("long")).alias("above_max"),
        ))
    return wide.select(F.inline(F.array(*structs)))
