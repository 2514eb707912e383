"""Seasonal profile, cross-zone summaries and the train / validation sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast import config as C
from hourcast.functions.time import add_days, ntz
from hourcast.operators.features import build_features

SUMMARY_COLUMNS = C.DRIFT_COLUMNS


def summary_aggs(target: str = C.TARGET) -> list:
    y = F.col(target)
    return [
        F.sum(y).cast("long").alias("total_demand"),
        F.avg(y.cast("double")).alias("avg_demand"),
        F.stddev_samp(y.cast("double")).alias("std_demand"),
        F.max(y).cast("long").alias("peak_demand"),
    ]


def cross_series_summary(panel: DataFrame) -> DataFrame:
    """Per hour across zones: total, mean, sample std and peak of the count."""
    return panel.groupBy(C.BUCKET).agg(*summary_aggs())


def seasonal_profile(feats: DataFrame, cutoff: str = C.VALIDATION_START) -> DataFrame:
    """Mean count per (zone, hour of day) over feature rows before ``cutoff``, zeros included."""
    return (
        feats.filter(F.col(C.BUCKET) < ntz(cutoff))
        .groupBy(C.SERIES, "hour_of_day")
        .agg(F.avg(F.col(C.TARGET).cast("double")).alias("zone_hour_avg"))
    )


def drift_baseline(feats: DataFrame, cutoff: str = C.VALIDATION_START) -> DataFrame:
    """One cross-zone summary per training hour, with the hour itself dropped."""
    return (
        feats.filter(F.col(C.BUCKET) < ntz(cutoff))
        .groupBy(C.BUCKET)
        .agg(*summary_aggs())
        .drop(C.BUCKET)
    )


def after_warmup(panel: DataFrame, warmup: int = C.WARMUP_HOURS) -> DataFrame:
    """Dense-panel rows that keep a full history: hours from the grid's first hour plus ``warmup``.

    Every zone of a dense panel starts at the same first hour, so dropping
    each zone's first ``warmup`` rows is the same as this time filter, and
    the profile and drift baseline need no window pass over the panel.
    """
    from hourcast.functions.time import add_hours

    first = panel.agg(F.min(C.BUCKET).alias("f")).first()["f"]
    if first is None:
        return panel
    return panel.filter(F.col(C.BUCKET) >= add_hours(F.lit(first).cast("timestamp_ntz"), warmup)).withColumn(
        "hour_of_day", F.hour(C.BUCKET))


def attach_profile(rows: DataFrame, profile: DataFrame) -> DataFrame:
    """Left-joins the profile on (zone, hour of day); a missing pair stays null.

    The profile has at most zones x 24 rows (a bound set by the zone domain,
    not by the data volume), so it is broadcast and the feature rows are
    never shuffled for this join.
    """
    return rows.join(F.broadcast(profile), [C.SERIES, "hour_of_day"], "left")


def _with_split(rows: DataFrame, validation_from) -> DataFrame:
    return rows.withColumn(
        "split", F.when(F.col(C.BUCKET) >= validation_from, F.lit("validation")).otherwise(F.lit("train"))
    )


def _feature_order(df: DataFrame) -> DataFrame:
    cols = [C.BUCKET, C.SERIES, C.TARGET, "hour_of_day", "day_of_week", "month", "is_weekend",
            "is_rush_hour", *C.HISTORY_FEATURES, "zone_hour_avg", "split"]
    return df.select(*cols)


def training_sets(feats: DataFrame, validation_start: str = C.VALIDATION_START) -> DataFrame:
    """Feature rows split at ``validation_start`` with the train-only profile attached."""
    rows = _with_split(feats, ntz(validation_start))
    profile = (
        rows.filter(F.col("split") == "train")
        .groupBy(C.SERIES, "hour_of_day")
        .agg(F.avg(F.col(C.TARGET).cast("double")).alias("zone_hour_avg"))
    )
    return _feature_order(attach_profile(rows, profile))


def history_as_of(panel: DataFrame, trigger_ts: str, stream_start: str = C.STREAM_START) -> DataFrame:
    """All history rows plus stream rows up to and including ``trigger_ts``."""
    return panel.filter(
        (F.col(C.BUCKET) < ntz(stream_start)) | (F.col(C.BUCKET) <= ntz(trigger_ts))
    )


def retrain_training_set(panel: DataFrame, trigger_ts: str, holdout_days: int = C.HOLDOUT_DAYS) -> DataFrame:
    """Features rebuilt over the data known at ``trigger_ts``, with a trailing holdout.

    Panel rows after the trigger are filtered before the windows run, so
    they can never leak into a feature.
    """
    feats = build_features(history_as_of(panel, trigger_ts))
    rows = _with_split(feats, add_days(ntz(trigger_ts), -holdout_days))
    profile = (
        rows.filter(F.col("split") == "train")
        .groupBy(C.SERIES, "hour_of_day")
        .agg(F.avg(F.col(C.TARGET).cast("double")).alias("zone_hour_avg"))
    )
    return _feature_order(attach_profile(rows, profile))
