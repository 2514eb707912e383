"""Calendar columns of an hour bucket."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourcast import config as C


def rush_hour_flag(ts: Column, rush_hours=C.RUSH_HOURS) -> Column:
    return F.hour(ts).isin(list(rush_hours))


def calendar_columns(ts: Column) -> list[Column]:
    """Serving form: weekday Monday 0 .. Sunday 6, weekend Saturday and Sunday."""
    dow = F.weekday(ts)
    return [
        F.hour(ts).alias("hour_of_day"),
        dow.alias("day_of_week"),
        F.month(ts).alias("month"),
        (dow >= 5).alias("is_weekend"),
        rush_hour_flag(ts).alias("is_rush_hour"),
    ]


def calendar_columns_iso(ts: Column) -> list[Column]:
    """Training-code form: ISO weekday Monday 1 .. Sunday 7, weekend Friday to Sunday."""
    dow = F.weekday(ts) + 1
    return [
        F.hour(ts).alias("hour_of_day"),
        dow.alias("day_of_week"),
        F.month(ts).alias("month"),
        (dow >= 5).alias("is_weekend"),
        rush_hour_flag(ts).alias("is_rush_hour"),
    ]


def cyclical_columns(ts: Column) -> list[Column]:
    """Sine and cosine of the hour of day and of the ISO weekday."""
    h = F.hour(ts).cast("double")
    d = (F.weekday(ts) + 1).cast("double")
    two_pi = 2.0 * math.pi
    return [
        F.sin(F.lit(two_pi) * h / 24.0).alias("hour_sin"),
        F.cos(F.lit(two_pi) * h / 24.0).alias("hour_cos"),
        F.sin(F.lit(two_pi) * d / 7.0).alias("dow_sin"),
        F.cos(F.lit(two_pi) * d / 7.0).alias("dow_cos"),
    ]
