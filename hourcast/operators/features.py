"""Lag and rolling-window features of the dense panel.

Frames count rows of one series ordered by hour and always end one row
before the current row, so a label never enters its own features.

Rolling sums are differences of one running sum (``S[i-1] - S[i-1-N]``),
and rolling standard deviations come from running sums of the value and of
its square.  Counts are integers, so these sums are exact in ``bigint`` and
the variance numerator ``N*sum(y^2) - sum(y)^2`` suffers no cancellation.
Every feature is then O(1) per row instead of O(N) for a sliding frame, and
all of them plan as one exchange, one sort and two window passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast import config as C
from hourcast.functions.calendar import calendar_columns, calendar_columns_iso, cyclical_columns

_RUN = "__run_sum"
_RUN2 = "__run_sq"
_ROW = "__row"


def _series_window(series: str, bucket: str):
    return Window.partitionBy(series).orderBy(bucket)


def with_running_sums(df: DataFrame, series: str = C.SERIES, bucket: str = C.BUCKET,
                      target: str = C.TARGET) -> DataFrame:
    """Adds the running sum, running sum of squares and row number per series."""
    w = _series_window(series, bucket)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    y = F.col(target).cast("long")
    return df.select(
        "*",
        F.sum(y).over(upto).alias(_RUN),
        F.sum(y * y).over(upto).alias(_RUN2),
        F.row_number().over(w).alias(_ROW),
    )


def _prev_sum(col: str, n: int, w) -> Column:
    """Sum of ``col``'s increments over the ``n`` rows before the current one."""
    return F.lag(col, 1).over(w) - F.coalesce(F.lag(col, n + 1).over(w), F.lit(0))


def lag_columns(target: str, w, lags=C.LAGS) -> list[Column]:
    return [F.lag(F.col(target), n).over(w).cast("double").alias(f"lag_{n}h") for n in lags]


def mean_columns(w, windows=C.MEAN_WINDOWS, full_only: bool = False) -> list[Column]:
    """Mean of up to N previous rows; with ``full_only`` null until N rows exist."""
    out = []
    prior = F.col(_ROW) - 1
    for n in windows:
        s = _prev_sum(_RUN, n, w).cast("double")
        if full_only:
            v = F.when(prior >= n, s / F.lit(float(n)))
        else:
            v = F.when(prior >= 1, s / F.least(prior, F.lit(n)).cast("double"))
        out.append(v.alias(f"rolling_mean_{n}h"))
    return out


def std_columns(w, windows=C.STD_WINDOWS) -> list[Column]:
    """Sample standard deviation of the N previous rows; null until N rows exist."""
    out = []
    prior = F.col(_ROW) - 1
    for n in windows:
        s = _prev_sum(_RUN, n, w)
        s2 = _prev_sum(_RUN2, n, w)
        num = (F.lit(n) * s2 - s * s).cast("double")
        var = F.greatest(num, F.lit(0.0)) / F.lit(float(n) * (n - 1))
        out.append(F.when(prior >= n, F.sqrt(var)).alias(f"rolling_std_{n}h"))
    return out


def history_features(df: DataFrame, series: str = C.SERIES, bucket: str = C.BUCKET,
                     target: str = C.TARGET, full_means: bool = False) -> DataFrame:
    """Adds the three lags, three rolling means and two rolling standard deviations."""
    w = _series_window(series, bucket)
    base = with_running_sums(df, series, bucket, target)
    keep = [F.col(c) for c in df.columns]
    return base.select(
        *keep,
        *lag_columns(target, w),
        *mean_columns(w, full_only=full_means),
        *std_columns(w),
        F.col(_ROW).alias("__row_number"),
    )


def build_features(panel: DataFrame, warmup: int = C.WARMUP_HOURS) -> DataFrame:
    """Panel -> feature table: calendar, lags and rolling statistics, warm-up rows dropped.

    The first ``warmup`` rows of each series lack a full 168-row history and
    are removed, so no feature column is null.
    """
    feats = history_features(panel)
    ts = F.col(C.BUCKET)
    return feats.filter(F.col("__row_number") > warmup).select(
        C.BUCKET,
        C.SERIES,
        F.col(C.TARGET).cast("long").alias(C.TARGET),
        *calendar_columns(ts),
        *[F.col(c) for c in C.HISTORY_FEATURES],
    )


def rolling_mean_full(panel: DataFrame) -> DataFrame:
    """Rolling means that stay null until each frame is full; no row dropped."""
    w = _series_window(C.SERIES, C.BUCKET)
    base = with_running_sums(panel)
    return base.select(
        C.BUCKET, C.SERIES, F.col(C.TARGET).cast("long").alias(C.TARGET),
        *mean_columns(w, full_only=True),
    )


def calendar_iso(panel: DataFrame) -> DataFrame:
    return panel.select(C.BUCKET, C.SERIES, *calendar_columns_iso(F.col(C.BUCKET)))


def cyclical_features(panel: DataFrame) -> DataFrame:
    return panel.select(C.BUCKET, C.SERIES, F.col(C.TARGET).cast("long").alias(C.TARGET),
                        *cyclical_columns(F.col(C.BUCKET)))
