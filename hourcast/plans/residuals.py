"""Weekly forecast errors of the champion model: tells a worn-out model from demand that merely changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast import config as C
from hourcast.config import DEFAULT_BOOSTING, BoostingParams
from hourcast.functions.calendar import calendar_columns
from hourcast.functions.time import add_hours, hour_index, week_start_date
from hourcast.operators import drift as D
from hourcast.operators import model as MD
from hourcast.operators.messages import KEY, publication_order
from hourcast.plans.messages import accepted_messages
from hourcast.plans.monitoring import closed_weeks
from hourcast.plans.serving import attach_request_profile
from hourcast.plans.training import champion_at
from hourcast.session import cut_lineage, warehouse


def weekly_histories(acc: DataFrame, weeks: list) -> DataFrame:
    """Each zone-hour of the given weeks with its count and history features, as known when its week closed.

    A week sees its own messages and those of the week before, which hold the 168 hours that its first
    hour looks back on. Hours without a count add nothing to the sums, which equals a count of 0.
    """
    own = week_start_date(F.col("pickup_hour"))
    closes = add_hours(F.col("week_start").cast("timestamp_ntz"), F.lit(7 * 24 + C.WINDOW_CLOSE_DELAY_HOURS))
    seen = acc.select("*", F.explode(F.array(own, F.date_add(own, 7))).alias("week_start")).filter(
        F.col("week_start").isin(weeks) & (F.col("published_at") < closes))
    stored = seen.groupBy("week_start", *KEY).agg(F.max_by("trip_count", publication_order()).cast("long").alias(C.TARGET))

    by_hour = Window.partitionBy("week_start", "zone_id").orderBy("hour_number")
    count = F.col(C.TARGET)

    def total(value, first: int, last: int):
        return F.coalesce(F.sum(value).over(by_hour.rangeBetween(-first, -last)), F.lit(0))

    def deviation(n: int):
        squares = n * total(count * count, n, 1) - total(count, n, 1) * total(count, n, 1)
        return F.sqrt(squares.cast("double") / float(n * (n - 1)))

    columns = [total(count, n, n).cast("double").alias(f"lag_{n}h") for n in C.LAGS]
    columns += [(total(count, n, 1) / float(n)).alias(f"rolling_mean_{n}h") for n in C.MEAN_WINDOWS]
    columns += [deviation(n).alias(f"rolling_std_{n}h") for n in C.STD_WINDOWS]
    known = stored.withColumn("hour_number", hour_index(F.col("pickup_hour"))).select("week_start", *KEY, C.TARGET, *columns)
    return known.filter(own == F.col("week_start"))


def residual_report(errors: DataFrame, holdout: DataFrame) -> DataFrame:
    """One row per week: its errors' spread and their distance from the holdout errors of the same zones.

    ``errors`` has week_start, zone_id, trip_count and error; ``holdout`` has zone_id and error.
    """
    weekly = errors.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(C.TARGET).alias("avg_actual"), F.avg("error").alias("bias"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        *[F.expr(f"percentile_disc({p / 100}) within group (order by error)").alias(f"p{p}") for p in (10, 50, 90)])
    usual = errors.select("week_start", "zone_id").distinct().join(holdout, "zone_id")
    samples = usual.select("week_start", F.col("error").alias("value"), F.lit("baseline").alias("side")).unionByName(
        errors.select("week_start", F.col("error").alias("value"), F.lit("window").alias("side")))
    scored = weekly.join(D.wasserstein(samples, ["week_start"]), "week_start", "left")
    return scored.withColumn("drifted", F.col("score") > C.DRIFT_SCORE_THRESHOLD)


def forecast_residual_drift(spark: SparkSession, data_dir: str, as_of: str = "2025-07-01 00:00:00",
                            params: BoostingParams = DEFAULT_BOOSTING) -> DataFrame:
    """Forecast errors of each closed week from ``as_of`` on, compared with the champion's validation errors.

    Every count that had arrived when its week closed is forecast one hour ahead by the champion at
    ``as_of``. Each week's report is written and replaces an earlier one of that week.
    """
    model, train, validation = champion_at(spark, data_dir, as_of, params)
    profile = train.groupBy(C.SERIES, "hour_of_day").agg(F.avg(F.col(C.TARGET).cast("double")).alias("zone_hour_avg"))
    acc = cut_lineage(accepted_messages(spark, data_dir))
    latest = acc.agg(F.max("pickup_hour").alias("m")).first()["m"]
    weeks = closed_weeks(D.on_time_window_messages(acc), latest, as_of)

    rows = attach_request_profile(weekly_histories(acc, weeks), profile).drop("hour_of_day")
    rows = rows.select("*", *calendar_columns(F.col("pickup_hour")), F.col("zone_id").alias(C.SERIES))
    error = (F.col("prediction") - F.col(C.TARGET)).alias("error")
    errors = cut_lineage(MD.predict(model, rows).select("week_start", F.col(C.SERIES).alias("zone_id"), C.TARGET, error))
    holdout = MD.predict(model, validation).select(F.col(C.SERIES).alias("zone_id"), error)
    report = residual_report(errors, holdout)

    out = f"{warehouse(spark, data_dir)}/drift/residuals"
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week_start").parquet(out)
    return spark.read.schema(report.schema).parquet(out).filter(F.col("week_start").isin(weeks)).select(*report.columns)
