"""A retrained model beside the champion on weeks that neither has seen, before it is promoted."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast import config as C
from hourcast.config import DEFAULT_BOOSTING, BoostingParams
from hourcast.functions.time import ntz, week_start_date
from hourcast.operators import features as FE
from hourcast.operators import model as MD
from hourcast.operators import profiles as PR
from hourcast.plans.training import champion_at, early_stopped, retrain_key, retrain_rows, side_by_side
from hourcast.plans.trips import stored_panel

NEVER = "9999-12-31 00:00:00"


def weekly_comparison(rows: DataFrame) -> DataFrame:
    """Errors of both models per week and up to each week, from rows with the count and both forecasts.

    ``promote`` is true from the week on, and as long, as the candidate's error so far clearly beats the champion's.
    """
    def squares(name: str):
        return F.sum((F.col(name) - F.col(C.TARGET)) ** 2).alias(name)

    weeks = rows.groupBy(week_start_date(F.col(C.BUCKET)).alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(C.TARGET).alias("avg_actual"), squares("champion"), squares("candidate"))
    so_far = Window.orderBy("week_start")  # one row for each week
    errors = [F.sqrt(F.col(m) / F.col("rows")).alias(f"{m}_rmse") for m in ("champion", "candidate")]
    errors += [F.sqrt(F.sum(m).over(so_far) / F.sum("rows").over(so_far)).alias(f"{m}_rmse_to_date") for m in ("champion", "candidate")]
    return weeks.select("week_start", "rows", "avg_actual", *errors).withColumn(
        "promote", F.col("candidate_rmse_to_date") < C.PROMOTION_FACTOR * F.col("champion_rmse_to_date"))


def shadow_evaluation(spark: SparkSession, data_dir: str, trigger_ts: str = C.RETRAIN_TRIGGER,
                      params: BoostingParams = DEFAULT_BOOSTING) -> DataFrame:
    """Both models' weekly errors on all zone-hours after ``trigger_ts``, up to which the candidate was trained.

    Each model uses its own zone encoding and seasonal profile. Nothing is registered or promoted.
    """
    panel = stored_panel(spark, data_dir)
    candidate_rows = retrain_rows(spark, data_dir, trigger_ts, panel)
    (candidate, _), (champion, champion_train, _) = side_by_side(spark, [
        partial(early_stopped, spark, data_dir, candidate_rows, retrain_key(trigger_ts), params),
        partial(champion_at, spark, data_dir, trigger_ts, params)])
    rows = FE.build_features(panel).filter(F.col(C.BUCKET) > ntz(trigger_ts))
    for name, model, train in (("champion", champion, champion_train), ("candidate", candidate, candidate_rows.filter("split = 'train'"))):
        with_profile = PR.attach_profile(rows, PR.seasonal_profile(train.drop("zone_hour_avg"), NEVER))
        rows = MD.predict(model, with_profile).withColumnRenamed("prediction", name).drop("zone_hour_avg")
    return weekly_comparison(rows)
