"""Plan shapes: pushed-down trip filters, one exchange for all features, no Python UDFs."""

import contextlib
import io
import os

import pytest

from hourcast.operators import features as FE
from hourcast.operators import messages as M
from hourcast.plans import evaluation, messages, trips
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_trip_filters_reach_the_scan(spark):
    df = trips.bucket_counts(spark, os.path.join(data_root(), "sf0.001"))
    text = formatted_plan(df)
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,trip_distance:double,PULocationID:int," \
           "fare_amount:double>" in text
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in text and "LessThan(tpep_pickup_datetime" in text
    assert "GreaterThan(trip_distance,0.0)" in text and "LessThanOrEqual(PULocationID,263)" in text


def test_all_history_features_need_one_exchange(spark):
    panel = spark.createDataFrame([], "pickup_hour timestamp_ntz, PULocationID int, trip_count bigint")
    text = plan_text(FE.build_features(panel))
    assert text.count("Exchange") == 1


@pytest.mark.parametrize("job", [trips.build_panel, evaluation.forecast_metrics, messages.decode_messages,
                                 ])
def test_no_python_udf_in_batch_plans(spark, job):
    text = plan_text(job(spark, os.path.join(data_root(), "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_rejects_are_recovered_with_one_pass_over_the_topic(spark, monkeypatch):
    parse, passes = M.parse_messages, []

    def counted(msgs, numbers_as_text=False):
        passes.append(numbers_as_text)
        return parse(msgs, numbers_as_text)

    monkeypatch.setattr(M, "parse_messages", counted)
    messages.recover_rejects(spark, os.path.join(data_root(), "sf0.001"))
    assert passes == [False, True]  # all messages, then the rejected ones with numbers as text
