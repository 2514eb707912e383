"""The comparison used by the reference-SQL tests detects differing, missing and extra rows."""

import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_matches


@pytest.mark.parametrize("key", [None, ("k",)])
def test_harness_detects_differences(spark, key):
    data_dir = os.path.join(data_root(), "sf0.001")
    df = spark.createDataFrame([(1, 1.0), (2, 2.0)], "k int, v double")
    assert_matches(df, "SELECT * FROM (VALUES (1, 1.0), (2, 2.0000000001)) t(k, v)", data_dir, key=key)
    for sql in ("SELECT * FROM (VALUES (1, 1.0), (2, 2.1)) t(k, v)",
                "SELECT * FROM (VALUES (1, 1.0)) t(k, v)",
                "SELECT * FROM (VALUES (1, 1.0), (3, 2.0)) t(k, v)",
                "SELECT * FROM (VALUES (1, 1.0), (2, NULL)) t(k, v)"):
        with pytest.raises(AssertionError):
            assert_matches(df, sql, data_dir, key=key)
