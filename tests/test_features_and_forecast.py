"""Training features, validation folds and forecast-time features on a ramp series.

The ramp is 400 consecutive days from 2020-01-01 priced ``1000 + 2 i``; its
expected values are derived by hand from the feature definitions.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cropcast.operators import features, forecast

KEYS = ["series"]


@pytest.fixture(scope="module")
def ramp(spark):
    start = dt.date(2020, 1, 1)
    rows = [("s", start + dt.timedelta(days=i), 1000.0 + 2 * i) for i in range(400)]
    return spark.createDataFrame(rows, "series string, arrival_date date, modal_price double")


def _row(df, day):
    return df.where(F.col("arrival_date") == day).first().asDict()


def test_too_few_dates_give_no_features(spark):
    rows = [("s", dt.date(2020, 1, 1) + dt.timedelta(days=i), 10.0) for i in range(9)]
    df = spark.createDataFrame(rows, "series string, arrival_date date, modal_price double")
    assert features.feature_matrix(df, KEYS).count() == 0
    status = features.series_eligibility(df, KEYS).first()
    assert status["status"] == "too_few_dates" and status["n_feature_rows"] == 0


def test_eligibility_thresholds(spark):
    def series(name, n):
        return [(name, dt.date(2010, 1, 1) + dt.timedelta(days=i), 5.0 + i % 3) for i in range(n)]
    rows = series("a", 365) + series("b", 394) + series("c", 395)
    df = spark.createDataFrame(rows, "series string, arrival_date date, modal_price double")
    got = {r["series"]: (r["n_feature_rows"], r["status"])
           for r in features.series_eligibility(df, KEYS).collect()}
    assert got == {"a": (0, "no_model"), "b": (29, "no_model"), "c": (30, "trainable")}
    counts = {r["series"]: r["count"]
              for r in features.feature_matrix(df, KEYS).groupBy("series").count().collect()}
    assert counts == {"b": 29, "c": 30}


def test_lags_count_observations_not_days(spark):
    rows = [("s", dt.date(2020, 1, 1) + dt.timedelta(days=2 * i), float(i)) for i in range(20)]
    df = spark.createDataFrame(rows, "series string, arrival_date date, modal_price double")
    r = _row(features.with_lags(df, KEYS), dt.date(2020, 1, 15))
    assert r["lag7"] == 0.0  # seven observations back is fourteen days back


def test_recursive_forecast_clips_and_feeds_back(ramp):
    state = forecast.forecast_state(features.feature_matrix(ramp, KEYS), KEYS)

    def wild(prices, target):
        return F.lit(1e9)

    out = forecast.recursive_forecast(state, KEYS, F.lit(3), wild).orderBy("step").collect()
    assert [r["step"] for r in out] == [1, 2, 3]
    assert [r["arrival_date"] for r in out] == [dt.date(2021, 2, 4), dt.date(2021, 2, 5),
                                                dt.date(2021, 2, 6)]
    assert out[0]["predicted_modal_price"] == pytest.approx(4939.2)


def test_baseline_forecast_is_mean_of_last_seven(ramp):
    state = forecast.forecast_state(features.feature_matrix(ramp, KEYS), KEYS)
    out = forecast.recursive_forecast(state, KEYS, F.lit(2)).orderBy("step").collect()
    first = sum(1798 - 2 * i for i in range(7)) / 7
    second = (first + sum(1798 - 2 * i for i in range(6))) / 7
    assert out[0]["predicted_modal_price"] == pytest.approx(round(first, 2))
    assert out[1]["predicted_modal_price"] == pytest.approx(round(second, 2))


def test_profit_estimate_examples(spark):
    fc = spark.createDataFrame([(1, 600.0), (2, 2000.0), (3, 500.0)],
                               "request_id long, predicted_modal_price double")
    reqs = spark.createDataFrame([(1, 800.0), (2, 1200.0), (3, None), (4, 0.0)],
                                 "request_id long, production_cost double")
    got = {r["request_id"]: r for r in forecast.profit_estimate(fc, reqs).collect()}
    assert got[1]["profit_per_qtl"] == -200 and not got[1]["is_profit"]
    assert got[2]["profit_per_qtl"] == 800 and got[2]["is_profit"]
    assert got[3]["profit_per_qtl"] is None and got[3]["avg_predicted_price"] == 500
    assert got[4]["avg_predicted_price"] is None


def test_one_huge_price_only_touches_its_own_frames(ramp):
    odd = ramp.withColumn("modal_price", F.when(F.col("arrival_date") == dt.date(2020, 3, 1), 1e18).otherwise(F.col("modal_price")))
    r = _row(features.all_features(odd, KEYS), dt.date(2020, 12, 31))
    assert r["roll7_mean"] == pytest.approx(1724) and r["roll90_mean"] == pytest.approx(1641)
    assert r["trend_90d"] == pytest.approx(2.0, abs=1e-9)


@pytest.mark.parametrize("failed", [None, float("nan")])
def test_failed_prediction_repeats_the_last_price(ramp, failed):
    state = forecast.forecast_state(ramp, KEYS)
    steps = forecast.recursive_forecast(state, KEYS, F.lit(3), lambda prices, day: F.lit(failed).cast("double")).collect()
    assert [r.predicted_modal_price for r in steps] == [1798.0] * 3


def test_unread_features_are_not_computed(ramp):
    prices = features.feature_matrix(ramp, KEYS).select("arrival_date", "modal_price")
    assert "regr_slope" not in prices._jdf.queryExecution().optimizedPlan().toString()
    assert prices.count() == 35
