"""Forecast reports, display texts, map points and catalogue estimates on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cropcast.operators import catalog, forecast

DAY = dt.date(2024, 3, 9)


@pytest.fixture(scope="module")
def predicted(spark):
    rows = [(1, 1, DAY, 100.0), (1, 2, DAY, 130.0), (1, 3, DAY, 40.0), (2, 1, DAY, 7.5)]
    return spark.createDataFrame(rows, "request_id long, step int, arrival_date date, predicted_modal_price double")


def test_forecast_summary(predicted):
    found = {r.request_id: tuple(r)[1:] for r in forecast.forecast_summary(predicted).collect()}
    assert found == {1: (40.0, 90.0, 130.0, 3), 2: (7.5, 7.5, 7.5, 1)}


def test_forecast_band_lies_a_tenth_around_each_prediction(predicted):
    for r in forecast.forecast_band(predicted).collect():
        assert (r.lower, r.upper) == pytest.approx((0.9 * r.predicted_modal_price, 1.1 * r.predicted_modal_price))
    assert forecast.forecast_band(predicted).count() == 4


def test_crops_and_markets_of_places(spark):
    shape = "state string, district string, market string, commodity string"
    history = spark.createDataFrame(
        [("S", "D", "M", "Rice")] * 2 + [("S", "D", "N", "Wheat")] * 2 + [("S", "D", None, "Onion"), ("S", "", "M", "Rice"), ("S", None, "M", "Rice")], shape)
    live = spark.createDataFrame([("S", "D", "M", "Onion"), ("S", "D", "M", "Onion"), ("T", "D", "M", "Rice"), (None, "D", "M", "Rice")], shape)
    found = sorted(tuple(r) for r in catalog.district_crops(history, live).collect())
    assert found == [("S", "D", 1, "Onion", 3), ("S", "D", 2, "Rice", 2), ("S", "D", 3, "Wheat", 2), ("T", "D", 1, "Rice", 1)]
    assert catalog.district_crops(history, live, k=1).count() == 2
    covered = {r.state: tuple(r)[1:] for r in catalog.approx_market_coverage(history, live).collect()}
    # The market M of a blank district is a place of its own.
    assert covered == {"S": (3, 3, 9), "T": (1, 1, 1), None: (1, 1, 1)}


def test_estimated_profile_agrees_with_the_exact_one_on_few_names(spark):
    raw = spark.createDataFrame(
        [(1, "S", "D", "Rice", "2024-03-09", "100"), (2, "S", "E", "Wheat", "31/12/2023", "7.5"), (3, "T", "D", None, "soon", "-")],
        "line_id long, state string, district string, commodity string, arrival_date string, modal_price string")
    exact, estimated = (catalog.dataset_profile(raw, approximate=x).first().asDict() for x in (False, True))
    assert exact == estimated
    assert (exact["n_rows"], exact["n_columns"], exact["n_bad_dates"], exact["n_null_prices"]) == (3, 5, 1, 1)
    assert (exact["n_commodities"], exact["n_states"], exact["n_districts"]) == (2, 2, 2)
    assert (exact["date_min"], exact["price_max"]) == (dt.date(2023, 12, 31), 100.0)
    assert exact["missing_columns"] == sorted(exact["missing_columns"]) and "market" in exact["missing_columns"]
