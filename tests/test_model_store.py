"""Hold-out accuracy and the model store, on made-up prices with small models."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from cropcast.plans import ml
from cropcast.plans.tables import LandedTables

KEYS = ["state", "commodity"]
START = dt.date(2022, 1, 1)


def price(day):
    return 1000 + 100 * math.sin(day / 20) + day % 7


@pytest.fixture(scope="module")
def daily(spark):
    # The second series has a gap longer than the forecast before its hidden end, the third is too short.
    rows = [("S", "Onion", START + dt.timedelta(i), price(i)) for i in range(450)]
    rows += [(None, "Leek", START + dt.timedelta(i + 100 * (i >= 420)), price(i)) for i in range(450)]
    rows += [("S", "Garlic", START + dt.timedelta(i), price(i)) for i in range(300)]
    return spark.createDataFrame(rows, "state string, commodity string, arrival_date date, modal_price double")


@pytest.fixture()
def folder(spark, scratch):
    """A folder of landed tables with one long series, two requests for it and three saved models."""
    quotes = [(i, "S", "D", "M", "Onion", None, None, str(START + dt.timedelta(i)), None, None, str(round(price(i), 2))) for i in range(450)]
    tables = {
        "price_quotes": (quotes, "line_id long, state string, district string, market string, commodity string, variety string, "
                                 "grade string, arrival_date string, min_price string, max_price string, modal_price string"),
        "live_pages": ([], LIVE), "forecast_requests": (
            [(1, "S", "D", "onion", 7, 900.0), (2, " s", "D", "Onion ", 20, None), (3, "S", "D", "leek", 7, None)],
            "request_id long, state string, district string, crop string, n_days int, production_cost double"),
        # The newest version of the only asked key has lost its trees.
        "saved_models": ([(1, "s_d_onion", "S", "D", "Onion", dt.datetime(2023, 1, 1), START), (2, "s_d_onion", "s", "D ", "onion",
                          dt.datetime(2023, 1, 2), START), (3, "s__leek", "S", "", "Leek", dt.datetime(2023, 1, 2), START)],
                         "model_id long, slug string, state string, district string, crop string, saved_at timestamp, trained_through date"),
        "saved_model_trees": ([(i, i, 0, 1.0, [(None, None, None, None, 500.0)]) for i in (1, 3)],
                              "tree_id long, model_id long, tree_no int, weight double, "
                              "nodes array<struct<feature:string,threshold:double,left:int,right:int,value:double>>")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


LIVE = ("page_id long, fetched_at timestamp, filter_state string, filter_district string, filter_commodity string, row_limit int, "
        "records array<struct<state:string,district:string,market:string,commodity:string,variety:string,grade:string,"
        "arrival_date:string,min_price:string,max_price:string,modal_price:string>>")


def test_poor_models_are_replaced_once(spark, folder):
    t = LandedTables(spark, folder)
    store = ml.ModelStore(t, os.path.join(folder, "store"))
    rows = {r.crop_key: r for r in ml.refresh_models(t, store, 10).collect()}
    assert (rows["onion"].n_versions, rows["onion"].model_id, rows["onion"].action, rows["onion"].n_train) == (2, 2, "retrain", 85)
    assert rows["onion"].trained_through == START + dt.timedelta(449) and rows["onion"].mae >= 0
    assert (rows["leek"].action, rows["leek"].n_train, rows["leek"].trained_through, rows["leek"].mae) == ("keep", 0, START, None)
    again = {r.crop_key: r for r in ml.refresh_models(t, store, 10).collect()}
    assert {r.action for r in again.values()} == {"keep"}
    assert (again["onion"].n_versions, again["onion"].model_id) == (3, 4)
