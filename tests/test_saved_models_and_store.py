"""Stored tree models, landed CSV lines and the price store on small made-up rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cropcast.operators import file_profiles, price_store
from cropcast.operators.features import FEATURE_COLUMNS

LEAF = (None, None, None, None)
TREES = [
    (10, 1, 0, 1.0, [(*LEAF, 100.0)]),
    (11, 1, 1, 0.5, [("lag1", 50.0, 2, 1, None), (*LEAF, 20.0), ("day", 3.0, 3, 4, None), (*LEAF, -4.0), (*LEAF, 8.0)]),
]
NODES = "array<struct<feature:string,threshold:double,left:int,right:int,value:double>>"


@pytest.fixture()
def trees(spark):
    return spark.createDataFrame(TREES, f"tree_id long, model_id long, tree_no int, weight double, nodes {NODES}")


def features(**known):
    return F.array(*[F.lit(float(known.get(c, 0))) for c in FEATURE_COLUMNS])


def test_a_new_file_updates_the_profile_of_all(spark, scratch):
    headers = spark.createDataFrame([(1, "history", "date,Modal Price,crop,state"), (2, "history", "state,commodity")],
                                    "file_id long, source string, header_line string")
    lines = spark.createDataFrame([
        (1, 1, "2024-01-02,5,Onion,N"), (2, 1, "x,-3,onion,N"), (3, 1, "2024-02-30,,Onion,S"), (4, 1, "1,2,3,4,5"), (5, 2, "N,Leek"),
        (6, 7, "no header")], "line_id long, file_id long, line string")
    first = lambda df: df.where("file_id = 1")
    assert file_profiles.add_profiles(first(lines), first(headers), scratch)
    # The lines of the first file are gone by now; its profile still counts.
    assert file_profiles.add_profiles(lines.where("file_id > 1"), headers, scratch)
    rows = {r.file_id: r for r in file_profiles.read_profiles(spark, scratch).collect()}
    assert set(rows) == {None, 1, 2, 7}
    assert (rows[1].n_lines, rows[1].n_rejected, rows[1].n_bad_dates, rows[1].n_null_prices) == (4, 1, 2, 1)
    assert (str(rows[1].date_min), rows[1].price_min, rows[1].n_commodities, rows[1].n_states, rows[1].loadable) == ("2024-01-02", -3, 2, 2, True)
    assert rows[1].missing_columns == ["district", "market", "max_price", "min_price"]
    assert (rows[2].loadable, rows[2].n_bad_dates, rows[7].n_rejected, rows[7].date_min) == (False, 1, 1, None)
    assert (rows[None].n_lines, rows[None].n_rejected, rows[None].n_commodities, rows[None].loadable) == (6, 2, 3, False)


def test_store_takes_loads_in_any_order_and_once(spark, scratch):
    quote = "state string, commodity string, district string, market string, d string, variety string, grade string, " \
            "min_price double, max_price double, modal_price double, "
    def quotes(order, *rows):
        made = [("S", "C", None, "M", "2024-01-02", None, None, None, None, price, *at) for price, *at in rows]
        return spark.createDataFrame(made, quote + order).withColumn("arrival_date", F.to_date("d")).drop("d")
    history = quotes("seq long", (1.0, 9), (2.0, 3))
    backfill = quotes("run_id long, page_no int, pos int", (3.0, 1, 2, 9), (4.0, 2, 0, 0))
    for name, loads in {"one": [("history", history), ("backfill", backfill)],
                        "two": [("backfill", backfill), ("history", history), ("history", history)]}.items():
        path = os.path.join(scratch, name)
        for source, rows in loads:
            price_store.load_source(source, rows, path, source)
        assert [(r.modal_price, r.source, r.n_quotes, r.n_sources) for r in price_store.read_store(spark, path).collect()] == [
            (4.0, "backfill", 4, 2)]
