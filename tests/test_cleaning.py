"""Name, date and price cleaning, rounding and header resolution on hand-made values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cropcast.functions.numeric import round_half_even
from cropcast.functions.parse import parse_date, parse_price
from cropcast.functions.text import title_case
from cropcast.operators.registry import series_slug
from cropcast.sources import headers, quotes


def _values(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_case(spark):
    got = _values(spark, [" pepper(red) ", "east APMC", None, "", "\tBazodoka(Sub Yard) ",
                          "ärger ÜBER", "Already Fine", "x-ray 2nd"], title_case)
    assert got == ["Pepper(Red)", "East Apmc", None, "", "Bazodoka(Sub Yard)", "Ärger Über",
                   "Already Fine", "X-Ray 2Nd"]


def test_parse_date(spark):
    got = _values(spark, ["2024-03-05", "05/03/2024", "5/3/2024", "31/02/2024", "N/A",
                          "18-Mar-2020", "", None, " 2024-03-05\t", "2024/03/05"], parse_date)
    march5 = dt.date(2024, 3, 5)
    assert got == [march5, march5, march5, None, None, None, None, None, march5, None]


def test_parse_price(spark):
    got = _values(spark, ["15", "1850.0", "0", "-1", "NaN", "inf", "1,500", "x", "Rs 1500",
                          " 12 ", "12d", None], parse_price)
    assert got == [15.0, 1850.0, 0.0, -1.0, None, None, None, None, None, 12.0, None, None]


def test_history_cleaning_keeps_only_positive_dated_prices(spark):
    # Made-up raw lines for the test.
    rows = [(1, "a", "b", "m", "onion", "v", "g", "2024-01-01", "1", "2", "15"),
            (2, "a", "b", "m", "onion", "v", "g", "2024-01-01", "1", "2", "0"),
            (3, "a", "b", "m", "onion", "v", "g", "2024-01-01", "1", "2", "-1"),
            (4, "a", "b", "m", "onion", "v", "g", "2024-01-01", "1", "2", "NaN"),
            (5, "a", "b", "m", "onion", "v", "g", "bad", "1", "2", "15"),
            (6, "a", "b", "m", "onion", "v", "g", "2024-01-01", "1", "2", "1,500")]
    raw = spark.createDataFrame(rows, quotes.HISTORY_SCHEMA)
    kept = quotes.clean_history(raw).collect()
    assert [r["seq"] for r in kept] == [1] and kept[0]["commodity"] == "Onion"
    reasons = {r["line_id"]: r["reason"] for r in quotes.history_rejects(raw).collect()}
    assert reasons == {2: "non_positive_price", 3: "non_positive_price", 4: "bad_price",
                       5: "bad_date", 6: "bad_price"}


def test_cleaning_is_idempotent(spark, data_root):
    import os
    raw = quotes.read_history_lines(spark, os.path.join(data_root, "sf0.001", "price_quotes.parquet"))
    once = quotes.clean_history(raw)
    again_raw = once.select(
        F.col("seq").alias("line_id"), "state", "district", "market", "commodity", "variety",
        "grade", F.date_format("arrival_date", "yyyy-MM-dd").alias("arrival_date"),
        *[F.col(c).cast("string").alias(c) for c in ["min_price", "max_price", "modal_price"]])
    twice = quotes.clean_history(again_raw)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@pytest.mark.parametrize("value,scale,expected", [
    (2.675, 2, 2.67), (0.125, 2, 0.12), (0.375, 2, 0.38), (1.005, 2, 1.0), (-2.675, 2, -2.67),
    (1234.5, 0, 1234.0), (1235.5, 0, 1236.0), (4.05, 1, 4.0), (None, 2, None)])
def test_round_half_even_on_binary_value(spark, value, scale, expected):
    df = spark.createDataFrame([(value,)], "v double")
    got = df.select(round_half_even(F.col("v"), scale)).first()[0]
    assert got == expected
    if value is not None:
        assert got == round(value, scale)


def test_series_slug(spark):
    df = spark.createDataFrame([("Dilitha Desh", "", "Onion ")], "s string, d string, c string")
    assert df.select(series_slug(F.col("s"), F.col("d"), F.col("c"))).first()[0] == \
        "dilitha_desh__onion"


def test_header_resolution(spark):
    lines = [(1, "f1", "history", " Crop ,Date,Modal Price (Rs),Price Date"),
             (2, "f2", "history", "Commodity_Code,Commodity,market_name,Market Name"),
             (3, "f3", "backfill", "State Name,District,commodity,Commodity_Code,Arrival Date")]
    df = spark.createDataFrame(lines, "file_id long, file_name string, source string, header_line string")
    got = {(r["file_id"], r["pos"]): r["canonical"]
           for r in headers.resolve_header_names(df).collect()}
    assert got[(1, 0)] == "commodity" and got[(1, 1)] == "arrival_date"
    assert got[(1, 2)] == "modal_price" and got[(1, 3)] is None
    assert got[(2, 0)] is None and got[(2, 1)] == "commodity"
    assert got[(2, 2)] == "market" and got[(2, 3)] is None
    first = {(r["file_id"], r["pos"]): r["canonical"]
             for r in headers.resolve_header_names_first_wins(df).collect()}
    assert set(k[0] for k in first) == {3}
    assert first[(3, 2)] == "commodity" and first[(3, 3)] is None
    assert first[(3, 4)] == "arrival_date"
