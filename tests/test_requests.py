"""Request scoping fallbacks, the live-wins merge, catalogues and geocoding on built rows."""

from __future__ import annotations

import datetime as dt

from cropcast.operators import catalog, merge
from cropcast.operators import requests as rq
from cropcast.sources import quotes

HIST = ("seq long, source_rank int, state string, district string, market string, "
        "commodity string, variety string, grade string, arrival_date date, min_price double, "
        "max_price double, modal_price double")
LIVE = ("page_id long, pos int, fetched_at timestamp, source_rank int, state string, "
        "district string, market string, commodity string, variety string, grade string, "
        "arrival_date date, min_price double, max_price double, modal_price double")
REQ = ("request_id long, submitted_at timestamp, state string, district string, crop string, "
       "n_days int, production_cost double")
DAY0 = dt.date(2024, 1, 1)
NOW = dt.datetime(2024, 6, 1)


def hist_rows(start_seq, n, state, district, commodity, market="M", price=100.0):
    return [(start_seq + i, 0, state, district, market, commodity, "v", "g",
             DAY0 + dt.timedelta(days=i), price, price, price) for i in range(n)]


def live_rows(page, n, state, district, commodity, market="M", price=200.0, day0=DAY0):
    return [(page, i, NOW, 1, state, district, market, commodity, "v", "g",
             day0 + dt.timedelta(days=i), price, price, price) for i in range(n)]


def scoped(spark, hist, live, reqs):
    h = spark.createDataFrame(hist, HIST)
    lv = spark.createDataFrame(live, LIVE)
    r = spark.createDataFrame(reqs, REQ)
    s = rq.scope_requests(r, h, lv)
    plan = {row["request_id"]: row.asDict() for row in rq.request_scope_plan(s).collect()}
    rows = rq.hybrid_prices(s).collect()
    return plan, rows


def test_district_falls_back_to_state_when_sparse(spark):
    hist = (hist_rows(0, 29, "A", "D1", "Onion") + hist_rows(100, 21, "A", "D2", "Onion")
            + hist_rows(200, 30, "B", "D3", "Onion"))
    reqs = [(1, NOW, "a", " d1 ", "onion", None, None), (2, NOW, "B", "d3", "Onion", 7, None)]
    plan, rows = scoped(spark, hist, [], reqs)
    assert plan[1]["history_scope"] == "state" and plan[1]["n_hist_state"] == 50
    assert plan[2]["history_scope"] == "district" and plan[2]["n_final"] == 30
    assert sum(r["request_id"] == 1 for r in rows) == 50


def test_live_wins_over_history_within_a_request(spark):
    hist = hist_rows(0, 40, "A", "D1", "Onion")
    live = live_rows(1, 5, "A", "D1", "Onion")
    plan, rows = scoped(spark, hist, live, [(1, NOW, "A", "D1", "Onion", None, None)])
    assert plan[1]["live_scope"] == "district" and plan[1]["n_live"] == 5
    assert plan[1]["n_merged"] == 40
    first_days = {r["arrival_date"]: r["source"] for r in rows}
    assert first_days[DAY0] == "live" and first_days[DAY0 + dt.timedelta(days=10)] == "history"


def test_national_fallback_keeps_duplicates(spark):
    # 30 district rows that merge to 29 (two lines on one day), 40 national rows.
    hist = hist_rows(0, 29, "A", "D1", "Onion") + [(99, 0, "A", "D1", "M", "Onion", "v", "g",
                                                     DAY0, 1.0, 1.0, 1.0)]
    hist += hist_rows(300, 10, "C", "D9", "Onion")
    plan, rows = scoped(spark, hist, [], [(1, NOW, "A", "D1", "Onion", None, None)])
    assert plan[1]["n_merged"] == 29 and plan[1]["national_fallback"]
    assert plan[1]["n_final"] == 40 and len(rows) == 40
    assert {r["scope"] for r in rows} == {"national"}


def test_requests_with_the_same_quotes_share_one_copy(spark):
    # Ten sparse districts fall back to the state's 50 quotes, two sparse states to the nation's 55.
    hist = [r for d in range(10) for r in hist_rows(10 * d, 5, "A", f"D{d}", "Onion")]
    hist += hist_rows(200, 2, "B", "E", "Onion") + hist_rows(300, 3, "C", "F", "Onion")
    live = live_rows(1, 1, "A", "D3", "Onion")
    reqs = [(d, NOW, "A", f"D{d}", "onion", None, None) for d in range(10)]
    reqs += [(10, NOW, "A", "", "Onion", None, None), (11, NOW, "B", "E", "onion", None, None), (12, NOW, "C", "", "onion", None, None)]
    for found in ([], live):
        s = rq.scope_requests(*[spark.createDataFrame(r, schema) for r, schema in ((reqs, REQ), (hist, HIST), (found, LIVE))])
        n_live = len(found)
        assert s.rows.count() == 50 + 55 + n_live
        counts = s.request_rows().groupBy("request_id", "scope").count().collect()
        assert {r["request_id"]: (r["scope"], r["count"]) for r in counts} == {
            **{i: ("state", 50) for i in range(11)}, 11: ("national", 55 + n_live), 12: ("national", 55 + n_live)}


def test_no_state_history_and_no_live_gives_nothing(spark):
    hist = hist_rows(0, 40, "C", "D9", "Onion")
    plan, rows = scoped(spark, hist, [], [(1, NOW, "A", "D1", "Onion", None, None)])
    assert rows == [] and plan[1]["n_final"] == 0 and not plan[1]["national_fallback"]


def test_crop_exact_name_anywhere_beats_substring(spark):
    hist = hist_rows(0, 5, "A", "D1", "Onion") + hist_rows(10, 5, "B", "D2", "Onion Green")
    h = spark.createDataFrame(hist, HIST)
    r = spark.createDataFrame([(1, NOW, "B", "", "onion", None, None),
                               (2, NOW, "B", "", "onio", None, None),
                               (3, NOW, "B", "", "  ", None, None)], REQ)
    got = {(x["request_id"], x["commodity"]): x["mode"]
           for x in rq.resolve_request_crop(r, h, h.limit(0)).collect()}
    assert got == {(1, "Onion"): "exact", (2, "Onion"): "contains",
                   (2, "Onion Green"): "contains", (3, "Onion"): "all", (3, "Onion Green"): "all"}
    plan, rows = scoped(spark, hist, [], [(1, NOW, "B", "", "onion", None, None)])
    assert plan[1]["n_hist_state"] == 0


def test_merged_quotes_live_latest_wins(spark):
    h = spark.createDataFrame(hist_rows(0, 2, "A", "D", "Onion"), HIST)
    later = dt.datetime(2024, 7, 1)
    lv = spark.createDataFrame(
        [(1, 0, NOW, 1, "A", "D", "M", "Onion", "v", "g", DAY0, 5.0, 5.0, 5.0),
         (2, 3, later, 1, "A", "D", "M", "Onion", "v", "g", DAY0, 7.0, 7.0, 7.0)], LIVE)
    got = {r["arrival_date"]: (r["source"], r["modal_price"])
           for r in merge.merged_quotes(h, lv).collect()}
    assert got[DAY0] == ("live", 7.0) and got[DAY0 + dt.timedelta(days=1)] == ("history", 100.0)
    audit = merge.live_correction_audit(h, lv).first()
    assert (audit["history_price"], audit["live_price"], audit["n_live_versions"]) == (100, 7, 2)


def test_top_crops_defaults_and_ranking(spark):
    h = spark.createDataFrame(hist_rows(0, 3, "A", "D", "Onion") + hist_rows(10, 3, "A", "D", "Apple")
                              + hist_rows(20, 5, "A", "D", "Wheat"), HIST)
    r = spark.createDataFrame([(1, NOW, " a ", "", "x", None, None),
                               (2, NOW, "Nowhere", "", "x", None, None)], REQ)
    got = catalog.top_crops(r, h, h.limit(0).drop("seq")).orderBy("state", "rank").collect()
    a = [(x["rank"], x["commodity"], x["n_rows"]) for x in got if x["state"] == "A"]
    assert a == [(1, "Wheat", 5), (2, "Apple", 3), (3, "Onion", 3)]
    nowhere = [x for x in got if x["state"] == "Nowhere"]
    assert len(nowhere) == 11 and nowhere[0]["commodity"] == "Wheat" and nowhere[0]["is_default"]


def test_backfill_stops_at_first_empty_page(spark):
    rec = [("s", "d", "m", "c", "v", "g", "2024-01-01", "1", "2", "3")]
    pages = spark.createDataFrame(
        [(1, 7, 0, 0, 1, NOW, rec), (2, 7, 1, 1, 1, NOW, rec), (3, 7, 2, 2, 1, NOW, []),
         (4, 7, 3, 3, 1, NOW, rec), (5, 8, 0, 0, 1, NOW, [])], quotes.BACKFILL_PAGE_SCHEMA)
    got = sorted((r["run_id"], r["page_no"]) for r in quotes.assemble_backfill(pages).collect())
    assert got == [(7, 0), (7, 1)]


def test_quotes_stay_in_place_while_requested_crops_are_picked(spark):
    reqs = spark.createDataFrame([(1, NOW, "A", "D1", "onion", None, None)], REQ)
    raw = spark.createDataFrame([("Onion",), (" small ONION",), ("Wheat",)], "commodity string")
    found = rq.requested_quotes(reqs, raw)
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r["commodity"] for r in found.collect()} == {"Onion", " small ONION"}


def test_only_asked_columns_of_the_kept_quotes_are_written(spark):
    hist, live = hist_rows(0, 40, "A", "D1", "Onion"), live_rows(1, 5, "A", "D1", "Onion")
    # The second request has too few quotes and gets national ones.
    reqs = [(1, NOW, "A", "D1", "Onion", None, None), (2, NOW, "B", "D9", "Onion", None, None)]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in ((reqs, REQ), (hist, HIST), (live, LIVE))]
    whole, part = rq.scope_requests(*tables), rq.scope_requests(*tables, columns=rq.PRICE_COLUMNS)
    assert set(part.rows.columns) == {rq.SHARED_KEY, "arrival_date", "source", "modal_price", "scope"}
    wanted = ["request_id", "arrival_date", "source", "modal_price", "scope"]
    assert sorted(part.request_rows().select(wanted).collect()) == sorted(whole.request_rows().select(wanted).collect())


def test_quotes_are_not_moved_to_reach_their_requests(spark):
    hist = spark.createDataFrame(hist_rows(0, 40, "A", "D1", "Onion"), HIST)
    reqs = spark.createDataFrame([(i, NOW, "A", "D1", "Onion", None, None) for i in range(3)], REQ)
    s = rq.scope_requests(reqs, hist, spark.createDataFrame([], LIVE))
    s.rows = spark.createDataFrame(s.rows.collect(), s.rows.schema)
    found = s.request_rows()
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 120
