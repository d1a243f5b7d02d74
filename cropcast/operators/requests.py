"""Answering forecast requests in bulk: crop resolution, scope fallbacks, merge.

A request names a state, an optional district and a crop text.  Its quotes
come from history and live data with fallbacks that depend on row counts.
Every decision is taken from small aggregates (quote counts per state,
district and commodity) before any fact row is touched, and all requests are
answered in one plan:

* requests are reduced to their distinct keys ``(state, district, crop)``,
  so a popular request is computed once and fanned out to its ids at the end;
* keys whose scopes select the same quotes, such as all districts that fall back
  to their state, share one copy of them under the number of the first of these keys;
* crop texts are resolved against the commodity dictionary with equi-joins
  (exact lower-case name, or any substring of a name), never a cross join;
* history and live rows are fetched with equi-joins on the chosen scope's
  key columns, and the per-key live row limit is a ranked group limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropcast.functions.text import strip_space, title_case
from cropcast.session import materialize
from cropcast.operators.merge import WINNER_FIELDS, day_figures, tagged_history, tagged_live

#: A request scope with fewer rows than this widens to the next scope.
MIN_RECORDS = 30
#: Rows the live feed returns at most for a district, state or national call.
LIVE_LIMITS = {"district": 5000, "state": 5000, "national": 3000}
DEFAULT_HORIZON = 30
#: Characters of a crop text that candidate names are looked up by.
PIECE = 3

REQUEST_KEY = ["_rs", "_rd", "_rc"]
#: The number of a request key, and of the key whose quotes it shares.
OWN_KEY, SHARED_KEY = "_own", "_k"
QUOTE_OUT = ["state", "district", "market", "commodity", "variety", "grade", "arrival_date",
             "min_price", "max_price", "modal_price", "source", "seq", "page_id", "pos",
             "fetched_at", "source_rank"]
#: What reports of prices over time need of a quote, besides its date.
PRICE_COLUMNS = ["source", "modal_price"]


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Trimmed request texts, lower-case comparison keys, horizon and validity."""
    state = strip_space("state")
    district = F.coalesce(strip_space("district"), F.lit(""))
    crop = strip_space("crop")
    return requests.select(
        "request_id",
        state.alias("state_text"), district.alias("district_text"), crop.alias("crop_text"),
        F.coalesce(F.lower(state), F.lit("")).alias("_rs"),
        F.lower(district).alias("_rd"),
        F.coalesce(F.lower(crop), F.lit("")).alias("_rc"),
        F.coalesce(F.col("n_days"), F.lit(DEFAULT_HORIZON)).cast("int").alias("n_days"),
        F.col("production_cost"),
        ((F.coalesce(F.lower(state), F.lit("")) != "")
         & (F.coalesce(F.lower(crop), F.lit("")) != "")).alias("valid"))


def _with_place_keys(quotes: DataFrame) -> DataFrame:
    return quotes.withColumns({"_s": F.lower("state"), "_d": F.lower("district")})


def name_pieces(names: DataFrame) -> DataFrame:
    """Every piece of up to ``PIECE`` characters of every lower-cased name, the empty one included.

    A name that contains a text also has the text's first characters as a piece,
    so "name contains text" becomes an equi-join followed by an exact check.
    """
    lname = F.lower("commodity")
    starts = F.sequence(F.lit(1), F.greatest(F.length(lname), F.lit(1)))
    pieces = F.flatten(F.transform(starts, lambda i: F.array(
        *[F.substr(lname, i, F.lit(n)) for n in range(PIECE + 1)])))
    return names.select("commodity", F.explode(F.array_distinct(pieces)).alias("_piece"))


def resolve_crops(crop_keys: DataFrame, quotes: DataFrame) -> DataFrame:
    """The commodity names each crop key selects in one source.

    ``exact``: a name equal to the key ignoring case exists somewhere in the
    source, and only that name is taken.  ``contains``: otherwise every name
    whose lower case contains the key.  ``all``: a blank key takes every name.
    Location plays no part.  Returns ``(_rc, mode, commodity)``.
    """
    names = quotes.where(F.col("commodity").isNotNull()).select("commodity").distinct()
    keys = crop_keys.select("_rc").distinct()
    exact = (keys.where(F.col("_rc") != "")
             .join(names.withColumn("_rc", F.lower("commodity")), "_rc")
             .select("_rc", F.lit("exact").alias("mode"), "commodity"))
    contains = (keys.withColumn("_piece", F.left("_rc", F.lit(PIECE))).join(name_pieces(names), "_piece")
                .where(F.contains(F.lower("commodity"), F.col("_rc")))
                .join(exact.select("_rc").distinct(), "_rc", "left_anti")
                .select("_rc",
                        F.when(F.col("_rc") == "", F.lit("all")).otherwise(F.lit("contains"))
                        .alias("mode"),
                        "commodity"))
    return exact.unionByName(contains)


def requested_quotes(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """The raw quotes whose commodity contains the crop text of some valid request.

    Only the distinct commodity texts are cleaned to find them, so the other quotes
    are neither cleaned nor written.  No crop text selects anything else, because an
    exact name contains itself.  The texts found are written first, so Spark knows that
    they are few and leaves the quotes where they are.
    """
    crops = normalize_requests(requests).where("valid").select("_rc", F.left("_rc", F.lit(PIECE)).alias("_piece")).distinct()
    texts = raw.where(F.col("commodity").isNotNull()).select(F.col("commodity").alias("_text")).distinct()
    # Written, or Spark drops the first of two distinct steps and cleans the text of every quote.
    named = materialize(texts.withColumn("commodity", title_case(F.col("_text"))), "commodity-texts")
    wanted = (named.join(name_pieces(named.select("commodity").distinct()), "commodity").join(crops, "_piece")
              .where(F.contains(F.lower("commodity"), F.col("_rc"))).select("_text").distinct())
    wanted = materialize(wanted, "requested-texts")
    return raw.join(wanted, raw["commodity"] == wanted["_text"], "left_semi")


def _sum_counts(selected_counts: DataFrame, keys: list[str], name: str) -> DataFrame:
    return selected_counts.groupBy(*keys).agg(F.sum("_n").alias(name))


def _scope_counts(keys: DataFrame, quotes: DataFrame, selection: DataFrame,
                  prefix: str) -> DataFrame:
    """Quote counts of each request key in its district, state and nation."""
    counts = (_with_place_keys(quotes).groupBy("_s", "_d", "commodity")
              .agg(F.count(F.lit(1)).alias("_n")))
    sel = counts.join(selection.select("_rc", "commodity"), "commodity")
    nat = _sum_counts(sel, ["_rc"], f"{prefix}_national")
    st = _sum_counts(sel, ["_rc", "_s"], f"{prefix}_state").withColumnRenamed("_s", "_rs")
    di = (_sum_counts(sel, ["_rc", "_s", "_d"], f"{prefix}_district")
          .withColumnRenamed("_s", "_rs").withColumnRenamed("_d", "_rd"))
    out = (keys.join(nat, "_rc", "left").join(st, ["_rc", "_rs"], "left")
           .join(di, ["_rc", "_rs", "_rd"], "left"))
    return out.fillna(0, subset=[f"{prefix}_national", f"{prefix}_state", f"{prefix}_district"])


@dataclass
class RequestScoping:
    """Everything decided for a batch of requests.

    ``requests`` holds one row per request with its key; ``plan`` one row per
    distinct key with counts and scopes; ``rows`` the chosen quotes of every
    ``SHARED_KEY`` of the plan.
    """

    requests: DataFrame
    plan: DataFrame
    rows: DataFrame

    def request_rows(self) -> DataFrame:
        """Chosen quotes fanned out to every request id that shares them."""
        return self.answered_requests.select("request_id", SHARED_KEY).join(self.rows, SHARED_KEY).drop(SHARED_KEY)

    @cached_property
    def answered_requests(self) -> DataFrame:
        """The valid requests with the key whose quotes they share and their horizon.

        Written once, so Spark can broadcast them to the quotes instead of moving those.
        """
        keyed = self.requests.where("valid").join(self.plan.select(*REQUEST_KEY, SHARED_KEY), REQUEST_KEY)
        return materialize(keyed.select("request_id", SHARED_KEY, "n_days"), "answered-requests")

    def request_plan(self) -> DataFrame:
        return self.requests.join(self.plan.drop("valid"), REQUEST_KEY, "left")


def _place(scope: Column) -> Column:
    """The place that a scope of the request key in this row covers."""
    return F.struct(scope.alias("scope"), F.when(scope.isin("district", "state"), F.col("_rs")).alias("state"),
                    F.when(scope == "district", F.col("_rd")).alias("district"))


def _share(plan: DataFrame, key: str, same: Column) -> DataFrame:
    """Set ``SHARED_KEY`` to the smallest ``key`` among the rows that agree in ``same``."""
    keyed = plan.withColumn("_same", same)
    first = keyed.groupBy("_same").agg(F.min(key).alias(SHARED_KEY))
    return keyed.drop(SHARED_KEY).join(first, "_same").drop("_same")


def _live_scope_targets(plan: DataFrame, live_sel: DataFrame) -> DataFrame:
    return plan.where(F.col("live_scope") != "none").select(
        SHARED_KEY, *REQUEST_KEY, "live_scope").join(live_sel.select("_rc", "commodity"), "_rc")


def _fetch_places(quotes: DataFrame, targets: DataFrame, scope_column: str, scopes: Sequence[str]) -> DataFrame:
    """The quotes of every target, joined on exactly the places that its scope names."""
    places = {"district": {"_s": "_rs", "_d": "_rd"}, "state": {"_s": "_rs"}, "national": {}}
    found = None
    for scope in scopes:
        some = targets.where(F.col(scope_column) == scope)
        same = quotes["commodity"] == some["commodity"]
        for place, wanted in places[scope].items():
            same = same & (quotes[place] == some[wanted])
        part = quotes.join(some, same).select(SHARED_KEY, *[quotes[c] for c in QUOTE_OUT])
        found = part if found is None else found.unionByName(part)
    return found


def _fetch_live(live_q: DataFrame, targets: DataFrame) -> DataFrame:
    """The live rows of every key's scope, as many as the feed returns for it, in feed order.

    The limit is a constant in each branch, so Spark applies it in every task before the rows move
    (see ``spark.sql.optimizer.windowGroupLimitThreshold`` in :mod:`cropcast.session`).
    """
    feed_order = Window.partitionBy(SHARED_KEY).orderBy("fetched_at", "page_id", "pos")
    found = None
    for scope, limit in LIVE_LIMITS.items():
        part = _fetch_places(live_q, targets, "live_scope", [scope]).withColumn(
            "_feed_rank", F.row_number().over(feed_order)).where(F.col("_feed_rank") <= limit).drop("_feed_rank")
        found = part if found is None else found.unionByName(part)
    return found


def _with_near_history(live_rows: DataFrame, history: DataFrame, plan: DataFrame, hist_sel: DataFrame,
                       fields: Sequence[str]) -> DataFrame:
    """The chosen live rows, and the history rows of each key's scope: its district or its whole state.

    A quote is moved once, to the others of its day, before it is given to the keys that
    share it.  Competing quotes and the quotes of a day then lie together already, so
    what moves grows with the quotes and not with the number of keys that want them.
    """
    def district_place(name: str) -> Column:
        return F.concat(F.lit("="), F.lower(name))

    place = F.when(F.col("history_scope") == "district", district_place("_rd")).otherwise(F.lit(""))
    targets = materialize(plan.select(F.col(SHARED_KEY).alias("_wanted_by"), "_rs", "_rc", place.alias("_place"))
                          .join(hist_sel.select("_rc", F.col("commodity").alias("_crop")), "_rc").drop("_rc"), "history-targets")
    in_state = (F.col("commodity") == F.col("_crop")) & (F.lower("state") == F.col("_rs"))
    wanted = history.join(targets.select("_crop", "_rs"), in_state, "left_semi")
    needed = list(dict.fromkeys(["state", "district", "commodity", *fields]))
    together = (wanted.select(F.lit(None).cast("bigint").alias(SHARED_KEY), *needed)
                .unionByName(live_rows.select(SHARED_KEY, *needed)).repartition("arrival_date"))
    # Live rows have their key already and look for no place.
    places = F.when(F.col(SHARED_KEY).isNull(), F.array(F.lit(""), district_place("district"))).otherwise(
        F.array(F.lit(None).cast("string")))
    placed = together.withColumn("_at", F.explode(places))
    found = placed.join(targets, in_state & (F.col("_at") == F.col("_place")), "left")
    return found.select(F.coalesce(SHARED_KEY, "_wanted_by").alias(SHARED_KEY), *fields).where(F.col(SHARED_KEY).isNotNull())


def _fetch_national(hist_q: DataFrame, keys: DataFrame, hist_sel: DataFrame) -> DataFrame:
    """All history rows of each key's selected commodities, any state."""
    targets = materialize(keys.select(SHARED_KEY, "_rc").join(hist_sel.select("_rc", "commodity"), "_rc"), "national-targets")
    return (hist_q.join(targets, hist_q["commodity"] == targets["commodity"])
            .select(SHARED_KEY, *[hist_q[c] for c in QUOTE_OUT]))


def scope_requests(requests: DataFrame, history: DataFrame, live: DataFrame,
                   write_merged: bool = True, columns: Sequence[str] = QUOTE_OUT, by_day: bool = False) -> RequestScoping:
    """Plan and rows of every request, with all fallbacks applied.

    History scope: the district's rows, or the state's when the district has
    under 30 and the state strictly more.  Live scope: the first non-empty of
    district, state and nation, capped at the feed's row limit in feed order.
    Both are merged with live winning per (date, market, district); a merge of
    under 30 rows is replaced by national history plus the chosen live rows
    when national history is strictly larger.  No history and no live rows
    give nothing.

    The per-key decision tables are small (one row per distinct request key
    or selected commodity) and are written to the checkpoint folder as they
    are decided, so the fact-side joins see them as plain scans of known size and
    can broadcast them instead of moving the quotes.  With
    ``write_merged`` the merged rows are written once too, for callers that
    read ``rows``; plan-only callers skip that write.  ``rows`` hold the
    date and the given ``columns`` of each quote; no others are moved or written.  With
    ``by_day`` they hold the figures of each key's days instead (:func:`cropcast.operators.merge.day_figures`).
    """
    reqs = normalize_requests(requests)
    keys = materialize(reqs.select(*REQUEST_KEY, "valid").distinct()
                       .withColumn(OWN_KEY, F.monotonically_increasing_id()), "request-keys")
    hist_sel = materialize(resolve_crops(keys, history), "history-crops")
    live_sel = materialize(resolve_crops(keys, live), "live-crops")

    counts = _scope_counts(keys, history, hist_sel, "n_hist")
    counts = _scope_counts(counts, live, live_sel, "n_live")
    has_district = F.col("_rd") != ""
    n_hd = F.when(has_district, F.col("n_hist_district")).otherwise(F.col("n_hist_state"))
    history_scope = F.when(
        has_district & ~((F.col("n_hist_district") < MIN_RECORDS)
                         & (F.col("n_hist_state") > F.col("n_hist_district"))),
        F.lit("district")).otherwise(F.lit("state"))
    live_scope = (F.when(~F.col("valid"), F.lit("none"))
                  .when(has_district & (F.col("n_live_district") > 0), F.lit("district"))
                  .when(F.col("n_live_state") > 0, F.lit("state"))
                  .when(F.col("n_live_national") > 0, F.lit("national"))
                  .otherwise(F.lit("none")))
    plan = counts.withColumns({"n_hist_district": n_hd, "history_scope": history_scope,
                               "live_scope": live_scope})
    limit = F.coalesce(*[F.when(F.col("live_scope") == s, F.lit(n)) for s, n in LIVE_LIMITS.items()],
                       F.lit(0))
    live_avail = (F.when(F.col("live_scope") == "district", F.col("n_live_district"))
                  .when(F.col("live_scope") == "state", F.col("n_live_state"))
                  .when(F.col("live_scope") == "national", F.col("n_live_national"))
                  .otherwise(F.lit(0)))
    n_hist_scope = F.when(~F.col("valid"), F.lit(0)).when(
        F.col("history_scope") == "district", F.col("n_hist_district")).otherwise(
        F.col("n_hist_state"))
    plan = plan.withColumns({"n_live": F.least(live_avail, limit).cast("bigint"),
                             "_n_hist_scope": n_hist_scope.cast("bigint")})
    plan = plan.withColumns({
        "_history_place": _place(F.when(F.col("_n_hist_scope") == 0, F.lit("none")).otherwise(F.col("history_scope"))),
        # A district with all live rows of its state selects the same ones: both calls have the same limit.
        "_live_place": _place(F.when((F.col("live_scope") == "district") & (F.col("n_live_district") == F.col("n_live_state")),
                                     F.lit("state")).otherwise(F.col("live_scope")))})
    plan = materialize(_share(plan, OWN_KEY, F.struct("valid", "_rc", "_history_place", "_live_place")), "scope-counts")

    hist_q = _with_place_keys(tagged_history(history))
    live_q = _with_place_keys(tagged_live(live))
    valid_plan = plan.where(F.col("valid") & (F.col(OWN_KEY) == F.col(SHARED_KEY)))
    live_rows = _fetch_live(live_q, _live_scope_targets(valid_plan, live_sel))

    kept_columns = [SHARED_KEY, *dict.fromkeys(["arrival_date", *(PRICE_COLUMNS if by_day else columns)])]
    dedup_key = [SHARED_KEY, "arrival_date", "market", "district"]
    # The order comes first in the struct, so its largest value is the winner and no field moves twice.
    payload = [c for c in kept_columns if c not in (*dedup_key, *WINNER_FIELDS)]
    near = _with_near_history(live_rows, tagged_history(history), valid_plan, hist_sel, [
        *dedup_key[1:], *WINNER_FIELDS, *payload])
    merged = (near.groupBy(*dedup_key)
              .agg(F.max(F.struct(*WINNER_FIELDS, *payload)).alias("_won"))
              .select(*dedup_key, "_won.*").select(*kept_columns))
    if by_day:
        merged = day_figures(merged, [SHARED_KEY])
    if write_merged:
        # Both the counts and the returned rows read the merged rows.
        merged = materialize(merged, "merged-request-rows")
    n_merged = merged.groupBy(SHARED_KEY).agg(F.sum("n_quotes" if by_day else F.lit(1)).alias("n_merged"))

    plan = plan.join(n_merged, SHARED_KEY, "left").fillna(0, subset=["n_merged"])
    fallback = ((F.col("n_merged") < MIN_RECORDS)
                & (F.col("n_hist_national") > F.col("n_merged"))
                & ((F.col("_n_hist_scope") + F.col("n_live")) > 0))
    plan = plan.withColumn("national_fallback", F.coalesce(fallback & F.col("valid"), F.lit(False)))
    plan = plan.withColumn(
        "n_final",
        F.when(F.col("national_fallback"), F.col("n_hist_national") + F.col("n_live"))
        .otherwise(F.col("n_merged")).cast("bigint"))
    plan = plan.withColumn(
        "scope",
        F.when(F.col("national_fallback"), F.lit("national"))
        .when(F.col("_n_hist_scope") == 0, F.lit("none"))
        .otherwise(F.col("history_scope")))
    # National quotes don't depend on the place that had too few.
    plan = materialize(_share(plan.withColumn("_near", F.col(SHARED_KEY)), "_near", F.struct(
        "_rc", "national_fallback", F.when(F.col("national_fallback"), F.col("_live_place")).alias("live"),
        F.when(~F.col("national_fallback"), F.col("_near")).alias("key"))).drop("_near"), "scope-plan")

    decision = plan.where(F.col(OWN_KEY) == F.col(SHARED_KEY)).select(SHARED_KEY, "_rc", "national_fallback", "scope")
    kept = (merged.join(decision.where(~F.col("national_fallback")), SHARED_KEY)
            .drop("_rc", "national_fallback"))
    fallback_keys = decision.where("national_fallback")
    national = (_fetch_national(hist_q, fallback_keys, hist_sel)
                .unionByName(live_rows.join(fallback_keys.select(SHARED_KEY), SHARED_KEY, "left_semi"))
                .select(*kept_columns))
    if by_day:
        national = day_figures(national, [SHARED_KEY])
    national = national.join(fallback_keys.select(SHARED_KEY, "scope"), SHARED_KEY)
    rows = kept.unionByName(national)
    return RequestScoping(requests=reqs, plan=plan, rows=rows)


def hybrid_prices(scoping: RequestScoping) -> DataFrame:
    """One row per request and kept quote, in the published column order."""
    return scoping.request_rows().select(
        "request_id", "scope", "source", "seq", "page_id", "pos", "state", "district",
        "market", "commodity", "arrival_date", "modal_price", "min_price", "max_price")


def request_scope_plan(scoping: RequestScoping) -> DataFrame:
    """Per request: the counts behind each fallback and the scopes finally used."""
    p = scoping.request_plan()
    valid = F.col("valid")
    zero = F.lit(0).cast("bigint")
    return p.select(
        "request_id",
        F.col("n_hist_district").cast("bigint").alias("n_hist_district"),
        F.col("n_hist_state").cast("bigint").alias("n_hist_state"),
        F.col("n_hist_national").cast("bigint").alias("n_hist_national"),
        "history_scope", "live_scope",
        F.when(valid, F.col("n_live")).otherwise(zero).alias("n_live"),
        F.when(valid, F.col("n_merged")).otherwise(zero).cast("bigint").alias("n_merged"),
        "national_fallback",
        F.when(valid, F.col("n_final")).otherwise(zero).alias("n_final"))


def resolve_request_crop(requests: DataFrame, history: DataFrame, live: DataFrame) -> DataFrame:
    """Per request and source, the commodities its crop text selects."""
    reqs = normalize_requests(requests)
    keys = reqs.select("_rc").distinct()
    by_source = (resolve_crops(keys, history).withColumn("source", F.lit("history"))
                 .unionByName(resolve_crops(keys, live).withColumn("source", F.lit("live"))))
    return reqs.select("request_id", "_rc").join(by_source, "_rc").select(
        "request_id", "source", "mode", "commodity")
