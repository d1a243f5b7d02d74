"""Day-by-day recursive forecasting as array expressions.

A forecast feeds every prediction back into the series, which a window
cannot express (it cannot read its own output).  Instead each series is
reduced to a bounded *state row*: the last 365 surviving prices, the
day-of-year, month and multi-year monthly means of its surviving rows, and its
last date.  The whole horizon is then one ``aggregate`` over
``sequence(1, h)`` whose accumulator is the growing price array.  The
recursion runs inside a single projection on the JVM: no driver loop, no
growing lineage, and every series advances in parallel.

Forecast-time features follow their own rules, different from the training
features: lags fall back to the mean of the last 30 prices, rolling
deviations are population deviations, and so on (see
:func:`step_features`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropcast.functions.keys import join_series
from cropcast.functions.numeric import round_half_even
from cropcast.operators.features import LAGS, ROLL_MEANS, ROLL_STDS, SLOPE_WINDOW, week_of_year

#: Predictions are clipped to this band around the trailing 90-value mean.
CLIP_LOW, CLIP_HIGH = 0.35, 2.8
CLIP_WINDOW = 90
#: Window of the fallback mean used when a lag reaches before the series.
FALLBACK_WINDOW = 30
#: Prices kept in a forecast state: enough for the 365-step lag.
STATE_LENGTH = max(LAGS)
#: Window of the fixed baseline scorer.
BASELINE_WINDOW = 7


# ---- array helpers (usable inside higher-order function lambdas) ----------

def tail(arr: Column, n: int) -> Column:
    """The last ``min(n, size)`` elements.  ``slice(a, -n, n)`` is empty when the
    array is shorter than ``n``, so the start is clamped instead."""
    return F.slice(arr, F.greatest(F.size(arr) - n + 1, F.lit(1)), n)


def arr_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def arr_mean(arr: Column) -> Column:
    return arr_sum(arr) / F.size(arr)


def arr_pop_std(arr: Column) -> Column:
    m = arr_mean(arr)
    return F.sqrt(F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m))
                  / F.size(arr))


def arr_slope(arr: Column) -> Column:
    """Least-squares slope of the values against positions 0..n-1."""
    n = F.size(arr)
    xbar = (n - 1) / 2.0
    sxx = n * (n * n - 1) / 12.0
    sxy = F.aggregate(F.zip_with(arr, F.sequence(F.lit(0), n - 1),
                                 lambda y, i: (i - xbar) * y),
                      F.lit(0.0), lambda acc, v: acc + v)
    return sxy / sxx


def from_end(arr: Column, n: int) -> Column:
    """``arr[-n]`` when the array has at least ``n`` elements, else NULL."""
    return F.when(F.size(arr) >= n, F.element_at(arr, -n))


def clip_to_recent(pred: Column, prices: Column) -> Column:
    """Clamp a prediction to 0.35–2.8 times the mean of the last 90 prices.

    A prediction that is NULL or not a number stays without a value.
    """
    r = arr_mean(tail(prices, CLIP_WINDOW))
    return F.when(pred.isNotNull() & ~F.isnan(pred), F.least(F.greatest(pred, r * CLIP_LOW), r * CLIP_HIGH))


# ---- series state ---------------------------------------------------------

def forecast_state(survivors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One bounded state row per series from its surviving feature rows.

    ``prices``: the last 365 prices in date order; ``doy_mean`` and
    ``month_mean``: means per day of year and month; ``myear_mean``: per month
    the mean of yearly monthly means.  Every collected list is bounded by the
    calendar (365, 366 or 12 entries), never by the number of quotes.
    """
    rows = survivors.select(*keys, "arrival_date", "modal_price")
    newest = Window.partitionBy(*keys).orderBy(F.desc("arrival_date"))
    recent = (rows.withColumn("_rk", F.row_number().over(newest))
              .where(F.col("_rk") <= STATE_LENGTH)
              .groupBy(*keys)
              .agg(F.max("arrival_date").alias("last_date"),
                   F.sort_array(F.collect_list(F.struct("arrival_date", "modal_price")))
                   .alias("_pts")))
    recent = recent.select(*keys, "last_date",
                           F.transform("_pts", lambda p: p["modal_price"]).alias("prices"))
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_survivors"))

    def lookup(field: Column, name: str) -> DataFrame:
        per = rows.groupBy(*keys, field.alias("_lk")).agg(F.avg("modal_price").alias("_v"))
        return per.groupBy(*keys).agg(
            F.map_from_entries(F.collect_list(F.struct("_lk", "_v"))).alias(name))

    yearly = (rows.groupBy(*keys, F.year("arrival_date").alias("_y"),
                           F.month("arrival_date").alias("_lk"))
              .agg(F.avg("modal_price").alias("_ym")))
    myear = (yearly.groupBy(*keys, "_lk").agg(F.avg("_ym").alias("_v"))
             .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_lk", "_v")))
                                 .alias("myear_mean")))
    state = recent
    for part in (sizes, lookup(F.dayofyear("arrival_date"), "doy_mean"),
                 lookup(F.month("arrival_date"), "month_mean"), myear):
        state = join_series(state, part, keys)
    return state


def step_features(prices: Column, target: Column, doy_mean: Column, month_mean: Column,
                  myear_mean: Column) -> list[tuple[str, Column]]:
    """The 23 features of the day ``target`` from the price list so far.

    ``fb`` is the mean of the last 30 prices.  Lags 1–90 are ``prices[-n]`` or
    ``fb``; lag 365 falls back to the day-of-year mean, then ``fb``.  Rolling
    means and population deviations cover up to ``n`` previous prices (a
    deviation needs two).  Seasonal and monthly means come from the surviving
    rows only; the trend is the slope of the last 90 prices, 0 with fewer.
    """
    fb = arr_mean(tail(prices, FALLBACK_WINDOW))
    doy = F.dayofyear(target)
    month = F.month(target)
    out: list[tuple[str, Column]] = [
        ("day", F.dayofmonth(target)), ("month", month), ("year", F.year(target)),
        ("dayofyear", doy), ("weekofyear", week_of_year(doy)), ("quarter", F.quarter(target)),
    ]
    seasonal = F.coalesce(F.element_at(doy_mean, doy), fb)
    for n in LAGS:
        if n == 365:
            out.append((f"lag{n}", F.coalesce(from_end(prices, n), seasonal)))
        else:
            out.append((f"lag{n}", F.coalesce(from_end(prices, n), fb)))
    for n in ROLL_MEANS:
        out.append((f"roll{n}_mean", arr_mean(tail(prices, n))))
    for n in ROLL_STDS:
        out.append((f"roll{n}_std", F.when(F.size(prices) >= 2, arr_pop_std(tail(prices, n)))
                    .otherwise(F.lit(0.0))))
    lag1 = dict(out)["lag1"]
    lag365 = dict(out)["lag365"]
    out += [
        ("seasonal_mean", seasonal),
        ("monthly_mean", F.coalesce(F.element_at(month_mean, month), fb)),
        ("yoy_month_change", F.when(lag365 > 0, (lag1 - lag365) / lag365).otherwise(F.lit(0.0))),
        ("price_vs_5yr_avg",
         F.when(F.size(F.map_keys(myear_mean)) == 0, F.lit(0.0))
         .otherwise(lag1 / F.coalesce(F.element_at(myear_mean, month), lag1) - 1.0)),
        ("trend_90d", F.when(F.size(prices) >= SLOPE_WINDOW,
                             arr_slope(tail(prices, SLOPE_WINDOW))).otherwise(F.lit(0.0))),
    ]
    return out


def next_step_features(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The forecast-time features of the day after each series' last date."""
    target = F.date_add("last_date", 1)
    feats = step_features(F.col("prices"), target, F.col("doy_mean"), F.col("month_mean"),
                          F.col("myear_mean"))
    return state.select(*keys, target.alias("arrival_date"),
                        *[c.alias(name) for name, c in feats])


# ---- recursion --------------------------------------------------------------

Scorer = Callable[[Column, Column], Column]


def baseline_scorer(prices: Column, target: Column) -> Column:
    """Mean of the last seven prices: a fixed, deterministic predictor."""
    return arr_mean(tail(prices, BASELINE_WINDOW))


def recursive_forecast(state: DataFrame, keys: Sequence[str], horizon: Column,
                       scorer: Scorer = baseline_scorer) -> DataFrame:
    """Forecast every series ``horizon`` days past its last date.

    Each step scores the day, clips the prediction to the recent band, emits
    it rounded to 2 decimals and appends the unrounded value to the price
    list.  A score that is NULL or not a number repeats the last price.  Only the price list travels
    through the recursion; ``scorer(prices, target_date)`` can be any column
    function of it.
    """
    def step(acc: Column, i: Column) -> Column:
        target = F.date_add(F.col("last_date"), i)
        # The lambda variable lets the score be used several times but computed once.
        pred = F.transform(F.array(scorer(acc, target).cast("double")), lambda raw: F.coalesce(
            clip_to_recent(raw, acc), F.element_at(acc, -1)))
        return F.concat(acc, pred)

    grown = F.aggregate(F.sequence(F.lit(1), horizon), F.col("prices"), step)
    start = F.size("prices") + 1
    preds = F.slice(grown, start, horizon)
    return (state.select(*keys, "last_date", F.posexplode(preds).alias("_i", "_pred"))
            .select(*keys, (F.col("_i") + 1).cast("int").alias("step"),
                    F.date_add("last_date", F.col("_i") + 1).alias("arrival_date"),
                    round_half_even(F.col("_pred"), 2).alias("predicted_modal_price")))


def forecast_summary(forecast: DataFrame, key: str = "request_id") -> DataFrame:
    """Lowest, mean and highest emitted prediction and the horizon length."""
    return forecast.groupBy(key).agg(
        F.min("predicted_modal_price").alias("low_price"),
        F.avg("predicted_modal_price").alias("mean_price"),
        F.max("predicted_modal_price").alias("high_price"),
        F.count(F.lit(1)).cast("int").alias("n_days"))


def profit_estimate(forecast: DataFrame, requests: DataFrame) -> DataFrame:
    """Expected profit per quintal: mean forecast price minus production cost.

    Both figures are NULL without a forecast; profit is NULL without a cost,
    and a cost of 0 is a real cost.
    """
    avg = forecast.groupBy("request_id").agg(F.avg("predicted_modal_price").alias("_avg"))
    avg_price = round_half_even(F.col("_avg"), 2)
    profit = round_half_even(avg_price - F.col("production_cost"), 2)
    return requests.select("request_id", "production_cost").join(avg, "request_id", "left").select(
        "request_id", avg_price.alias("avg_predicted_price"), "production_cost",
        profit.alias("profit_per_qtl"), (profit >= 0).alias("is_profit"))


def forecast_band(forecast: DataFrame, pct: float = 0.10) -> DataFrame:
    """A fixed ±10 % band around every prediction (not a statistical interval)."""
    p = F.col("predicted_modal_price")
    return forecast.select("request_id", "step", "arrival_date", "predicted_modal_price",
                           (p * (1 - pct)).alias("lower"), (p * (1 + pct)).alias("upper"))
