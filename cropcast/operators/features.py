"""The 23 training features of daily price series.

A daily series is one row per observed date under some key columns.  Every
feature is a window or windowed aggregate partitioned by the series key (or by
the key plus a calendar field), so the whole matrix needs a single hash
exchange on the key: ``HashPartitioning(key)`` already clusters
``(key, month)`` and ``(key, dayofyear)``.  Lags and frames count observed
rows, not calendar days.  Lookups that look like joins (the month a year
earlier, the mean of yearly monthly means) are expressed as range frames and
first-row flags over the same partitioning instead of separate joins.

Each series is bounded by its number of observed days, so no window
partition grows with the number of markets or states.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAGS = [1, 7, 14, 30, 90, 365]
ROLL_MEANS = [7, 14, 30, 90]
ROLL_STDS = [7, 30]
SLOPE_WINDOW = 90
#: Fewest rows the 90-row mean needs; the shorter means need one.
ROLL90_MIN_ROWS = 7
#: Series with fewer observed dates get no features at all.
MIN_FEATURE_DATES = 10
#: Fewest feature rows a series needs to get a model.
MIN_TRAIN_ROWS = 30

CALENDAR_COLUMNS = ["day", "month", "year", "dayofyear", "weekofyear", "quarter"]
FEATURE_COLUMNS = (
    CALENDAR_COLUMNS
    + [f"lag{n}" for n in LAGS]
    + [f"roll{n}_mean" for n in ROLL_MEANS]
    + [f"roll{n}_std" for n in ROLL_STDS]
    + ["seasonal_mean", "monthly_mean", "yoy_month_change", "price_vs_5yr_avg", "trend_90d"]
)


def _series_window(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("arrival_date")


def week_of_year(doy: Column) -> Column:
    """Week number as ``dayofyear // 7 + 1`` (not the ISO week)."""
    return (F.floor(doy / 7) + 1).cast("int")


def calendar_columns(date: Column) -> dict[str, Column]:
    """Day, month, year, day of year, week of year and quarter of ``date``."""
    doy = F.dayofyear(date)
    return {
        "day": F.dayofmonth(date),
        "month": F.month(date),
        "year": F.year(date),
        "dayofyear": doy,
        "weekofyear": week_of_year(doy),
        "quarter": F.quarter(date),
    }


def with_calendar(daily: DataFrame) -> DataFrame:
    return daily.withColumns(calendar_columns(F.col("arrival_date")))


def lag_columns(keys: Sequence[str], price: str = "modal_price") -> dict[str, Column]:
    """Price ``n`` observed rows earlier in the series; NULL without ``n`` earlier rows."""
    w = _series_window(keys)
    return {f"lag{n}": F.lag(price, n).over(w) for n in LAGS}


def rolling_mean_columns(keys: Sequence[str], price: str = "modal_price") -> dict[str, Column]:
    """Trailing means over the current and up to ``n - 1`` earlier rows.

    Each mean comes from its own frame, so an extreme price only touches the
    rows whose frame holds it.  The 90-row mean needs 7 rows.
    """
    out = {}
    for n in ROLL_MEANS:
        frame = _series_window(keys).rowsBetween(1 - n, 0)
        mean = F.avg(price).over(frame)
        if n == 90:
            mean = F.when(F.count(F.lit(1)).over(frame) >= ROLL90_MIN_ROWS, mean)
        out[f"roll{n}_mean"] = mean
    return out


def rolling_std_columns(keys: Sequence[str], price: str = "modal_price") -> dict[str, Column]:
    """Trailing sample standard deviation; 0 while the frame holds one row."""
    w = _series_window(keys)
    return {f"roll{n}_std": F.coalesce(F.stddev_samp(price).over(w.rowsBetween(1 - n, 0)),
                                       F.lit(0.0))
            for n in ROLL_STDS}


def with_position(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_position``, each row's place in its series, from 1."""
    return daily.withColumn("_position", F.row_number().over(_series_window(keys)).cast("double"))


def slope_column(keys: Sequence[str], price: str = "modal_price") -> Column:
    """Least-squares slope of price on row position over the last 90 rows.

    NULL until 90 rows exist.  Needs :func:`with_position`.
    """
    frame = _series_window(keys).rowsBetween(1 - SLOPE_WINDOW, 0)
    return F.when(F.col("_position") >= SLOPE_WINDOW, F.regr_slope(price, "_position").over(frame))


def with_lags(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    return daily.withColumns(lag_columns(keys))


def with_rolling_means(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    return daily.withColumns(rolling_mean_columns(keys))


def with_rolling_std(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    return daily.withColumns(rolling_std_columns(keys))


def with_slope(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_position(daily, keys).withColumn("trend_90d", slope_column(keys)).drop("_position")


def with_monthly_mean(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean over every row of the series in the same month of year, any year."""
    return daily.withColumn(
        "monthly_mean",
        F.avg("modal_price").over(Window.partitionBy(*keys, F.month("arrival_date"))))


def with_seasonal_mean(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean over every row of the series on the same ordinal day of year, any year."""
    return daily.withColumn(
        "seasonal_mean",
        F.avg("modal_price").over(Window.partitionBy(*keys, F.dayofyear("arrival_date"))))


def _year_month_columns(keys: Sequence[str]) -> dict[str, Column]:
    """Yearly-month statistics as windows over the series partitioning.

    ``_prev_year_mean`` is the mean of the same month one year earlier: a
    range frame on ``year`` that covers exactly ``year - 1``.  ``_multi_year``
    averages one value per (year, month), flagged on the first row of each.
    """
    year, month = F.year("arrival_date"), F.month("arrival_date")
    by_month = Window.partitionBy(*keys, month)
    prev_year = by_month.orderBy(year).rangeBetween(-1, -1)
    by_year_month = Window.partitionBy(*keys, year, month)
    return {
        "_prev_year_mean": F.avg("modal_price").over(prev_year),
        "_ym_mean": F.avg("modal_price").over(by_year_month),
        "_ym_first": F.row_number().over(by_year_month.orderBy("arrival_date")) == 1,
        "_single_year": (F.min(year).over(Window.partitionBy(*keys))
                         == F.max(year).over(Window.partitionBy(*keys))),
    }


def _with_year_month(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    month = F.month("arrival_date")
    staged = daily.withColumns(_year_month_columns(keys))
    return staged.withColumns({
        "_multi_year": F.avg(F.when(F.col("_ym_first"), F.col("_ym_mean")))
        .over(Window.partitionBy(*keys, month)),
        "_n_years": F.count_if(F.col("_ym_first")).over(Window.partitionBy(*keys, month)),
    })


def yoy_column() -> Column:
    m = F.col("_prev_year_mean")
    return (F.when(F.col("_single_year") | m.isNull() | (m <= 0), F.lit(0.0))
            .otherwise((F.col("modal_price") - m) / m))


def price_vs_multi_year_column() -> Column:
    a = F.col("_multi_year")
    return F.when(F.col("_single_year"), F.lit(0.0)).otherwise(
        F.try_divide(F.col("modal_price"), a) - 1)


def with_yoy_change(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    staged = daily.withColumns(_year_month_columns(keys))
    return staged.withColumn("yoy_month_change", yoy_column()).drop(
        "_prev_year_mean", "_ym_mean", "_ym_first", "_single_year")


def with_price_vs_multi_year(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    staged = _with_year_month(daily, keys)
    return staged.withColumn("price_vs_5yr_avg", price_vs_multi_year_column()).drop(
        "_prev_year_mean", "_ym_mean", "_ym_first", "_single_year", "_multi_year", "_n_years")


def multi_year_monthly_mean(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series and month: mean of the yearly monthly means, and the year count."""
    yearly = (daily.groupBy(*keys, F.year("arrival_date").alias("year"),
                            F.month("arrival_date").alias("month"))
              .agg(F.avg("modal_price").alias("_ym_mean")))
    return (yearly.groupBy(*keys, "month")
            .agg(F.avg("_ym_mean").alias("multi_year_mean"),
                 F.count(F.lit(1)).alias("n_years")))


def all_features(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every daily row with its 23 features, computed on the full series."""
    staged = (with_position(with_calendar(daily), keys)
              .withColumns({**lag_columns(keys), **rolling_mean_columns(keys),
                            **rolling_std_columns(keys), "trend_90d": slope_column(keys)}))
    staged = with_seasonal_mean(with_monthly_mean(staged, keys), keys)
    staged = _with_year_month(staged, keys)
    return staged.withColumns({
        "yoy_month_change": yoy_column(),
        "price_vs_5yr_avg": price_vs_multi_year_column(),
    })


def feature_matrix(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The training matrix: complete feature rows of series with at least 10 dates.

    Statistics are computed on the full series first and incomplete rows are
    dropped afterwards, which in effect removes the first 365 rows of each
    series: cleaned prices are present and above zero, so every other feature
    exists where all lags do.  Only the lags are tested, so callers that read few
    features pay for no others.
    """
    n_dates = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    full = all_features(daily.withColumn("_n_dates", n_dates), keys)
    complete = F.col("_n_dates") >= MIN_FEATURE_DATES
    for c in ["modal_price", *[f"lag{n}" for n in LAGS]]:
        complete = complete & F.col(c).isNotNull()
    return full.where(complete).select(*keys, "arrival_date", "modal_price", *FEATURE_COLUMNS)


def series_eligibility(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Observed dates, feature rows and a status per series.

    Feature rows are ``n_dates - 365``: the 365-row lag is the last feature to
    become available, so this count equals the rows the matrix keeps.
    """
    n_feat = F.greatest(F.col("n_dates") - F.lit(max(LAGS)), F.lit(0))
    n_feat = F.when(F.col("n_dates") < MIN_FEATURE_DATES, F.lit(0)).otherwise(n_feat)
    return (daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_dates"))
            .withColumn("n_feature_rows", n_feat.cast("bigint"))
            .withColumn("status",
                        F.when(F.col("n_dates") < MIN_FEATURE_DATES, F.lit("too_few_dates"))
                        .when(F.col("n_feature_rows") < MIN_TRAIN_ROWS, F.lit("no_model"))
                        .otherwise(F.lit("trainable"))))


def resample_daily(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per calendar day from each series' first to last date; gaps are NULL.

    The grid is generated per series with ``sequence`` and joined back on the
    series key and date; both sides are partitioned on the key.
    """
    bounds = daily.groupBy(*keys).agg(F.min("arrival_date").alias("_lo"),
                                      F.max("arrival_date").alias("_hi"))
    grid = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("arrival_date")).alias("g")
    obs = daily.select(*keys, "arrival_date", "modal_price").alias("o")
    cond = [F.col(f"g.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys] + [
        F.col("g.arrival_date") == F.col("o.arrival_date")]
    return grid.join(obs, cond, "left").select(
        *[F.col(f"g.{k}").alias(k) for k in keys], F.col("g.arrival_date").alias("arrival_date"),
        F.col("o.modal_price").alias("modal_price"))
