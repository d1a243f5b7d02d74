"""Model jobs: validation, training, forecasting and answering requests.

Models are fitted per series (or per request key) in parallel.  Those of
request keys are kept as versions in a model store, and only keys without a
usable version are trained.  Forecasts score stored models as SQL expressions
inside one recursive ``aggregate`` per series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.operators import features, forecast, geo, holdout, model_store, modeling, registry, reports, saved_models
from cropcast.operators import requests as rq
from cropcast.plans.jobs import (NEWEST_COLUMNS, REQUEST_GROUP, SERIES, RequestBatch, _matrix_and_plan, _saved_model_batch,
                                 _tables, daily_series)
from cropcast.plans.tables import LandedTables
from cropcast.session import materialize, scratch_path
from cropcast.sources import loads

#: Days forecast for every series by the batch forecast job.
SERIES_HORIZON = 30
METRIC_COLUMNS = ["mae", "mape_pct", "n_records", "n_years", "n_estimators", "n_folds_used"]


def series_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated models of every trainable series, saved to the checkpoint folder."""
    matrix, plan = _matrix_and_plan(_tables(spark, data_dir))
    return materialize(modeling.train_series_models(matrix, plan, SERIES), "series-models")


def cv_backtest_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated MAE and MAPE of per-series boosted models (optimistic: features
    contain the label's own window)."""
    return series_models(spark, data_dir).select(*SERIES, *METRIC_COLUMNS)


def batch_forecast_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day recursive forecast of every trainable series with its own model."""
    t = _tables(spark, data_dir)
    matrix, plan = _matrix_and_plan(t)
    models = materialize(modeling.train_series_models(matrix, plan, SERIES), "series-models")
    state = forecast.forecast_state(matrix, SERIES)
    out = modeling.forecast_with_models(models, state, SERIES, F.lit(SERIES_HORIZON))
    return out.select(*SERIES, "step", "arrival_date", "predicted_modal_price")


def forecast_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast errors of every series on its 30 latest prices, hidden before any feature is computed."""
    return holdout.holdout_accuracy(daily_series(_tables(spark, data_dir)), SERIES)


class ModelStore:
    """Model versions and their trees under one folder, starting from the saved models of a data folder."""

    def __init__(self, t: LandedTables, root: str):
        self.spark, self.root = t.spark, root
        versions = t.saved_models.select(*model_store.VERSION_COLUMNS).withColumns(
            {c: F.lit(None).cast("double" if c in ("mae", "mape_pct") else "bigint") for c in model_store.METRICS})
        loads.save_load(t.spark, root, "imported", {"versions": versions, "trees": t.saved_model_trees})

    @property
    def versions(self) -> DataFrame:
        return loads.read_loads(self.spark, self.root, "versions")

    @property
    def trees(self) -> DataFrame:
        return loads.read_loads(self.spark, self.root, "trees")

    def usable(self) -> DataFrame:
        """The current version of every key that still has its trees."""
        return model_store.current_versions(self.versions).join(self.trees.select("model_id").distinct(), "model_id", "left_semi")

    def train(self, wanted: DataFrame, matrix: DataFrame, trees: int | None = None, **numbering) -> DataFrame:
        """Train and keep a new version for each row of ``wanted``; returns them with their metrics."""
        last = self.versions.agg(F.coalesce(F.max("model_id"), F.lit(0))).first()[0]
        new = materialize(model_store.train_versions(wanted, matrix, last + 1, trees, **numbering), "new-models")
        loads.save_load(self.spark, self.root, f"trained-from-{last + 1}", {
            "versions": new.select(*model_store.VERSION_COLUMNS, *model_store.METRICS), "trees": model_store.as_trees(new)})
        return new


def _named_as_model_key() -> list[Column]:
    """The parts of a request key under the names that the model store gives them."""
    return [F.col(c).alias(k) for c, k in zip(rq.REQUEST_KEY, registry.MODEL_KEY, strict=True)]


def models_for_requests(batch: RequestBatch, store: ModelStore, trees: int | None = None) -> DataFrame:
    """The current version for every request key that has one, after training the keys that lack it.

    Keys with too little data stay without a model.  Keys that share their quotes
    are trained together.  A second call on the same store trains nothing.
    """
    keys = batch.scoping.plan.where("valid").select(REQUEST_GROUP, *_named_as_model_key())
    asked = keys.join(batch.forecast_states().select(REQUEST_GROUP), REQUEST_GROUP)
    missing = materialize(asked.join(store.usable(), registry.MODEL_KEY, "left_anti"), "keys-without-model")
    if not missing.isEmpty():
        wanted = missing.select(F.col(REQUEST_GROUP).alias("source_id"), *[
            F.col(k).alias(c) for k, c in zip(registry.MODEL_KEY, ("state", "district", "crop"), strict=True)])
        store.train(wanted, batch.feature_matrix().withColumnRenamed(REQUEST_GROUP, "source_id"), trees,
                    order=("state", "district", "crop"))
    return asked.join(store.usable(), registry.MODEL_KEY)


def train_request_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct request key: reuse its saved model, train a new one, or report too little data.

    Keys are matched to the saved models on their trimmed, lower-cased texts.  A
    saved model that has lost its trees is replaced.  New models carry their
    validation metrics and last training date.
    """
    t = _tables(spark, data_dir)
    store = ModelStore(t, scratch_path(spark, "model-store"))
    before = materialize(store.usable().select("model_id"), "models-before").withColumn("_old", F.lit(True))
    models = models_for_requests(RequestBatch(t, by_day=True), store).join(before, "model_id", "left")
    plan = registry.model_registry_plan(t.requests, t.saved_models).select(*registry.MODEL_KEY, "n_requests", "slug")
    action = (F.when(F.col("model_id").isNull(), F.lit("insufficient_data"))
              .when(F.col("_old"), F.lit("reuse")).otherwise(F.lit("train")))
    return plan.join(models, registry.MODEL_KEY, "left").select(
        *registry.MODEL_KEY, "n_requests", action.alias("action"), "model_id", "slug", "trained_through", *METRIC_COLUMNS)


def retrain_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the saved models that newer prices have proved poor or whose trees are lost."""
    t = _tables(spark, data_dir)
    return refresh_models(t, ModelStore(t, scratch_path(spark, "model-store")))


def refresh_models(t: LandedTables, store: ModelStore, trees: int | None = None) -> DataFrame:
    """Judge the current version of every key in the store and add new versions where needed.

    New versions have seen every price, so nothing is retrained by a second call
    until newer prices arrive.
    """
    current = materialize(model_store.current_versions(store.versions), "current-models")
    batch = _saved_model_batch(t, current)
    matrix = batch.fan_out(batch.feature_matrix()).withColumnRenamed("request_id", "model_id")
    plan = materialize(model_store.retraining_plan(current, store.trees, matrix), "retraining-plan")
    wanted = plan.where("action = 'retrain'").select(F.col("model_id").alias("source_id"), "state", "district", "crop")
    new = store.train(wanted, matrix.withColumnRenamed("model_id", "source_id"), trees)
    return model_store.retraining_report(plan, new)


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every request: coverage, status, model, day-by-day forecast and profit.

    One row per request.  Requests with too little data keep their status and
    get no forecast.  Each request key is forecast once, by its saved model or, if
    it has none, by one trained now.
    """
    t = _tables(spark, data_dir)
    batch = RequestBatch(t, by_day=True)
    store = ModelStore(t, scratch_path(spark, "model-store"))
    preds = materialize(request_forecasts(batch, store), "request-forecasts")
    curve = preds.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("step", "arrival_date", "predicted_modal_price")))
        .alias("forecast"))
    profit = forecast.profit_estimate(preds.select("request_id", "predicted_modal_price"),
                                      t.requests)
    counts = batch.fan_out(batch.key_rows.groupBy(REQUEST_GROUP).agg(
        F.sum("n_quotes").alias("n_rows"), F.count(F.lit(1)).alias("n_dates"),
        F.sum("n_history").alias("n_history"), F.sum("n_live").alias("n_live")))
    zero = F.lit(0).cast("bigint")
    out = (batch.scoping.requests.select("request_id", "n_days")
           .join(counts, "request_id", "left")
           .join(curve, "request_id", "left")
           .join(profit, "request_id", "left"))
    n_rows = F.coalesce("n_rows", zero)
    n_dates = F.coalesce("n_dates", zero)
    n_feat = F.when(n_dates < features.MIN_FEATURE_DATES, zero).otherwise(
        F.greatest(n_dates - max(features.LAGS), zero))
    status = (F.when(n_rows == 0, F.lit("no_data"))
              .when(n_dates < features.MIN_FEATURE_DATES, F.lit("too_few_dates"))
              .when(n_feat < features.MIN_TRAIN_ROWS, F.lit("insufficient_history"))
              .otherwise(F.lit("ok")))
    return out.select(
        "request_id", status.alias("status"), n_rows.alias("n_rows"),
        F.coalesce("n_history", zero).alias("n_history"),
        F.coalesce("n_live", zero).alias("n_live"), "n_days", "forecast",
        "avg_predicted_price", "production_cost", "profit_per_qtl", "is_profit")


def request_forecasts(batch: RequestBatch, store: ModelStore, trees: int | None = None) -> DataFrame:
    """The forecast of every request by the current model of its key."""
    models = models_for_requests(batch, store, trees).select(REQUEST_GROUP, "model_id", *registry.MODEL_KEY)
    states = batch.forecast_states().join(models, REQUEST_GROUP).join(saved_models.model_trees(store.trees), "model_id")
    # Keys that share their quotes may have different models.
    by_model = forecast.recursive_forecast(states, ["model_id"], F.col("n_days"), saved_models.stored_scorer)
    asked = batch.scoping.requests.where("valid").select("request_id", "n_days", *_named_as_model_key())
    return (asked.join(models, registry.MODEL_KEY).join(by_model, "model_id").where("step <= n_days")
            .select("request_id", "step", "arrival_date", "predicted_modal_price"))


def request_results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per request that has quotes.

    Price KPIs, every year's statistics with the last year's direction, the
    latest 90-day trend, the mean price of each month with the peak month, the
    30 latest quotes, how many quotes sold at a profit, and up to 100 map points
    with the centre of all places.  Lists hold years, months, quotes or points,
    so their length does not grow with the number of quotes.
    """
    t = _tables(spark, data_dir)
    batch = RequestBatch(t, columns=NEWEST_COLUMNS)
    rows, key = batch.key_rows, REQUEST_GROUP

    def listed(per_row: DataFrame, order: str, name: str) -> DataFrame:
        fields = [order, *[c for c in per_row.columns if c not in (key, order)]]
        return per_row.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))

    direction = reports.yearly_direction(reports.yearly_stats(rows, key), key).groupBy(key).agg(
        F.max_by("direction", "year").alias("last_year_direction"))
    trend = (reports.calendar_trend(rows, key).where(F.col("trend_price").isNotNull())
             .groupBy(key).agg(F.max_by("trend_price", "arrival_date").alias("latest_trend_price")))
    peak = reports.peak_month(rows, key).select(
        key, F.col("month").alias("peak_month"), F.col("label").alias("peak_label"),
        F.col("avg_price").alias("peak_avg_price"))
    places = geo.geocode_places(geo.place_candidates(rows), t.geocache)
    points = geo.map_points(rows, places, n=None, key=key)
    centre = points.groupBy(key).agg(
        F.max("centre_lat").alias("centre_lat"), F.max("centre_lon").alias("centre_lon"), F.max("n_points").alias("n_points"))
    shown = points.where(F.col("point_no") <= geo.MAP_POINTS).drop("centre_lat", "centre_lon", "n_points")
    per_key = reports.price_kpis(rows, key)
    for part in (listed(reports.yearly_stats(rows, key), "year", "years"), direction, trend,
                 listed(reports.monthly_seasonality(rows, key), "month", "months"), peak,
                 listed(reports.latest_records(rows, key=key), "rank", "latest_quotes"), centre,
                 listed(shown, "point_no", "map_points")):
        per_key = per_key.join(part, key, "left")
    profit = (reports.record_profit(batch.rows, t.requests).groupBy("request_id")
              .agg(F.count_if("is_profit").alias("n_profitable_quotes"),
                   F.count_if(~F.col("is_profit")).alias("n_loss_quotes")))
    return batch.fan_out(per_key).join(profit, "request_id", "left")
