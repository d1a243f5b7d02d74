"""The saved-model registry: which request keys reuse a model, and slug clashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcast.functions.text import strip_space

MODEL_KEY = ["state_key", "district_key", "crop_key"]


def slug_part(c: Column) -> Column:
    """A trimmed name with every non-letter, non-digit character as ``_``, lower-cased."""
    return F.lower(F.regexp_replace(F.coalesce(strip_space(c), F.lit("")), "[^\\p{L}\\p{N}]", "_"))


def series_slug(state: Column, district: Column, crop: Column) -> Column:
    """File-name key of a model: the three slug parts joined by ``_``."""
    return F.concat_ws("_", slug_part(state), slug_part(district), slug_part(crop))


def model_keys(df: DataFrame) -> list[Column]:
    """State, district and crop trimmed and lower-cased: the real model key."""
    return [F.lower(F.coalesce(strip_space(c), F.lit(""))).alias(k)
            for c, k in zip(["state", "district", "crop"], MODEL_KEY)]


def model_registry_plan(requests: DataFrame, saved: DataFrame) -> DataFrame:
    """Per distinct request key: reuse the latest saved model of that key, else train."""
    asked = (requests.select(*model_keys(requests))
             .groupBy(*MODEL_KEY).agg(F.count(F.lit(1)).alias("n_requests")))
    latest = (saved.select(*model_keys(saved), "model_id", "saved_at", "trained_through")
              .groupBy(*MODEL_KEY)
              .agg(F.max_by(F.struct("model_id", "trained_through"),
                            F.struct("saved_at", "model_id")).alias("_m"))
              .select(*MODEL_KEY, "_m.model_id", "_m.trained_through"))
    return asked.join(latest, MODEL_KEY, "left").select(
        *MODEL_KEY, "n_requests",
        F.when(F.col("model_id").isNotNull(), F.lit("reuse")).otherwise(F.lit("train"))
        .alias("action"),
        "model_id", "trained_through",
        series_slug(F.col("state_key"), F.col("district_key"), F.col("crop_key")).alias("slug"))


def model_slug_collisions(saved: DataFrame) -> DataFrame:
    """Slugs held by saved models of at least two distinct keys."""
    return (saved.select("slug", F.struct(*model_keys(saved)).alias("_key"))
            .groupBy("slug")
            .agg(F.count_distinct("_key").alias("n_keys"), F.count(F.lit(1)).alias("n_models"))
            .where(F.col("n_keys") >= 2))
