"""Dataset health, profiles and the dropdown catalogues (districts and crops).

All catalogues are computed for every state at once as keyed aggregates, so
their cost is one pass over the quotes however many states are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropcast.functions.parse import parse_date, parse_price
from cropcast.functions.text import strip_space
from cropcast.sources.quotes import QUOTE_FIELDS

#: Crops offered when a state has no quotes at all, in display order.
DEFAULT_CROPS = ["Wheat", "Rice", "Potato", "Tomato", "Onion", "Capsicum", "Brinjal",
                 "Cauliflower", "Carrot", "Garlic", "Ginger"]

#: Relative standard deviation asked of HyperLogLog++ where estimates are allowed;
#: it keeps the estimates well inside a 5 % error bound.
APPROX_RSD = 0.01


def dataset_health(history: DataFrame) -> DataFrame:
    """Record count, loaded flag and date range of the clean history."""
    return history.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("arrival_date").alias("date_from"),
        F.max("arrival_date").alias("date_to"),
    ).select("n_records", (F.col("n_records") > 0).alias("loaded"), "date_from", "date_to")


def dataset_profile(raw: DataFrame, approximate: bool = False,
                    columns: list[str] | None = None) -> DataFrame:
    """Profile of the raw history lines before cleaning.

    With ``approximate`` the three distinct-name counts use HyperLogLog++
    sketches, which merge map-side and need no per-value shuffle; every other
    figure stays exact.  ``columns`` are those of the file itself, where a
    declared schema has filled in absent ones.
    """
    file_columns = [c for c in columns or raw.columns if c != "line_id"]
    missing = sorted(set(QUOTE_FIELDS) - set(file_columns))
    date = parse_date(F.col("arrival_date"))
    price = parse_price(F.col("modal_price"))
    if approximate:
        def distinct(c):
            return F.approx_count_distinct(c, APPROX_RSD)
    else:
        def distinct(c):
            return F.count_distinct(c)
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(date).alias("date_min"),
        F.max(date).alias("date_max"),
        F.count_if(date.isNull()).alias("n_bad_dates"),
        distinct("commodity").alias("n_commodities"),
        distinct("state").alias("n_states"),
        distinct("district").alias("n_districts"),
        F.min(price).alias("price_min"),
        F.max(price).alias("price_max"),
        F.count_if(price.isNull()).alias("n_null_prices"),
    ).select(
        "n_rows", F.lit(len(file_columns)).alias("n_columns"), "date_min", "date_max",
        "n_bad_dates", F.col("n_commodities").cast("bigint"), F.col("n_states").cast("bigint"),
        F.col("n_districts").cast("bigint"), "price_min", "price_max", "n_null_prices",
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"))


def _places(history: DataFrame, live: DataFrame, *cols: str) -> DataFrame:
    return history.select(*cols).unionByName(live.select(*cols))


def crop_frequency(history: DataFrame, live: DataFrame) -> DataFrame:
    """Quote rows per state and commodity over history and live together, no dedup."""
    return (_places(history, live, "state", "commodity")
            .where(F.col("commodity").isNotNull())
            .groupBy("state", "commodity").agg(F.count(F.lit(1)).alias("n_rows")))


def top_crops(requests: DataFrame, history: DataFrame, live: DataFrame, k: int = 50) -> DataFrame:
    """Each requested state's ``k`` most frequent crops, or the default list.

    Ranking uses ``row_number() <= k``, which Spark plans as a per-partition
    group limit before the final window, so only ``k`` rows per state and task
    cross the shuffle.
    """
    freq = crop_frequency(history, live).where(F.col("state").isNotNull())
    clean_states = (freq.groupBy(F.lower("state").alias("_skey"))
                    .agg(F.min("state").alias("_clean_state")))
    asked = (requests.select(strip_space("state").alias("_asked"))
             .where(F.col("_asked").isNotNull() & (F.col("_asked") != ""))
             .groupBy(F.lower("_asked").alias("_skey")).agg(F.min("_asked").alias("_asked"))
             .join(clean_states, "_skey", "left")
             .select("_skey", F.coalesce("_clean_state", "_asked").alias("state"),
                     F.col("_clean_state").isNotNull().alias("_has_rows")))
    ranked = (freq.withColumn("_skey", F.lower("state"))
              .join(asked.where("_has_rows").select("_skey"), "_skey", "left_semi")
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("_skey").orderBy(F.desc("n_rows"), F.asc("commodity"))))
              .where(F.col("rank") <= k)
              .select("_skey", "rank", "commodity", "n_rows", F.lit(False).alias("is_default")))
    found = asked.where("_has_rows").join(ranked, "_skey").select(
        "state", F.col("rank").cast("int").alias("rank"), "commodity", "n_rows", "is_default")
    defaults = F.posexplode(F.array(*[F.lit(c) for c in DEFAULT_CROPS])).alias("_pos", "commodity")
    fallback = (asked.where(~F.col("_has_rows"))
                .select("state", defaults)
                .select("state", (F.col("_pos") + 1).cast("int").alias("rank"), "commodity",
                        F.lit(0).cast("bigint").alias("n_rows"), F.lit(True).alias("is_default")))
    return found.unionByName(fallback)


def district_crops(history: DataFrame, live: DataFrame, k: int = 50) -> DataFrame:
    """Each district's ``k`` most quoted crops over history and live together, ties by name.

    Quotes without a state, district or crop count for no district.  They are
    counted before they are ranked, so only one row per district and crop is
    sorted.
    """
    freq = (_places(history, live, "state", "district", "commodity")
            .where(F.col("state").isNotNull() & F.col("commodity").isNotNull() & (F.col("district") != ""))
            .groupBy("state", "district", "commodity").agg(F.count(F.lit(1)).alias("n_rows")))
    rank = F.row_number().over(Window.partitionBy("state", "district").orderBy(F.desc("n_rows"), "commodity"))
    return freq.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(
        "state", "district", "rank", "commodity", "n_rows")


def list_districts(history: DataFrame, live: DataFrame) -> DataFrame:
    """Sorted distinct non-blank districts of every state, with the state's count."""
    pairs = (_places(history, live, "state", "district")
             .where(F.col("state").isNotNull() & F.col("district").isNotNull()
                    & (F.col("district") != ""))
             .distinct())
    by_state = Window.partitionBy("state")
    return pairs.select(
        "state", "district",
        F.row_number().over(by_state.orderBy("district")).cast("int").alias("ord"),
        F.count(F.lit(1)).over(by_state).alias("n_districts"))


def approx_market_coverage(history: DataFrame, live: DataFrame) -> DataFrame:
    """Per state: estimated distinct markets and commodities, exact row count."""
    rows = _places(history, live, "state", "district", "market", "commodity")
    market = F.when(F.col("district").isNotNull() & F.col("market").isNotNull(),
                    F.struct("district", "market"))
    return rows.groupBy("state").agg(
        F.approx_count_distinct(market, APPROX_RSD).cast("bigint").alias("n_markets"),
        F.approx_count_distinct("commodity", APPROX_RSD).cast("bigint").alias("n_commodities"),
        F.count(F.lit(1)).alias("n_rows"))
