"""Nearest-window analogue forecasting over many series at once.

For each series (prices oldest first, p[1..m+1]) the ratios are
r[j] = p[j+1] / p[j].  The query is the last ``past`` ratios; each earlier
candidate window i = 1..m-past-pred covers r[i..i+past-1] and scores the RMSE
against the query.  The ``k`` best windows (earlier first on ties) blend what
followed them, r[i+past..i+past+pred-1], with weights 1/e normalised to 1
(exact matches share all the weight), and the forecast compounds the blended
growth from the last price.

Everything is window functions partitioned by series: a series is ordered
within one task, and the sliding arrays hold ``past`` or ``pred`` values per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sliding_ratios(prices: DataFrame, key: str, order: str, price: str, past: int, pred: int) -> DataFrame:
    """Per ratio ``j`` of a series: its start date, the number ``m`` of ratios, the window from it on, and the ratios following that.

    Series with a non-positive or missing price are left out.
    """
    bad = prices.groupBy(key).agg(F.count_if(F.col(price).isNull() | (F.col(price) <= 0)).alias("_bad")).where("_bad > 0")
    clean = prices.join(bad.select(key), key, "left_anti")
    w = Window.partitionBy(key).orderBy(order)
    indexed = clean.select(
        key,
        F.row_number().over(w).alias("j"),
        F.col(order).alias("start_date"),
        (F.lead(price).over(w) / F.col(price)).alias("r"),
    ).where(F.col("r").isNotNull())
    wj = Window.partitionBy(key).orderBy("j")
    return indexed.select(
        key,
        "j",
        "start_date",
        F.count("*").over(Window.partitionBy(key)).alias("m"),
        F.collect_list("r").over(wj.rowsBetween(0, past - 1)).alias("window"),
        F.collect_list("r").over(wj.rowsBetween(past, past + pred - 1)).alias("following"),
    )


def window_error(past: int) -> Column:
    """Root mean squared difference between ``window`` and ``query``."""
    sq = F.aggregate(F.zip_with("window", "query", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
    return F.sqrt(sq / past)


def ratio_windows(prices: DataFrame, key: str, order: str, price: str, past: int, pred: int) -> DataFrame:
    """Per candidate window: key, start_index, start_date, following ratios and error."""
    ratios = sliding_ratios(prices, key, order, price, past, pred)
    query = ratios.where(F.col("j") == F.col("m") - past + 1).select(key, F.col("window").alias("query"))
    candidates = ratios.where(F.col("j") <= F.col("m") - past - pred)
    return candidates.join(query, key).select(
        key,
        F.col("j").alias("start_index"),
        "start_date",
        "following",
        window_error(past).alias("rmse"),
    )


def similar_windows(prices: DataFrame, key: str, order: str, price: str, past: int, pred: int, k: int) -> DataFrame:
    """The ``k`` candidate windows closest to the latest one, ranked 1..k; series with fewer candidates give none."""
    scored = ratio_windows(prices, key, order, price, past, pred)
    rank_w = Window.partitionBy(key).orderBy("rmse", "start_index")
    ranked = scored.withColumn("rank", F.row_number().over(rank_w)).where(F.col("rank") <= k)
    enough = ranked.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") >= k).select(key)
    return ranked.join(enough, key, "left_semi").select(
        key, F.col("rank").cast("int").alias("rank"), F.col("start_index").cast("int").alias("start_index"), "start_date", "rmse", "following"
    )


def compounded_growth(best: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, h, growth): the growth after h steps that the closest windows of each key blend to."""
    per_key = Window.partitionBy(*keys)
    n_exact = F.count_if(F.col("rmse") == 0).over(per_key)
    inv = F.when(F.col("rmse") == 0, F.lit(None)).otherwise(1.0 / F.col("rmse"))
    weight = F.when(n_exact > 0, F.when(F.col("rmse") == 0, 1.0 / n_exact).otherwise(0.0)).otherwise(inv / F.sum(inv).over(per_key))
    weights = best.select(*keys, weight.alias("w"), "following")
    weighted = weights.select(*keys, "w", F.posexplode("following").alias("pos", "r"))
    growth = weighted.groupBy(*keys, (F.col("pos") + 1).cast("int").alias("h")).agg(F.sum(F.col("w") * F.col("r")).alias("g"))
    cum = Window.partitionBy(*keys).orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return growth.select(*keys, "h", F.product("g").over(cum).alias("growth"))


def analogue_forecast(prices: DataFrame, key: str, order: str, price: str, past: int, pred: int, k: int) -> DataFrame:
    """(key, h, forecast) for h = 1..pred."""
    growth = compounded_growth(similar_windows(prices, key, order, price, past, pred, k), [key])
    last_price = prices.groupBy(key).agg(F.max_by(price, order).alias("p_last"))
    return growth.join(last_price, key).select(key, "h", (F.col("p_last") * F.col("growth")).alias("forecast"))


def backtest(prices: DataFrame, key: str, order: str, price: str, past: int, pred: int, k: int) -> DataFrame:
    """Replay the forecast over each series: (key, origins, rmse, median_abs) of forecast minus actual price.

    Origins lie ``pred`` prices apart, back from the last price, so none is
    forecast twice. A forecast sees only prices up to its origin, and needs ``k``
    candidate windows there. The windows of a series are built once for all origins.
    """
    ratios = sliding_ratios(prices, key, order, price, past, pred)
    known = F.col("j") + past - 1  # ratios up to the origin whose latest window starts at j
    is_origin = (known < F.col("m")) & ((F.col("m") - known) % pred == 0) & (known - past - pred >= k)
    queries = ratios.where(is_origin).select(key, known.alias("known"), F.col("window").alias("query"))
    scored = (
        ratios.join(queries, key)
        .where(F.col("j") <= F.col("known") - past - pred)
        .select(key, "known", "j", "following", window_error(past).alias("rmse"))
    )
    closest = Window.partitionBy(key, "known").orderBy("rmse", "j")
    best = scored.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= k)
    growth = compounded_growth(best, [key, "known"])

    placed = prices.select(key, F.row_number().over(Window.partitionBy(key).orderBy(order)).alias("at"), F.col(price).alias("actual"))
    last = placed.select(key, (F.col("at") - 1).alias("known"), F.col("actual").alias("last"))
    forecast = growth.join(last, [key, "known"]).select(
        key, "known", (F.col("known") + 1 + F.col("h")).alias("at"), (F.col("last") * F.col("growth")).alias("forecast")
    )
    errors = forecast.join(placed, [key, "at"]).select(key, "known", (F.col("forecast") - F.col("actual")).alias("error"))
    return errors.groupBy(key).agg(
        F.count_distinct("known").alias("origins"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.percentile(F.abs("error"), F.lit(0.5)).alias("median_abs"),
    )
