"""Price series: calendars, returns, moving averages, event windows and errors.

Series windows are partitioned by ticker, so each ticker's days are ordered
within one task; a daily series is small however large the table grows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import utc_date_of_epoch_millis

# A day-pair table up to this many rows is broadcast: its size is fixed by the
# requested date range, not by the data.
MAX_BROADCAST_DAYS = 200_000


def _date(d: dt.date | str):
    return F.lit(str(d)).cast("date")


def stocks_only(closes: DataFrame) -> DataFrame:
    """Drop crypto pairs (tickers starting 'X:')."""
    return closes.where(~F.col("ticker").startswith("X:"))


def on_session_calendar(closes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every session date from each ticker's first to last bar, with that day's close or NULL.

    Each ticker's span is expanded to calendar days and equi-joined to the
    session dates, so no range join is needed; bars on non-session days drop out.
    """
    spans = closes.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = spans.select("ticker", F.explode(F.sequence("first", "last")).alias("date"))
    session_days = days.join(sessions.select("date").distinct(), "date", "left_semi")
    return session_days.join(closes, ["ticker", "date"], "left").select("ticker", "date", "close")


def simple_returns(dense: DataFrame) -> DataFrame:
    """(close - prev) / prev per ticker; 0 when either is missing, prev is 0, and on the first row."""
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag("close").over(w)
    ret = F.when(F.col("close").isNull() | prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(F.try_divide(F.col("close") - prev, prev))
    return dense.select("ticker", "date", "close", ret.alias("ret"))


def log_returns(closes: DataFrame) -> DataFrame:
    """ln(close) - ln(previous row's close); NULL on the first row or for non-positive closes."""
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag("close").over(w)
    ok = (F.col("close") > 0) & (prev > 0)
    return closes.select("ticker", "date", F.when(ok, F.ln("close") - F.ln(prev)).alias("log_ret"))


def moving_averages(closes: DataFrame, periods: Sequence[int] = (20, 50), since: dt.date | str | None = None) -> DataFrame:
    """Row-frame simple moving averages per ticker, NULL until the frame is full.

    The averages are computed over the whole history; the date filter is
    applied afterwards (it cannot move below the window).
    """
    out = closes.select("ticker", "date", "close")
    for n in periods:
        w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(n - 1), 0)
        out = out.withColumn(f"ma{n}", F.when(F.count("close").over(w) == n, F.avg("close").over(w)))
    if since is not None:
        out = out.where(F.col("date") >= _date(since))
    return out


def drawdown_windows(returns: DataFrame, pct: float = -10.0, before: int = 5, after: int = 3) -> DataFrame:
    """Return rows within [d - before, d + after] calendar days of each one-day fall below ``pct`` percent."""
    events = returns.where(F.col("ret") * 100 < pct).select(
        "ticker",
        F.col("date").alias("event_date"),
        F.explode(F.sequence(F.date_sub("date", before), F.date_add("date", after))).alias("date"),
    )
    return events.join(returns.select("ticker", "date", "ret"), ["ticker", "date"]).select("ticker", "event_date", "date", "ret")


def parse_earnings(earnings: DataFrame) -> DataFrame:
    """Distinct (ticker, date) of earnings text like 'Nov 22, 2021' (case ignored); other text is dropped."""
    return (
        earnings.select("ticker", F.try_to_date(F.col("date_text"), "MMM d, yyyy").alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
    )


def mark_events(returns: DataFrame, events: DataFrame) -> DataFrame:
    """Returns from each ticker's first event date onward, with event days flagged."""
    first = events.groupBy("ticker").agg(F.min("date").alias("first_event"))
    flagged = events.select("ticker", "date", F.lit(True).alias("is_event"))
    return (
        returns.join(first, "ticker")
        .where(F.col("date") >= F.col("first_event"))
        .join(flagged, ["ticker", "date"], "left")
        .select("ticker", "date", "ret", F.coalesce("is_event", F.lit(False)).alias("is_event"))
    )


def pivot_prices(closes: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Date x ticker matrix of closes for the listed tickers (columns in list order)."""
    wide = closes.where(F.col("ticker").isin(*tickers)).groupBy("date").pivot("ticker", list(tickers)).agg(F.first("close"))
    return wide.select("date", *[F.col(t).cast("double").alias(t) for t in tickers])


def forecast_error(pairs: DataFrame, key: str = "ticker") -> DataFrame:
    """Per series: RMSE, exact median absolute error and the number of (predicted, actual) pairs."""
    d = F.col("predicted") - F.col("actual")
    return pairs.where(F.col("predicted").isNotNull() & F.col("actual").isNotNull()).groupBy(key).agg(
        F.sqrt(F.avg(d * d)).alias("rmse"), F.median(F.abs(d)).alias("median_abs"), F.count("*").alias("n")
    )


def previous_close_predictions(closes: DataFrame) -> DataFrame:
    """(ticker, predicted, actual): the naive forecast that tomorrow closes where today did."""
    w = Window.partitionBy("ticker").orderBy("date")
    return closes.select("ticker", F.lag("close").over(w).alias("predicted"), F.col("close").alias("actual"))


def align_to_calendar(prices: DataFrame, sessions: DataFrame, start: dt.date | str) -> DataFrame:
    """Price rows on session days from ``start`` onward."""
    return prices.where(F.col("date") >= _date(start)).join(sessions.select("date"), "date", "left_semi")


def resolve_snapshots(
    manifest: DataFrame,
    tickers: DataFrame,
    timeframe: str,
    start: dt.date | str,
    end: dt.date | str,
) -> DataFrame:
    """(insert_date, from_day, to_day, ticker): the latest load snapshot covering each day pair.

    A snapshot covers the days between its two bounds in either order.  Each
    pair (d, d + 1), start <= d < end, goes to the latest snapshot holding
    both days. The output is by definition one row per (pair, ticker); the
    pair list is bounded by the range length and broadcast.
    """
    start_d, end_d = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    lo = F.least("from_date", "to_date")
    hi = F.greatest("from_date", "to_date")
    snaps = manifest.where(F.col("timeframe") == timeframe).select("insert_date", lo.alias("lo"), hi.alias("hi"))
    first = F.greatest("lo", _date(start_d))
    last = F.least(F.date_sub("hi", 1), _date(end_d - dt.timedelta(days=1)))
    pairs = (
        snaps.where(first <= last)
        .select("insert_date", F.explode(F.sequence(first, last)).alias("from_day"))
        .groupBy("from_day")
        .agg(F.max("insert_date").alias("insert_date"))
        .select("insert_date", "from_day", F.date_add("from_day", 1).alias("to_day"))
    )
    if end_d <= start_d:
        return pairs.select("insert_date", "from_day", "to_day", F.lit(None).cast("string").alias("ticker")).where(F.lit(False))
    if (end_d - start_d).days <= MAX_BROADCAST_DAYS:
        pairs = F.broadcast(pairs)
    # Each ticker is expanded to the requested days (a parameter-bounded
    # sequence) and equi-joined with the resolved pairs on the day.
    days = F.sequence(_date(start_d), _date(end_d - dt.timedelta(days=1)))
    per_ticker = tickers.select("ticker").distinct().select("ticker", F.explode(days).alias("from_day"))
    return per_ticker.join(pairs, "from_day").select("insert_date", "from_day", "to_day", "ticker")


def next_session_days(sessions: DataFrame) -> DataFrame:
    """(day, next_session): every calendar day from the first session to the day before the last,
    with the first session date strictly after it.

    The session calendar has one row per trading day (about 252 a year), so
    ordering it in a single window is bounded by the calendar, not the data.
    """
    dates = sessions.select("date").distinct()
    prev = F.lag("date").over(Window.orderBy("date"))
    gaps = dates.select(prev.alias("prev"), F.col("date").alias("next_session")).where(F.col("prev").isNotNull())
    return gaps.select(F.explode(F.sequence("prev", F.date_sub("next_session", 1))).alias("day"), "next_session")


def average_hit_outcomes(bars: DataFrame, period: int = 20, horizons: Sequence[int] = (1, 5, 20)) -> DataFrame:
    """What follows when a price hits its moving average, beside what usually follows.

    ``bars`` has one row per (ticker, date) with high, low and close. A bar hits the average
    of its last ``period`` closes when that lies between its low and high. A bar counts for a
    horizon when it has an average and a return over that many bars, which needs
    two positive closes. Rows are (ticker, horizon) pairs with at least one hit.
    """
    history = Window.partitionBy("ticker").orderBy("date")
    last = history.rowsBetween(1 - period, 0)
    average = F.when(F.count("close").over(last) == period, F.round(F.avg("close").over(last), 6))
    outcomes = []
    for n in horizons:
        later = F.lead("close", n).over(history)
        outcome = F.when((F.col("close") > 0) & (later > 0), (later - F.col("close")) / F.col("close"))
        outcomes.append(F.struct(F.lit(n).alias("horizon"), outcome.alias("outcome")))
    followed = bars.select("ticker", "low", "high", average.alias("average"), F.array(*outcomes).alias("outcomes")).where("average is not null")
    counted = followed.select("ticker", F.col("average").between(F.col("low"), F.col("high")).alias("hit"), F.inline("outcomes")).where("outcome is not null")
    hit = F.when(F.col("hit"), F.col("outcome"))
    return (
        counted.groupBy("ticker", "horizon")
        .agg(F.count(hit).alias("hits"), F.count_if(hit > 0).alias("gained"), F.avg(hit).alias("mean_return"), F.avg("outcome").alias("usual_return"))
        .where("hits > 0")
    )


def latest_load(pages: DataFrame) -> DataFrame:
    """(ticker, date, close, insert_date): each bar as the latest load holds it, the greatest close if it is repeated there.

    ``pages`` has one row per saved page: its load's ``insert_date``, a ``ticker`` and its bars as ``results``.
    """
    bars = pages.select("insert_date", "ticker", F.inline("results"))
    newest = F.max(F.struct("insert_date", "c")).alias("newest")
    per_day = bars.groupBy("ticker", utc_date_of_epoch_millis("t").alias("date")).agg(newest)
    return per_day.select("ticker", "date", F.col("newest.c").alias("close"), F.col("newest.insert_date").alias("insert_date"))
