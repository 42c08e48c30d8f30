"""Market jobs: price normalization and loading, calendars, returns, events and analogue forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.columns import utc_date_of_epoch_millis
from tickerlake.operators import forecast, market
from tickerlake.plans import sqlparts
from tickerlake.operators.clean import daily_closes, normalize_bars as normalize_bar_rows
from tickerlake.operators.dedup import first_per_key
from tickerlake.schemas import PRICE_PAGE_SCHEMA
from tickerlake.session import new_work_dir
from tickerlake.sources.files import parse_price_lines
from tickerlake.sources.store import append_new_keys
from tickerlake.tables import read_table

CALENDAR_START = "2021-01-01"
MA_PERIODS = (20, 50)
MA_SINCE = "2021-06-01"
PIVOT_TICKERS = ("QRKT", "VLTA", "NEBU", "ZAPP", "BRMX")
DAILY_WINDOWS = {"past": 14, "pred": 28, "k": 5}
HOURLY_WINDOWS = {"past": 168, "pred": 168, "k": 3}
SNAPSHOT_QUERY = {"timeframe": "day", "start": "2021-03-01", "end": "2021-10-15"}


def _closes(spark: SparkSession, folder: str) -> DataFrame:
    return daily_closes(read_table(spark, folder, "daily_bars").select("ticker", "t", "c"))


def stock_returns(spark: SparkSession, folder: str) -> DataFrame:
    """(ticker, date, close, ret): simple returns of every stock on the session calendar."""
    dense = market.on_session_calendar(market.stocks_only(_closes(spark, folder)), read_table(spark, folder, "trading_sessions"))
    return market.simple_returns(dense)


def normalize_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Named daily OHLCV rows, one per ticker and day."""
    return normalize_bar_rows(read_table(spark, folder, "daily_bars"))


def load_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize bars and append only new (ticker, date) keys to the price store."""
    store = f"{new_work_dir(spark, 'load_price_bars')}/prices"
    bars = normalize_bar_rows(read_table(spark, folder, "daily_bars"))
    append_new_keys(spark, store, bars, ["ticker", "date"])
    return spark.read.parquet(store)


def align_to_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Price rows on session days from the start date."""
    prices = normalize_bar_rows(read_table(spark, folder, "daily_bars"))
    aligned = market.align_to_calendar(prices, read_table(spark, folder, "trading_sessions"), CALENDAR_START)
    return aligned.select("ticker", "date", "close")


def simple_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Daily simple returns per stock on the session calendar."""
    return stock_returns(spark, folder)


def log_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Daily log returns per ticker."""
    return market.log_returns(_closes(spark, folder))


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """20- and 50-row moving averages over full history, shown from the cut-off date."""
    return market.moving_averages(_closes(spark, folder), MA_PERIODS, MA_SINCE)


def drawdown_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Returns around each one-day fall of more than 10 percent."""
    return market.drawdown_windows(stock_returns(spark, folder))


def mark_events(spark: SparkSession, folder: str) -> DataFrame:
    """Returns from the first earnings date onward with earnings days flagged."""
    events = market.parse_earnings(read_table(spark, folder, "earnings_dates"))
    return market.mark_events(stock_returns(spark, folder), events)


def pivot_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Date x ticker closing-price matrix."""
    return market.pivot_prices(_closes(spark, folder), PIVOT_TICKERS)


def forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the previous-close forecast per ticker."""
    return market.forecast_error(market.previous_close_predictions(_closes(spark, folder)))


def similar_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The five past windows of price ratios closest to each ticker's latest window."""
    best = forecast.similar_windows(_closes(spark, folder), "ticker", "date", "close", **DAILY_WINDOWS)
    return best.select("ticker", "rank", "start_index", "start_date", "rmse")


def analogue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-window analogue forecast of each ticker's next 28 closes."""
    return forecast.analogue_forecast(_closes(spark, folder), "ticker", "date", "close", **DAILY_WINDOWS)


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How far the analogue forecast was from the closes that followed, replayed over each ticker's past."""
    return forecast.backtest(_closes(spark, folder), "ticker", "date", "close", **DAILY_WINDOWS)


def read_price_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed hourly quote-file rows."""
    parsed = parse_price_lines(read_table(spark, folder, "price_csv_lines"))
    return parsed.select("file", "date", "symbol", "open", "high", "low", "close", "volume")


def hourly_analogue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-week forecast of each hourly quote file by the nearest-window method."""
    parsed = parse_price_lines(read_table(spark, folder, "price_csv_lines"))
    hourly = first_per_key(parsed, ["file", "date"], [F.col("line_no").asc()]).select("file", "date", "close")
    return forecast.analogue_forecast(hourly, "file", "date", "close", **HOURLY_WINDOWS)


def resolve_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Which load snapshot holds each day pair of the range, for every active stock."""
    tickers = read_table(spark, folder, "ticker_listings").where((F.col("market") == "stocks") & F.col("active"))
    return market.resolve_snapshots(read_table(spark, folder, "load_manifest"), tickers, **SNAPSHOT_QUERY)


def average_hit_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What happens after a price hits its 20-day moving average, beside the stock's usual course."""
    bars = read_table(spark, folder, "daily_bars").select("ticker", utc_date_of_epoch_millis("t").alias("date"), "h", "l", "c", "vw", "n")
    order = [F.col("c").desc(), F.col("vw").isNull(), F.col("n").isNull(), F.col("h").desc(), F.col("l")]
    prices = first_per_key(bars, ["ticker", "date"], order)
    return market.average_hit_outcomes(prices.select("ticker", "date", F.col("h").alias("high"), F.col("l").alias("low"), F.col("c").alias("close")))


def merge_price_loads(spark: SparkSession, pages: str, prices: str) -> DataFrame:
    """Merge the saved pages of overlapping loads, in folders by ``insert_date``, and write the price history to ``prices``."""
    saved = spark.read.schema(PRICE_PAGE_SCHEMA).json(pages).where(F.col("results").isNotNull())
    market.latest_load(saved).write.parquet(prices)
    return spark.read.parquet(prices)


# Reference statements (DuckDB) of what the jobs above return.
_BARS = f"""
    SELECT * EXCLUDE (rn) FROM (
        SELECT ticker, {sqlparts.utc_day_ms('t')} AS date, o AS open, h AS high, l AS low, c AS close, v AS volume, vw AS vwap, n AS trades,
               row_number() OVER (PARTITION BY ticker, {sqlparts.utc_day_ms('t')} ORDER BY c DESC NULLS LAST, vw IS NULL, n IS NULL,
                   o DESC NULLS LAST, h DESC NULLS LAST, l DESC NULLS LAST, v DESC NULLS LAST, vw DESC NULLS LAST, n DESC NULLS LAST) AS rn
        FROM daily_bars) WHERE rn = 1
"""

_RETURNS = f"""
    WITH closes AS ({sqlparts.DAILY_CLOSES}),
         spans AS (SELECT ticker, min(date) AS first, max(date) AS last FROM closes WHERE NOT starts_with(ticker, 'X:') GROUP BY 1),
         dense AS (SELECT s.ticker, d.date, c.close FROM spans s JOIN (SELECT DISTINCT date FROM trading_sessions) d
                   ON d.date BETWEEN s.first AND s.last LEFT JOIN closes c ON c.ticker = s.ticker AND c.date = d.date)
    SELECT ticker, date, close,
           CASE WHEN close IS NULL OR prev IS NULL OR prev = 0 THEN 0.0 ELSE (close - prev) / prev END AS ret
    FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM dense)
"""

NORMALIZE_BARS_SQL = _BARS

LOAD_PRICE_BARS_SQL = _BARS

ALIGN_TO_CALENDAR_SQL = f"""
SELECT ticker, date, close FROM ({_BARS}) WHERE date >= DATE '{CALENDAR_START}' AND date IN (SELECT date FROM trading_sessions)
"""

SIMPLE_RETURNS_SQL = _RETURNS

LOG_RETURNS_SQL = f"""
SELECT ticker, date, CASE WHEN close > 0 AND prev > 0 THEN ln(close) - ln(prev) END AS log_ret
FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM ({sqlparts.DAILY_CLOSES}))
"""

MOVING_AVERAGES_SQL = f"""
SELECT * FROM (
    SELECT ticker, date, close,
           CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma20,
           CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma50
    FROM ({sqlparts.DAILY_CLOSES})
    WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
           w50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
WHERE date >= DATE '{MA_SINCE}'
"""

DRAWDOWN_WINDOWS_SQL = f"""
WITH r AS ({_RETURNS})
SELECT e.ticker, e.date AS event_date, r.date, r.ret FROM r e JOIN r ON r.ticker = e.ticker
    AND r.date BETWEEN e.date - INTERVAL 5 DAY AND e.date + INTERVAL 3 DAY
WHERE e.ret * 100 < -10
"""

MARK_EVENTS_SQL = f"""
WITH r AS ({_RETURNS}),
     ev AS (SELECT DISTINCT ticker, CAST(try_strptime(date_text, '%b %d, %Y') AS DATE) AS date FROM earnings_dates
            WHERE regexp_matches(date_text, '^[A-Za-z]{{3}} [0-9]{{1,2}}, [0-9]{{4}}$')),
     ev_ok AS (SELECT * FROM ev WHERE date IS NOT NULL),
     first AS (SELECT ticker, min(date) AS first FROM ev_ok GROUP BY 1)
SELECT r.ticker, r.date, r.ret, EXISTS (SELECT 1 FROM ev_ok WHERE ev_ok.ticker = r.ticker AND ev_ok.date = r.date) AS is_event
FROM r JOIN first f ON f.ticker = r.ticker WHERE r.date >= f.first
"""

PIVOT_PRICES_SQL = f"""
SELECT date, {", ".join(f"max(close) FILTER (WHERE ticker = '{t}') AS {t}" for t in PIVOT_TICKERS)}
FROM ({sqlparts.DAILY_CLOSES}) WHERE ticker IN ({", ".join(f"'{t}'" for t in PIVOT_TICKERS)}) GROUP BY date
"""

FORECAST_ERROR_SQL = f"""
SELECT ticker, sqrt(avg((prev - close) * (prev - close))) AS rmse, median(abs(prev - close)) AS median_abs, count(*) AS n
FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM ({sqlparts.DAILY_CLOSES}))
WHERE prev IS NOT NULL AND close IS NOT NULL GROUP BY 1
"""

READ_PRICE_CSV_SQL = """
SELECT file, CAST(strptime(split_part(line, ',', 2), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS date, split_part(line, ',', 3) AS symbol,
       CAST(split_part(line, ',', 4) AS DOUBLE) AS open, CAST(split_part(line, ',', 5) AS DOUBLE) AS high,
       CAST(split_part(line, ',', 6) AS DOUBLE) AS low, CAST(split_part(line, ',', 7) AS DOUBLE) AS close,
       CAST(split_part(line, ',', 8) AS DOUBLE) AS volume
FROM price_csv_lines WHERE line_no > 2 AND trim(line) <> ''
"""

RESOLVE_SNAPSHOTS_SQL = f"""
WITH snaps AS (SELECT insert_date, least(from_date, to_date) AS lo, greatest(from_date, to_date) AS hi FROM load_manifest
               WHERE timeframe = '{SNAPSHOT_QUERY["timeframe"]}'),
     days AS (SELECT CAST(d AS DATE) AS from_day FROM range(DATE '{SNAPSHOT_QUERY["start"]}', DATE '{SNAPSHOT_QUERY["end"]}', INTERVAL 1 DAY) t(d)),
     pairs AS (SELECT from_day, max(insert_date) AS insert_date FROM days JOIN snaps ON from_day >= lo AND from_day + 1 <= hi GROUP BY 1),
     tickers AS (SELECT DISTINCT ticker FROM ticker_listings WHERE market = 'stocks' AND active)
SELECT insert_date, from_day, CAST(from_day + 1 AS DATE) AS to_day, ticker FROM pairs, tickers
"""

AVERAGE_HIT_OUTCOMES_SQL = f"""
WITH b AS (SELECT ticker, {sqlparts.utc_day_ms('t')} AS date, h, l, c,
                  row_number() OVER (PARTITION BY ticker, {sqlparts.utc_day_ms('t')} ORDER BY c DESC, vw IS NULL, n IS NULL, h DESC, l) AS rn FROM daily_bars),
     a AS (SELECT *, CASE WHEN count(*) OVER w = 20 THEN round(avg(c) OVER w, 6) END AS ma20, row_number() OVER (PARTITION BY ticker ORDER BY date) AS i
           FROM b WHERE rn = 1 WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
     o AS (SELECT a.ticker, k.n AS horizon, a.ma20 BETWEEN a.l AND a.h AS hit, (f.c - a.c) / a.c AS outcome
           FROM a, (VALUES (1), (5), (20)) k(n), a f WHERE f.ticker = a.ticker AND f.i = a.i + k.n AND a.ma20 IS NOT NULL AND a.c > 0 AND f.c > 0)
SELECT ticker, horizon, count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE hit AND outcome > 0) AS gained,
       avg(outcome) FILTER (WHERE hit) AS mean_return, avg(outcome) AS usual_return
FROM o GROUP BY 1, 2 HAVING hits > 0
"""
